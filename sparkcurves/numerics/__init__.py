"""Dense linear algebra routines that Spark does not provide.

Every function here works on bounded-size arrays that Spark has already aggregated or split into
blocks. Leading axes are batch dimensions that index independent problems.
"""
