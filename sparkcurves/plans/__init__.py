"""Predefined batch jobs for the fuel-economy tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
results also accept ``output_dir``, which defaults to a new directory under the shared directory.
Unless documented otherwise, jobs use every car with finite horsepower and mpg.
"""

# Jobs that do not tune the spline fit a cubic one whose knots split the range into fifths.
DEFAULT_KNOT_COUNT = 4
