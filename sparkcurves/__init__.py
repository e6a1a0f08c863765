"""Curve fitting and model selection on Spark DataFrames.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built on them
and ``numerics`` the small solvers that run inside Spark tasks. ``sources`` reads and writes tables.
``plans`` and ``streaming`` contain the built-in jobs for the fuel-economy tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
