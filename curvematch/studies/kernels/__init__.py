"""Vectorized kernels that process one bounded tile of a study. Spark builds the tiles and combines the results."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
