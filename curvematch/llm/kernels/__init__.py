"""Array kernels that process one bounded batch of texts. Spark handles batching and shuffling the results."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
