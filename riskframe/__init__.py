"""Transaction-risk analytics on Spark: from raw payment files to a monitored, governed fraud model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers ship with their tasks. Executors then need only NumPy
# and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
