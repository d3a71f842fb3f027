"""Payment-fraud analytics on Spark: prepare, explore, model, explain and monitor transactions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so executors do not need riskloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
