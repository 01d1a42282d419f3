"""Market and economic time series on Spark, from raw provider responses to published valuations."""

import sys

from pyspark import cloudpickle

# Pickle the small amount of task-side Python code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
