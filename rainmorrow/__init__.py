"""Next-day rain forecasting from weather-station reports, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that NumPy code ships with its tasks and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
