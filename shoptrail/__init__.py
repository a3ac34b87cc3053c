"""Clickstream analytics, feature tables and recommendations for an online shop, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy and file helpers with the tasks that use them,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
