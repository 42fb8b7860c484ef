"""Compute business metrics on Spark, validate them, and publish them as self-contained pages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few functions that run in Python workers by value, so the package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
