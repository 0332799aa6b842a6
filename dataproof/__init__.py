"""Data-quality checks, freshness monitoring and document enrichment on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so this package does not have to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
