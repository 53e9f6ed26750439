"""Classify news articles and scanned pages into threat categories with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need the third-party
# dependencies but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
