"""Text corpus preparation for language model training: filtering, deduplication, redaction and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
