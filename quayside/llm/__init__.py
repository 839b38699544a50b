"""Preparation of training corpora for language models: filtering, deduplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
