"""A music-listening warehouse on Spark: JSON ingestion, a star schema, reports, streaming jobs and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so executors need only third-party dependencies such as NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
