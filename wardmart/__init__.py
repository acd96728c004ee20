"""Wardmart builds a tested star schema and reports from nightly file drops of hospital records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors need only NumPy and
# PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
