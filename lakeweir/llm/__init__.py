"""Operators that turn a raw text corpus into training data. Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
