"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with at least ``doc_id`` (an integer) and ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
