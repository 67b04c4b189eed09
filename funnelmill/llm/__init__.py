"""Operators that turn a text corpus into training data for language models.

They take documents as a DataFrame with an integer ``doc_id`` and ``text``; mixing also requires ``source``.
Operators that return documents preserve all input columns, regardless of name. An added column
overwrites any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
