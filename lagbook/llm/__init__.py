"""Operators that prepare a text corpus for language model training.

Operators take plain DataFrames; ``jobs`` applies them to the tables in a corpus directory. Unless
noted otherwise, documents have ``doc_id`` and ``text`` columns, and null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
