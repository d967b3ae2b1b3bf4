"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
stored tables. Functions that run in Python workers are sent by value, so the
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
