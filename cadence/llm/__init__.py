"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the stored tables. The functions that run in Python workers are shipped by
value, so workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
