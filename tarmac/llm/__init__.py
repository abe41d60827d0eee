"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over any table with the
named columns, and a report that applies it to a table of documents.
"""

import sys

from pyspark import cloudpickle

# Functions go to executors by value, so that these need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
