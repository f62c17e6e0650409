"""Preparation of text corpora for training: cleaning, deduplication, encoding.

Each module holds one operator, a function from DataFrame to DataFrame that
names its input columns.  ``queries`` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so these need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
