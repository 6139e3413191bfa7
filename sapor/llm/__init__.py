"""Preparing text corpora for language-model training: cleaning, deduplicating, mixing, tokenizing and storing them.

Nothing else in the library depends on this package. Its Python functions are
pickled by value, so executors run them without having the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
