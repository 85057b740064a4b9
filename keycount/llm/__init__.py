"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (an id column and a text column) with its
own general interface; ``jobs`` applies the operators to the tables of a folder.  Functions that
run in Python on the executors travel there by value, so only the Spark driver needs this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
