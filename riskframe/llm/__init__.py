"""Prepare text corpora for language-model training: filter, deduplicate, mix and shard.

The operators take a table of documents with an integer `doc_id` and a string `text`. Those that
add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
