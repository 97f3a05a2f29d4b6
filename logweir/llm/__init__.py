"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
