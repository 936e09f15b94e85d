"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (an id column and a
text column) or of web pages: toxicity scores, secret scans, sequence
packing, quality rules, licence scans, near-duplicate groups, personal-data
spans, shard plans, URL rules and benchmark decontamination.
:mod:`circlegraph.llm.queries` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that run them, so workers need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
