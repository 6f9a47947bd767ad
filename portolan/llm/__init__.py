"""Operators that prepare text for training language models: filters, near-duplicate
removal, mixing, tokenising, scoring and search.

Each module holds one operator with its own interface over DataFrames.
``portolan.llm.queries`` applies them to the tables ``documents``, ``embeddings`` and
``labels`` of a source folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
