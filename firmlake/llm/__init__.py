"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a long `doc_id` and a string `text`. Any other columns,
regardless of name, are ignored by reporting operators and passed through by operators that filter
or transform. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
