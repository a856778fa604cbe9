"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted
otherwise, null text is treated as empty, null or duplicate ``doc_id`` values get no special
handling, empty input yields empty output, and output columns replace same-named input columns.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
