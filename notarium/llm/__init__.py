"""Operators for building language-model training data from a corpus of documents.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``source``, ...), web
pages or messages. Operators select the columns they need, so extra columns never clash with theirs.
"""

import sys

from pyspark import cloudpickle

# Ship the functions that run inside tasks by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
