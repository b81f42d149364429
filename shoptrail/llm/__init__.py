"""Preprocessing of text, conversations and embeddings for language model training.

Document operators read only the ``doc_id`` and ``text`` columns, so extra input columns cannot
collide with intermediate column names. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
