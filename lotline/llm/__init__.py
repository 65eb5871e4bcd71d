"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

The operators take documents with an integer ``doc_id`` and a ``text`` column. Nothing else in Lotline depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
