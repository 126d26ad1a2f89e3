"""Text corpus preparation for training: filtering, deduplication, scanning, scoring and mixing.

The operators take *documents*: a DataFrame with an integer ``doc_id`` column, a ``text`` column and
any additional columns, with no restriction on their names. See ``README.md`` in this directory for
an overview. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
