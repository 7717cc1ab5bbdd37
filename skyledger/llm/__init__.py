"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Operators read the columns ``doc_id``, ``text`` and ``source``, or ``vec_id`` and ``embedding``. Other
columns never affect the result, but are overwritten if they have the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
