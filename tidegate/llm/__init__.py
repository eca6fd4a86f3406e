"""Text preprocessing for language model training: filtering, deduplication, mixing and sharding.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text`` column.
Reporting operators read only the columns they reference. Filtering operators return all input
columns unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
