"""Text corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
