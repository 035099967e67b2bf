"""Text preprocessing for language model training: filtering, deduplication, formatting, encoding and sharding.

Nothing else in the library depends on this subpackage. Its task code is pickled by value and shipped
with each job, so executors need NumPy, pandas and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
