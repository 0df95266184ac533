"""Operators that turn a table of raw documents into training data for language models.

Nothing else in the library depends on this package. The operators share these conventions:

- A document table has ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
- ``doc_id`` may be null or duplicated. Reports still return one row per input row.
- Reports return the id and their result columns. Filters preserve the input columns, regardless of their names.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
