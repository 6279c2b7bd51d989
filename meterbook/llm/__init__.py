"""LLM training data preparation: text extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow and xxhash installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
