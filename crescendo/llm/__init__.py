"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library imports this package. It is pickled by value and shipped with the tasks that use it, so
executors need only NumPy, pandas, PyArrow and, for subword tokenization, ``tokenizers``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
