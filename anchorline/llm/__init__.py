"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped with each task, so
executors need NumPy, PyArrow and ``tokenizers`` installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
