"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its executor-side functions are pickled by value
and shipped with each task, so executors need only PySpark, PyArrow, NumPy, pandas and the two
tokenizer libraries, `tokenizers` and `sentencepiece`.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
