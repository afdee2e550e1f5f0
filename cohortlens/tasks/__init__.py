"""Executor-side Python code for file and zip operations that Spark SQL does not provide.

These modules import nothing else from the library and are pickled by value with each task, so
executors need only PySpark, PyArrow and NumPy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
