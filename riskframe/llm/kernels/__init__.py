"""Executor-side kernels that process the rows of a single Spark task.

These modules import nothing from the rest of the library and are pickled by value with each task,
so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
