"""Operators that prepare text collections for language-model training.

Each module holds one operator on DataFrames and the job that applies it to
the ``documents`` or ``pages`` table.  The functions that run inside Spark's
Python workers are pickled with the tasks, so executors need numpy and
pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
