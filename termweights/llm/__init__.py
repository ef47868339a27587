"""Operators that prepare text for training language models.

Functions that run inside Spark's Python workers are shipped by value, so
executors need the third-party packages they use but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
