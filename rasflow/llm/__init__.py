"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a job ``(spark, root)`` that
applies it to a whole table below ``root``.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
