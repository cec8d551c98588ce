"""Operators that turn a raw corpus into training data for language models.

Spark handles partitioning and shuffles; NumPy or Arrow does the computation within each task.
Unless documented otherwise, operators take a DataFrame with a long ``doc_id`` and string ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
