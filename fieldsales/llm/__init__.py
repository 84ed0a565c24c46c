"""Preparing text corpora for language-model training, as DataFrame operators.

Operators take DataFrames and column names and return DataFrames.  What an
operator finds out about a row comes back as one struct column whose name the
caller picks, so columns of the input never clash with columns of the result.
``jobs`` holds one ready-made job per operator over a folder of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value; the executors
# need neither the package nor a path to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
