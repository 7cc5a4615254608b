"""Operators that prepare a text corpus for training language models.

They take a DataFrame with a ``text`` column, plus ``doc_id`` where documents are compared or
labelled. Unless documented otherwise, an operator returns one row per input row, with its output
columns added to the input columns. An output column replaces any input column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
