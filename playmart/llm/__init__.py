"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with `doc_id` (an integer) and `text`, plus `lang` and `source` where an
operator needs them. All are nullable, and duplicate rows are allowed. Other columns may have any
name: they are ignored or passed through, and only overwritten by an output column of the same name.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
