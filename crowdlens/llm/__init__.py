"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `queries` applies each operator to the tables
in an input directory.

Every operator processes full texts of any length, and returns no rows for an empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
