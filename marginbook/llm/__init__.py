"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Each operator takes DataFrames and reads only the columns listed in its docstring, so extra input
columns never collide with internal ones. ``jobs`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
