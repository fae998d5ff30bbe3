"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Every operator takes and returns DataFrames. ``queries`` applies each operator to a table in a data folder.
"""

import sys

from pyspark import cloudpickle

from tillwise import errors

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
