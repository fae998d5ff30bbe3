"""NumPy kernels that run inside Spark tasks on bounded batches of rows.

Kernels only compute counts and scores. Spark handles partitioning, shuffling and aggregation.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
