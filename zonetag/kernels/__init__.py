"""Compute kernels for single rows or bounded groups, run on Arrow batches inside Spark tasks.

Spark handles the surrounding joins, grouping and partitioning. In SQL these steps would need lambdas,
which Spark evaluates without codegen, or an all-pairs comparison where a sweep finds the few candidates.

Kernels import nothing from the rest of the package and are pickled by value with the tasks that call
them, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
