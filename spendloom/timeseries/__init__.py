"""Numerical routines that Spark tasks run on one project's time series of at most a few hundred days.

These modules depend only on NumPy and are pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
