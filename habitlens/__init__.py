"""Customer, learner and staff behaviour analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on executors by value, so executors need only NumPy and
# PyArrow, not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
