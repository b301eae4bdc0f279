"""Operators that turn raw documents, pages and conversations into training data."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
