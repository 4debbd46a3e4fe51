"""Operators that turn raw web text into training data: extraction, filtering, de-duplication,
mixing and packing.

The functions that run inside Spark tasks are pickled by value, so executors need the Python
libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
