"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
