"""Operators that prepare text for training language models; see README.md in this folder.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
