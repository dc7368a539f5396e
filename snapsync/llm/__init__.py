"""Operators that prepare a text corpus for LLM training. Nothing else in the library depends on them.

All operators follow the same conventions. Unused columns are ignored or passed through regardless of their names, and
an output column replaces an input column of the same name. Intermediate results are written to the session's
checkpoint directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
