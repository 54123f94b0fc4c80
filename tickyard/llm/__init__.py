"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators require an integer ``doc_id`` column and a ``text`` column. Other columns are ignored or passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
