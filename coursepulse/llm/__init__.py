"""Operators that prepare text, page and vector tables for language-model training.

Each module holds one operator (a ``DataFrame -> DataFrame`` function) and the named
query that applies it to its table. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
