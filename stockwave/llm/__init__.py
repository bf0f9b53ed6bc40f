"""Operators that prepare text for language-model training: sampling, search, tokens, privacy, duplicates, quality.

Functions of this package that run in Spark's Python workers are shipped by
value, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
