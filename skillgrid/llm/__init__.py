"""Preparing text corpora for language-model training: deduplication, selection, mixing, packing.

Functions of this package that run on executors are sent there with the query,
so the package itself only has to be installed where the query starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
