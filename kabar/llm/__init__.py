"""Preparing text corpora for language-model training: deduplication, filtering, scanning, packing.

Functions of this package are sent to executors by value, so executors need no
install of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
