"""Preparing text corpora for language-model training: scoring, cleaning, de-duplication, packing.

Each module holds one operator with its own DataFrame interface; ``queries`` applies them to whole
tables.  Texts of any length are processed whole, and a null text counts as an empty one.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
