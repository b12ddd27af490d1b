"""Operators for preparing text corpora: de-duplication, scoring, filtering, encoding.

Their functions are sent to executors by value, so executors need the third-party
libraries used here, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
