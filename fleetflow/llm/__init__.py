"""Operators for preparing language-model training text.

Each module is one operator over DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing else in the package depends on this one.

Functions that run in tasks are sent with them, so executors need Python and the
libraries these modules import, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
