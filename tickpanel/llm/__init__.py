"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames, and a short
``*_query`` function that applies it to a tables folder. Nothing else in the
library imports this subpackage.
"""

import sys

from tickpanel.functions.workers import ship_to_workers

ship_to_workers(sys.modules[__name__])
