"""Operators that turn crawled pages and documents into training data for language models.

Unless documented otherwise, an operator preserves all input rows and columns and adds its own columns, overwriting
any with the same name. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
