"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this subpackage. `jobs` applies each operator to a directory
of tables; the other modules take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
