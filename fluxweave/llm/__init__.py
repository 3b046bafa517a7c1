"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame and returns it with result columns added. A result column
overwrites an input column of the same name; all other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
