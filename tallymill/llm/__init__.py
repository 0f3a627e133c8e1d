"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

from tallymill import errors

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
