"""Operators that prepare text for training language models.

Code that runs in Python workers travels with the tasks, so executors need
the third-party libraries but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
