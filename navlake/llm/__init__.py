"""Operators for preparing language-model training text: one module per operation.

Functions of this subpackage that run inside Python workers are shipped by
value, so the workers need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
