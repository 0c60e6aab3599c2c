"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Ids are integers. Columns added by an operator overwrite input columns with the same names.
Empty input produces an empty result with the full schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on the executors. A module referenced by task
# code is serialized in full, so import individual names from modules that depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
