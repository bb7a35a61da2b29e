"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators take documents as `(doc_id, text)` rows with a bigint id.
Other columns are ignored and may have any name. Null text is treated as empty, a null id is
treated as a regular id, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
