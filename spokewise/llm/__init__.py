"""Operators that prepare a text corpus for training language models.

A document is a row with an integer ``doc_id`` and a ``text``. Throughout this package, null text is treated as empty,
texts are processed in full, and empty input produces empty output. Operators that add columns overwrite input
columns of the same name and pass all others through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
