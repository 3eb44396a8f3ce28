"""Operators that prepare a text corpus for training language models.

The input is a DataFrame of documents with an integer ``doc_id``, a string ``text`` and any other
columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
