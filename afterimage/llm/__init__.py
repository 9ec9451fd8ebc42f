"""Operators that turn raw text into training data for language models.

Most take a DataFrame of documents with an integer `doc_id` and a `text` column, and ignore other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors need the dependencies installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
