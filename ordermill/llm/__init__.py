"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with a ``text`` column and, where documents are compared or packed, a ``doc_id``. Unless
documented otherwise, an operator returns its input rows with additional columns and follows these rules:

- Null text is treated as empty, and text is never truncated. Other columns pass through, including nulls.
- An output column replaces an input column of the same name.
- Duplicate rows each get a result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the few required functions with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
