"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- Each row is one document. Null ids, duplicate ids and duplicate rows get no special handling.
- Operators that report on documents read only their documented columns. Operators that filter documents
  return all columns unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so it ships with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
