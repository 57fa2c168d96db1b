"""Operators that turn a raw text corpus into training data for language models.

All operators take DataFrames with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and long text is never truncated.
- Annotation operators return every input row, including those with a null or duplicate
  ``doc_id``. They overwrite columns named like their outputs and preserve all others.
- Empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
