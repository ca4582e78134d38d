"""Corpus preparation for language-model training: filtering, deduplication, tokens and files.

The operators take *documents*: a DataFrame with an integer `doc_id` and a `text`. Unless documented
otherwise, they all follow these conventions.

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole. Task memory scales with the longest text, not with the partition size.
- Every row is a separate document, even if its `doc_id` is null or duplicated.
- Other columns are never read and may have any names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
