"""Corpus preparation for language model training: filtering, deduplication, redaction and batching.

Operators take a DataFrame with ``doc_id`` and ``text``. Reporting operators ignore any other columns, while
operators that filter or rewrite documents pass them through unchanged, regardless of their names. ``jobs`` applies
each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
