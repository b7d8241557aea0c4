"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take and return DataFrames; `catalogsift.llm.jobs` applies them to a folder of tables.
A document is a row with ``doc_id`` and ``text``. IDs may be null or duplicated; each operator's
docstring describes how it handles such rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
