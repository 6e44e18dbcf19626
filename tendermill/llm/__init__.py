"""Prepare a text corpus for language-model training: filtering, deduplication, archiving and mixing.

A documents table has at least ``doc_id`` and ``text``. Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* A document is identified by its ``doc_id`` and text. Rows that match on both are one document and get the same
  result; rows that share only the id are different documents. Ids sort in ascending order with nulls last.
* Other columns pass through unchanged, whatever their names, unless an output column of the same name replaces them.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
