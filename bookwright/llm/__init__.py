"""Spark jobs that turn a table of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Duplicate rows are allowed, but two
different texts should not share a ``doc_id``. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
