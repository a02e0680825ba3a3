"""Prepare a text corpus for training language models: filter, deduplicate, scan and mix it.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Other columns may have
any name: operators that return documents pass them through, and those that return reports ignore them.
Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
