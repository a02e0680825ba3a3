"""Runbook for migrating an artifact store: predefined steps, each a function of ``(spark, data_dir)``.

``data_dir`` contains the store's tables as ``<name>.parquet``. Steps that write data use a new folder
under ``spark.checkpoint.dir`` and return the output written there. The job files are in ``jobs/``.

The ``*_SQL`` constant above each step is an independent DuckDB reference query that computes the expected
result from the same tables. The tests compare the two.
"""
