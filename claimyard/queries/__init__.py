"""Named queries over a warehouse directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it end to end, writes to a new directory under ``spark.checkpoint.dir``, and reads back
its main output. The ``.sql`` file of the same name is the DuckDB reference implementation; the tests compare the two.

Queries read feeds, dumps, logs, forms and workbooks from the warehouse's archive tables. See ``claimyard.commands`` for
the entry points that run the same jobs on directories of files.
"""
