"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the six standard tables as ``<name>.parquet``. Queries that run a job also accept an ``output``
directory for models and reports. If it is omitted, they use a new directory under ``spark.checkpoint.dir`` and log
its path. Where a query can be expressed in SQL, the matching ``*_sql`` module provides DuckDB reference SQL, and the
tests compare the two results.
"""
