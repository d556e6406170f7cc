"""Batch jobs and reports. Functions that take ``(spark, data_dir)`` read their tables from that directory.

Jobs that write data accept an ``output`` directory, defaulting to a new one under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries that tests compare with the matching Spark module.
"""
