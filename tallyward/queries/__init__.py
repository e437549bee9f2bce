"""Predefined queries: functions that take ``(spark, data_dir)`` and compute one result from the raw tables.

``data_dir`` contains the raw inputs as ``<name>.parquet``. The ``sql`` directory holds DuckDB reference
implementations of most queries, which the tests compare against the Spark results.
"""
