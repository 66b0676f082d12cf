"""Batch jobs and reports.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``target_dir``. Each ``*_sql`` module holds the DuckDB reference queries that the tests use to
validate the corresponding Spark module.
"""
