"""Batch jobs over a directory of survey tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables accept
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``x_sql`` module holds the DuckDB reference queries used to test the jobs in ``x``.
"""
