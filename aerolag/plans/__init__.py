"""Batch jobs for the flight delay study.

Jobs that take ``(spark, data_dir)`` read their input tables from that directory and return a DataFrame.
Jobs that also write files take an ``output`` directory and write each result to a named subdirectory.
If ``output`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
