"""Batch jobs that run on a data directory.

Every job takes ``(spark, data_dir)`` and returns its main result. Jobs that write output also
accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB reference queries for the tests.
"""
