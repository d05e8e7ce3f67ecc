"""Streaming jobs that incrementally update tables as files land in a data directory.

Every job takes ``(spark, data_dir, out_dir, pace=...)``, processes any new files and returns its
output table. Rerunning a job with the same ``out_dir`` resumes from its checkpoint. Rosters can
arrive months late, so no watermark is used to drop late data, and results are independent of
arrival order and batch size.

Each job module has a companion ``<module>_sql.py`` with DuckDB reference queries for the tests.
"""
