"""Entry points that run each job with its default settings, given a SparkSession and an input directory.

The directory contains ``NAME.parquet`` for each table. Jobs write output to a unique path under the checkpoint
directory. Modules ending in ``_sql`` define equivalent DuckDB queries that the tests use as a reference.
"""
