"""Predefined pipelines that run on an extract, a folder with one Parquet table per source.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Pipelines that write tables
use a new warehouse under ``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference
queries that the tests compare with its sibling module's results.
"""
