"""Delimited file ingestion and Parquet table storage."""
