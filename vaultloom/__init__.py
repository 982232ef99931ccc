"""A Data Vault warehouse on Spark: ingest, quality checks, vault loads, repairs and marts."""

__version__ = "0.1.0"
