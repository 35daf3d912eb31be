"""E-commerce behaviour analytics on Apache Spark: streaming jobs, backfills and models."""

__version__ = "0.1.0"
