"""Marketplace data warehouse on Spark: builds a star schema, audits, reports and models from raw source data."""

__version__ = "0.1.0"
