"""Ingestion and inspection of the delivered files in a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import CUSTOMERS, ORDERS, PRODUCTS, REVIEWS, SELLERS, Dataset
from martwright.deliveries.inspection import (
    audit_files,
    audit_header_names,
    find_missing_columns,
)
from martwright.sources.database import get_configured_database
from martwright.storage.scratch import create_scratch_folder
