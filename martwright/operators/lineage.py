"""Lineage columns that record each row's job name, source file and load timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from martwright.functions.dates import time_literal

LINEAGE_COLUMNS = ("job_name", "source_file", "load_timestamp")


def with_lineage(
    df: DataFrame, job_name: str, source_file: str | Column, loaded_at: datetime
) -> DataFrame:
    """Add the lineage columns. The timestamp is passed in so that all tables in a load can share it."""
    values = (lit(job_name), lit(source_file), expr(time_literal(loaded_at)))
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, values)))


def without_lineage(df: DataFrame) -> DataFrame:
    """Drop any lineage columns to avoid name collisions in joins."""
    return df.drop(*LINEAGE_COLUMNS)
