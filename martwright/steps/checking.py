"""Individual validation and cleaning rules applied to raw data."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SILVER_TYPES,
)
from martwright.operators import ROW_NO
from martwright.operators.cleaning import ColumnTypes, clean
from martwright.operators.dedup import deduplicate_rows, first_per_key, last_per_key
from martwright.operators.validation import REASON_DUPLICATE_KEY, is_complete
from martwright.plans.quality import check_table


def reject_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicate geolocation rows, excluding the first occurrence of each."""
    raw_df = GEOLOCATION.read(spark, data_dir)
    return raw_df.join(deduplicate_rows(raw_df).select(ROW_NO), ROW_NO, "anti")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate geolocation rows, keeping the first occurrence of each."""
    return deduplicate_rows(GEOLOCATION.read(spark, data_dir))


def reject_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items that are missing a required value."""
    raw_df = ORDER_ITEMS.read(spark, data_dir)
    return raw_df.filter(f"NOT {is_complete(raw_df, ORDER_ITEMS.required)}")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payments that are missing a required value. Nulls in optional columns are allowed."""
    raw_df = PAYMENTS.read(spark, data_dir)
    return raw_df.filter(is_complete(raw_df, PAYMENTS.required))


def reject_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct, complete rows that share a customer ID, flagging the one that is kept."""
    validated_df = check_table(CUSTOMERS.read(spark, data_dir), CUSTOMERS)
    return validated_df.filter(f"reject_reason = '{REASON_DUPLICATE_KEY}'").drop(
        "reject_reason"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by ID, keeping the first row in source order."""
    return first_per_key(PRODUCTS.read(spark, data_dir), [PRODUCTS.key])


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by ID, keeping the last row in source order."""
    return last_per_key(CUSTOMERS.read(spark, data_dir), [CUSTOMERS.key])


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the ID and comment columns of reviews."""
    string_columns = [
        "review_id",
        "order_id",
        "review_comment_title",
        "review_comment_message",
    ]
    return clean(
        REVIEWS.read(spark, data_dir).select(ROW_NO, *string_columns), ColumnTypes()
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five order timestamp columns. Unparseable values become null."""
    return clean(
        ORDERS.read(spark, data_dir).select(
            ROW_NO, *filter(SILVER_TYPES.is_time, ORDERS.columns)
        ),
        SILVER_TYPES,
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order item price and freight as monetary amounts. Unparseable values become null."""
    return clean(
        ORDER_ITEMS.read(spark, data_dir).select(ROW_NO, "price", "freight_value"),
        SILVER_TYPES,
    )
