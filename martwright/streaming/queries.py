"""Run the streaming jobs over all available data in a folder of raw tables, writing their output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import ORDER_UPDATES, ORDERS, REVIEWS, Dataset
from martwright.plans.silver import open_silver
from martwright.storage.scratch import create_scratch_folder
from martwright.streaming.bronze import BronzeLoader
from martwright.streaming.job import read_parquet_stream
from martwright.streaming.orders import (
    RevenueMart,
    ReviewMatcher,
    StreamValidator,
    union_orders_and_reviews,
)
from martwright.streaming.updates import HourlyStatusCounter, StatusTracker


def _stream(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return read_parquet_stream(spark, dataset.path(data_dir), dataset.schema)


def stream_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming orders to silver or quarantine, and return each row's validation outcome."""
    validator = StreamValidator(
        spark, create_scratch_folder(spark, "order-validation"), ORDERS
    )
    validator.catch_up(_stream(spark, data_dir, ORDERS))
    return validator.outcomes()


def stream_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart incrementally from the order stream."""
    mart = RevenueMart(
        spark,
        create_scratch_folder(spark, "revenue-stream"),
        open_silver(spark, data_dir),
    )
    mart.catch_up(_stream(spark, data_dir, ORDERS))
    return mart.read()


def stream_hourly_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders reported in each status per event-time hour."""
    counter = HourlyStatusCounter(spark, create_scratch_folder(spark, "hourly-changes"))
    counter.catch_up(_stream(spark, data_dir, ORDER_UPDATES))
    return counter.counts.read()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status and the time it took effect."""
    tracker = StatusTracker(spark, create_scratch_folder(spark, "order-status"))
    tracker.catch_up(_stream(spark, data_dir, ORDER_UPDATES))
    return tracker.statuses.read()


def stream_order_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to reviews answered within 30 days of purchase, keeping unmatched orders."""
    matcher = ReviewMatcher(spark, create_scratch_folder(spark, "review-matches"))
    matcher.catch_up(
        union_orders_and_reviews(
            _stream(spark, data_dir, ORDERS), _stream(spark, data_dir, REVIEWS)
        )
    )
    return matcher.read()
