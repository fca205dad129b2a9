"""Individual derived columns, window functions and sorts, returned alongside their input columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from martwright.operators import ROW_NO
from martwright.operators.scd import with_versions
from martwright.plans.dimensions import date_dimension
from martwright.plans.sales import (
    DELIVERY_DAYS,
    PURCHASE_MONTH,
    TOTAL_SALE,
    materialize_sales,
    with_running_totals,
)
from martwright.plans.silver import open_silver
from martwright.storage.scratch import materialize

_PURCHASE_COLUMNS = (ROW_NO, "order_id", "customer_id", "order_purchase_timestamp")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_silver(spark, data_dir).rows("orders")


def _select_running_column(
    spark: SparkSession, data_dir: str, figure: str
) -> DataFrame:
    columns = ["customer_id", "order_id", "total_sale"]
    return with_running_totals(
        materialize_sales(open_silver(spark, data_dir), columns)
    ).select(*columns, figure)


def _select_scd_column(spark: SparkSession, data_dir: str, figure: str) -> DataFrame:
    purchases_df = materialize(
        _orders(spark, data_dir).select(*_PURCHASE_COLUMNS), "purchases"
    )
    return with_versions(
        purchases_df, "customer_id", "order_purchase_timestamp", [ROW_NO]
    ).select(*_PURCHASE_COLUMNS, figure)


def total_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price plus freight for each order item. The result is null if either input is null."""
    items_df = open_silver(spark, data_dir).rows("order_items")
    return items_df.selectExpr(
        ROW_NO, "price", "freight_value", f"{TOTAL_SALE} AS total_sale"
    )


def order_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the purchase year and month of each order."""
    return _orders(spark, data_dir).selectExpr(*_PURCHASE_COLUMNS, *PURCHASE_MONTH)


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from purchase to delivery for each order, rounded down."""
    return _orders(spark, data_dir).selectExpr(
        *_PURCHASE_COLUMNS,
        "order_delivered_customer_date",
        f"{DELIVERY_DAYS} AS delivery_days",
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's ID and purchase timestamp, renaming the timestamp to match the date dimension."""
    return _orders(spark, data_dir).selectExpr(
        "order_id", "order_purchase_timestamp AS date"
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of month, quarter and year of each distinct purchase timestamp."""
    return date_dimension(open_silver(spark, data_dir)).select(
        "date", "day", "quarter", "year"
    )


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English month and weekday names of each distinct purchase timestamp."""
    return date_dimension(open_silver(spark, data_dir)).select(
        "date", "month_name", "weekday"
    )


def customer_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the sales rows sequentially for each customer."""
    return _select_running_column(spark, data_dir, "customer_order_rank")


def running_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row with the customer's running sales total."""
    return _select_running_column(spark, data_dir, "running_customer_sales")


def scd_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 version numbers, with one customer version per order."""
    return _select_scd_column(spark, data_dir, "version")


def scd_effective_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 end dates (the start of the next version), with one customer version per order."""
    return _select_scd_column(spark, data_dir, "effective_end_date")


def scd_is_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 current flags, with one customer version per order."""
    return _select_scd_column(spark, data_dir, "is_current")


def sort_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by purchase timestamp with nulls last, breaking ties by source order."""
    return (
        _orders(spark, data_dir)
        .select(*_PURCHASE_COLUMNS)
        .orderBy(asc_nulls_last("order_purchase_timestamp"), ROW_NO)
    )


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by customer and then purchase timestamp, matching the order of customer SCD versions."""
    purchases_df = _orders(spark, data_dir).select(*_PURCHASE_COLUMNS)
    return purchases_df.orderBy(
        "customer_id", asc_nulls_last("order_purchase_timestamp"), ROW_NO
    )
