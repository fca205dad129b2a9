"""Query entry points for the refresh and each of its tables, run on a raw data directory. Layers use scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import DATASETS, TRACKED_ATTRIBUTES
from martwright.functions.expressions import literal
from martwright.operators import ROW_NO
from martwright.operators.lineage import LINEAGE_COLUMNS, without_lineage
from martwright.operators.profiling import union_tables, profile_tables, profile_values
from martwright.operators.validation import get_rejected_rows, get_valid_rows
from martwright.plans import dimensions, facts
from martwright.plans.gold import build_star_schema, write_gold
from martwright.plans.sales import (
    SALES_INPUTS,
    SALES_ORDER,
    build_running_sales,
    build_sales,
    materialize_sales,
    build_weighted_sales,
)
from martwright.plans.schemas import GOLD_TABLES
from martwright.plans.silver import open_silver, write_silver
from martwright.session import map_concurrently
from martwright.sources.extraction import get_raw_sources
from martwright.storage.folders import generate_folder_name
from martwright.storage.layers import Layer
from martwright.storage.scratch import create_scratch_folder


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, trimmed customers, keeping the first record for each ID."""
    return open_silver(spark, data_dir).rows("customers")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated orders with their five timestamp columns parsed."""
    return open_silver(spark, data_dir).rows("orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated order items with monetary amounts cast to decimals."""
    return open_silver(spark, data_dir).rows("order_items")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated products with their seven measurement columns cast to numeric types."""
    return open_silver(spark, data_dir).rows("products")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated reviews with trimmed comments and parsed scores and timestamps."""
    return open_silver(spark, data_dir).rows("reviews")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current attributes of each customer with at least one order."""
    return dimensions.customer_dimension(open_silver(spark, data_dir))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history dimension, with one version per sales row."""
    columns = ["customer_id", *TRACKED_ATTRIBUTES, "order_purchase_timestamp"]
    return dimensions.customer_history(
        materialize_sales(open_silver(spark, data_dir), columns)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, including English category names."""
    return dimensions.product_dimension(open_silver(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension, with each seller's city and state."""
    return dimensions.seller_dimension(open_silver(spark, data_dir))


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations for each zip code prefix."""
    return dimensions.geolocation_dimension(open_silver(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for each distinct purchase timestamp."""
    return dimensions.date_dimension(open_silver(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table at the grain of order, item, payment and review."""
    return facts.sales_fact(build_sales(open_silver(spark, data_dir)))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review fact table, excluding comments."""
    return facts.review_fact(open_silver(spark, data_dir))


def revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by customer state."""
    return facts.revenue_by_state(
        facts.aggregate_revenue(build_weighted_sales(open_silver(spark, data_dir)))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of business-wide KPIs."""
    return facts.compute_kpis(build_weighted_sales(open_silver(spark, data_dir)))


def business_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide sales table with running totals per customer."""
    return build_running_sales(
        open_silver(spark, data_dir).screened(SALES_INPUTS)
    ).drop(*SALES_ORDER)


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten star schema tables and return a profile of each."""
    layer = Layer(spark, create_scratch_folder(spark, "gold"))
    write_gold(spark, layer, open_silver(spark, data_dir))
    return profile_tables(layer.read())
