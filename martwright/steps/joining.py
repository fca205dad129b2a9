"""Individual joins of the sales table, for diagnosing fan-out and unmatched rows."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import ROW_NO
from martwright.operators.joins import DetailTable, join_details, lookup
from martwright.plans.sales import SALES_ORDER, build_sales
from martwright.plans.silver import Silver, open_silver


def _join_dimension(
    silver: Silver, fact_table: str, dim_table: str, key: str
) -> DataFrame:
    return lookup(
        silver.rows(fact_table),
        silver.rows(dim_table).drop(ROW_NO),
        key,
        like=silver.scan(fact_table),
    )


def _join_order_details(silver: Silver, name: str) -> DataFrame:
    detail_table = DetailTable(
        silver.rows(name).withColumnRenamed(ROW_NO, "detail_row_no"),
        "detail_row_no",
        silver.scan(name),
    )
    return join_details(silver.rows("orders"), [detail_table], "order_id").drop(
        "detail_row_no"
    )


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customers."""
    return _join_dimension(
        open_silver(spark, data_dir), "orders", "customers", "customer_id"
    )


def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to items, returning one row per item or unmatched order."""
    return _join_order_details(open_silver(spark, data_dir), "order_items")


def join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to payments, returning one row per payment or unmatched order."""
    return _join_order_details(open_silver(spark, data_dir), "payments")


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to reviews, returning one row per review or unmatched order."""
    return _join_order_details(open_silver(spark, data_dir), "reviews")


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to products."""
    return _join_dimension(
        open_silver(spark, data_dir), "order_items", "products", "product_id"
    )


def join_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to sellers."""
    return _join_dimension(
        open_silver(spark, data_dir), "order_items", "sellers", "seller_id"
    )


def join_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to English product category names. Multiple translations produce multiple rows."""
    silver = open_silver(spark, data_dir)
    items_df = _join_dimension(silver, "order_items", "products", "product_id").select(
        ROW_NO, "product_id", "product_category_name"
    )
    return lookup(
        items_df, silver.rows("translation").drop(ROW_NO), "product_category_name"
    )


def join_product_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all products, including unsold ones, to every English translation of their category."""
    return _join_dimension(
        open_silver(spark, data_dir), "products", "translation", "product_category_name"
    )


def sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all joins to build the denormalized sales table, without running totals."""
    return build_sales(open_silver(spark, data_dir)).drop(*SALES_ORDER)
