"""Queries that merge the change feeds in a raw data directory into tables initialized in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_UPDATES,
    ORDER_UPDATES,
    TRACKED_ATTRIBUTES,
)
from martwright.incremental.merges import CurrentTable, HistoryTable
from martwright.incremental.sales_fact import SalesFact
from martwright.incremental.snapshots import (
    diff_snapshots,
    build_customer_history,
    join_customer_as_of_purchase,
)
from martwright.plans.sales import SALES_INPUTS
from martwright.plans.silver import open_silver
from martwright.storage.scratch import create_scratch_folder

BACKLOG_BATCHES = 2


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all customer updates and return the current customer table."""
    customers = CurrentTable(
        spark, create_scratch_folder(spark, "customers"), CUSTOMER_UPDATES
    )
    customers.start(open_silver(spark, data_dir).unique("customers"))
    customers.merge(CUSTOMER_UPDATES.read(spark, data_dir))
    return customers.read()


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all customer updates in batches and return the SCD Type 2 customer history."""
    history = HistoryTable(
        spark,
        create_scratch_folder(spark, "customer-history"),
        CUSTOMER_UPDATES,
        TRACKED_ATTRIBUTES,
    )
    history.start(open_silver(spark, data_dir).unique("customers"))
    history.catch_up(CUSTOMER_UPDATES.read(spark, data_dir), BACKLOG_BATCHES)
    return history.read()


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all status changes, corrections and new orders, and return the orders table."""
    orders = CurrentTable(spark, create_scratch_folder(spark, "orders"), ORDER_UPDATES)
    orders.start(open_silver(spark, data_dir).unique("orders"))
    orders.catch_up(ORDER_UPDATES.read(spark, data_dir), BACKLOG_BATCHES)
    return orders.read()


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table after replacing the rows of all changed orders."""
    silver = open_silver(spark, data_dir)
    static_inputs = silver.stored([name for name in SALES_INPUTS if name != "orders"])
    fact = SalesFact(spark, create_scratch_folder(spark, "sales-fact"), static_inputs)
    fact.start(silver.unique("orders"))
    fact.merge(ORDER_UPDATES.read(spark, data_dir))
    return fact.read()
