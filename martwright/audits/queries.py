"""Audit queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.audits import keys, values
from martwright.datasets import DATASETS, ORDER_ITEMS, ORDER_UPDATES, ORDERS
from martwright.operators import ROW_NO
from martwright.operators.profiling import profile_values
from martwright.plans.silver import open_silver


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding and value frequencies for every source column before validation."""
    return profile_values(
        {
            name: dataset.read(spark, data_dir).drop(ROW_NO)
            for name, dataset in DATASETS.items()
        }
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that pass validation but silently become null when cast."""
    return values.find_coercion_losses(
        {name: dataset.read(spark, data_dir) for name, dataset in DATASETS.items()}
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and sellers account for at least 1% of a raw table's rows."""
    items_df = ORDER_ITEMS.read(spark, data_dir)
    return values.find_heavy_hitters(
        {
            "customer_id": ORDERS.read(spark, data_dir),
            "product_id": items_df,
            "seller_id": items_df,
        }
    )


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order updates that arrive more than an hour out of order."""
    return values.find_late_arrivals(ORDER_UPDATES.read(spark, data_dir), "order_id")


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that became duplicates after trimming."""
    return keys.find_key_collisions(open_silver(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys with conflicting values per column, showing what keep-first deduplication discards."""
    return keys.count_key_conflicts(
        {name: dataset.read(spark, data_dir) for name, dataset in DATASETS.items()}
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row after cleaning."""
    return keys.find_orphan_keys(open_silver(spark, data_dir))
