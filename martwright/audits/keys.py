"""Audits of primary and foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martwright.datasets import DATASETS, Dataset
from martwright.functions.expressions import aliased_columns
from martwright.operators import ROW_NO
from martwright.operators.profiling import union_tables
from martwright.operators.validation import is_complete
from martwright.plans.silver import Silver

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("payments", "order_id", "orders"),
    ("reviews", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("products", "product_category_name", "translation"),
)


def find_key_collisions(silver: Silver) -> DataFrame:
    """Find primary keys that were distinct during validation but became duplicates after trimming."""
    return union_tables(
        silver.rows(name)
        .selectExpr(f"{dataset.key} AS key_value", ROW_NO)
        .groupBy("key_value")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                first_row_no=f"min({ROW_NO})",
                last_row_no=f"max({ROW_NO})",
            )
        )
        .filter("row_count > 1")
        .selectExpr(f"'{name}' AS table_name", "*")
        for name, dataset in DATASETS.items()
        if dataset.key
    )


def count_key_conflicts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each keyed table, count the keys with conflicting values per column and the keys with any conflict.

    Validation keeps the first row per key, so these counts show where later corrections are discarded.
    """
    return union_tables(
        _count_dataset_conflicts(raw_tables[name], dataset)
        for name, dataset in DATASETS.items()
        if dataset.key
    )


def _count_dataset_conflicts(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    columns = [name for name in dataset.columns if name != dataset.key]
    conflict_exprs = {
        name: f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name}))"
        for name in columns
    }
    return (
        raw_df.filter(is_complete(raw_df, dataset.required))
        .groupBy(dataset.key)
        .agg(*aliased_columns(**conflict_exprs))
        .filter(" OR ".join(columns))
        .selectExpr(
            "count(*) AS repeated_keys",
            *(f"count_if({name}) AS {name}" for name in columns),
        )
        .unpivot("repeated_keys", columns, "column_name", "conflicting_keys")
        .selectExpr(
            f"'{dataset.name}' AS table_name",
            "column_name",
            "conflicting_keys",
            "repeated_keys",
        )
    )


def find_orphan_keys(silver: Silver) -> DataFrame:
    """Find foreign key values missing from their parent table, with the number of affected rows for each.

    In the sales table, these rows either get nulls or are dropped.
    """
    return union_tables(
        silver.rows(table)
        .filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*aliased_columns(row_count="count(*)"))
        .join(silver.distinct(parent_table, column), column, "anti")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS key_value",
            "row_count",
        )
        for table, column, parent_table in FOREIGN_KEYS
    )
