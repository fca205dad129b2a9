"""Customer history, point-in-time joins and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.datasets import TRACKED_ATTRIBUTES
from martwright.incremental.feeds import never_changed
from martwright.incremental.merges import deduplicate_changes
from martwright.operators.scd import as_of, with_versions_on_change
from martwright.storage.scratch import materialize


def build_customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 customer history from the initial snapshot and all valid updates."""
    changes = deduplicate_changes(
        never_changed(customers).select(updates.columns).unionByName(updates),
        "customer_id",
    )
    changes = materialize(
        changes.select("customer_id", "changed_at", *TRACKED_ATTRIBUTES),
        "customer-changes",
    )
    versioned = with_versions_on_change(
        changes, "customer_id", "changed_at", TRACKED_ATTRIBUTES
    )
    return versioned.filter("version IS NOT NULL")


def join_customer_as_of_purchase(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to its customer's version, city and state as of the purchase timestamp."""
    purchases = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    attributes = ["version", "customer_city", "customer_state"]
    return as_of(
        purchases, history, "customer_id", "order_purchase_timestamp", attributes
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row for each value in ``new_df`` that differs from ``old_df`` or belongs to a new key.

    Both snapshots must have one row per key. Keys missing from ``new_df`` are treated as unchanged.
    """
    old_values = old_df.selectExpr(key, f"struct({', '.join(columns)}) AS before")
    stack_args = ", ".join(
        f"'{column}', string(before.{column}), string({column})" for column in columns
    )
    return (
        new_df.join(old_values, key, "left")
        .selectExpr(
            key,
            "if(before IS NULL, 'added', 'changed') AS change_type",
            f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("change_type = 'added' OR old_value IS DISTINCT FROM new_value")
        .select(key, "column_name", "change_type", "old_value", "new_value")
    )
