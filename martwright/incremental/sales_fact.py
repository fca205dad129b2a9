"""Incremental maintenance of the sales fact table, keyed by order."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import ORDER_UPDATES
from martwright.incremental.feeds import usable_updates
from martwright.incremental.merges import CurrentTable
from martwright.plans.facts import sales_fact
from martwright.plans.sales import (
    filter_inputs_by_orders,
    build_key_only_dimensions,
    build_sales,
    override_inputs,
)
from martwright.plans.silver import Silver
from martwright.storage.scratch import materialized
from martwright.storage.tables import SegmentedTable


class SalesFact:
    """The persisted sales fact table and its source orders. All other silver tables are treated as static."""

    def __init__(self, spark: SparkSession, folder: str, silver: Silver):
        self._spark = spark
        self._silver = silver
        self._orders = CurrentTable(spark, f"{folder}/orders", ORDER_UPDATES)
        self._fact = SegmentedTable(
            spark, f"{folder}/fact_sales", ["order_id"], bucketed=False
        )

    def exists(self) -> bool:
        return self._orders.exists() and self._fact.exists()

    def start(self, orders: DataFrame) -> None:
        """Run a full load of the fact table from silver orders with one row per id."""
        self._orders.start(orders)
        self._fact.replace(
            sales_fact(
                build_sales(self._inputs(self._orders.stored.read().drop("changed_at")))
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Replace the fact rows of only those orders that appear in a batch of raw updates.

        Rows are rebuilt from each order's latest version, regardless of which batch it arrived in. If a merge
        fails between the two table writes, retrying it therefore completes it.
        """
        self._orders.merge(updates)
        latest_orders = self._orders.stored.rows_for(
            usable_updates(updates, ORDER_UPDATES)
        )
        with materialized(self._spark, latest_orders.drop("changed_at")) as changed:
            self._fact.add(
                sales_fact(
                    build_sales(filter_inputs_by_orders(self._inputs(changed), changed))
                )
            )

    def read(self) -> DataFrame:
        return self._fact.read()

    def _inputs(self, orders: DataFrame) -> Silver:
        return override_inputs(self._silver, orders=orders, **self._repeated_keys)

    @cached_property
    def _repeated_keys(self) -> dict[str, DataFrame]:
        return build_key_only_dimensions(self._silver)
