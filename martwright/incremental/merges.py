"""Persisted tables that are maintained by merging batches of change records.

A merge reads the existing rows for the keys in its batch, recomputes them and writes only those rows, in
a single commit. An interrupted merge leaves the table unchanged and is safe to retry.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import Dataset
from martwright.incremental.feeds import (
    arrival_batches,
    latest_versions,
    never_changed,
    unusable_updates,
    usable_updates,
)
from martwright.operators import ROW_NO
from martwright.operators.dedup import last_per_key
from martwright.operators.scd import with_versions_on_change
from martwright.session import run_concurrently
from martwright.storage.scratch import materialized
from martwright.storage.tables import SegmentedTable


class MergedTable(ABC):
    """A table stored under ``<folder>/rows``, with invalid updates quarantined under ``<folder>/set_aside``."""

    def __init__(self, spark: SparkSession, folder: str, feed: Dataset):
        self._spark = spark
        self._feed = feed
        self.stored = SegmentedTable(spark, f"{folder}/rows", [feed.key])
        self.set_aside = SegmentedTable(spark, f"{folder}/set_aside", [ROW_NO])

    @abstractmethod
    def start(self, df: DataFrame) -> None:
        """Run the initial load from cleaned data with one row per key."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the public view of the table."""

    @abstractmethod
    def _merge_usable(self, updates: DataFrame) -> None: ...

    def exists(self) -> bool:
        return self.stored.exists()

    def merge(self, updates: DataFrame) -> None:
        """Upsert one batch of raw updates. New keys are inserted and nothing is deleted."""
        run_concurrently(
            self._spark,
            lambda: self.set_aside.add(unusable_updates(updates, self._feed)),
            lambda: self._merge_usable(usable_updates(updates, self._feed)),
        )

    def catch_up(self, backlog: DataFrame, num_batches: int) -> None:
        """Merge a backlog in batches, in arrival order, so that a failure loses only the batch in progress."""
        for batch in arrival_batches(backlog, num_batches):
            self.merge(batch)


class CurrentTable(MergedTable):
    """SCD Type 1 table that keeps the latest record for each key."""

    def start(self, df: DataFrame) -> None:
        self.stored.replace(self._own_columns(never_changed(df)))

    def read(self) -> DataFrame:
        return self.stored.read().drop(ROW_NO)

    def _merge_usable(self, updates: DataFrame) -> None:
        candidates = self.stored.rows_for(updates).unionByName(
            self._own_columns(updates)
        )
        self.stored.add(latest_versions(candidates, self._feed.key))

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(ROW_NO, *self._feed.columns)


class HistoryTable(MergedTable):
    """SCD Type 2 table that adds a version whenever a value in ``tracked_columns`` changes.

    No-op updates are stored too, but hidden from readers. A late-arriving update that precedes one of
    them can turn it into a change, and the adjacent versions are then closed and renumbered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Dataset,
        tracked_columns: Sequence[str],
    ):
        super().__init__(spark, folder, feed)
        self._tracked = tracked_columns
        self._change_columns = [ROW_NO, feed.key, *tracked_columns, "changed_at"]

    def start(self, df: DataFrame) -> None:
        initial_versions = never_changed(df).selectExpr(
            *self._change_columns,
            "changed_at AS effective_start_date",
            "1 AS version",
            "cast(NULL AS timestamp_ntz) AS effective_end_date",
            "true AS is_current",
        )
        self.stored.replace(initial_versions)

    def read(self) -> DataFrame:
        validity_columns = ("effective_start_date", "effective_end_date", "is_current")
        return (
            self.stored.read()
            .filter("version IS NOT NULL")
            .select(self._feed.key, "version", *self._tracked, *validity_columns)
        )

    def _merge_usable(self, updates: DataFrame) -> None:
        key = self._feed.key
        existing = self.stored.rows_for(updates).select(self._change_columns)
        deduplicated = deduplicate_changes(
            existing.unionByName(updates.select(self._change_columns)), key
        )
        with materialized(self._spark, deduplicated) as changes:
            self.stored.add(
                with_versions_on_change(changes, key, "changed_at", self._tracked)
            )


def deduplicate_changes(changes: DataFrame, key: str) -> DataFrame:
    """Deduplicate changes by key and ``changed_at``, keeping the last to arrive."""
    return last_per_key(changes, [key, "changed_at"])
