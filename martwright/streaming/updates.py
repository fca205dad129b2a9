"""Streaming jobs that compute hourly event-time counts and each order's current status from out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import ORDER_UPDATES
from martwright.functions.dates import hour_start
from martwright.functions.expressions import aliased_columns
from martwright.functions.text import fingerprint
from martwright.incremental.feeds import usable_updates
from martwright.incremental.merges import deduplicate_changes
from martwright.operators import ROW_NO
from martwright.operators.windows import lag, with_window_columns
from martwright.storage.scratch import materialized
from martwright.streaming.first_arrivals import StreamDeduplicator
from martwright.streaming.job import StreamJob


class HourlyStatusCounter(StreamJob):
    """Counts distinct orders per status and clock hour. Late updates revise the count for their event-time hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._arrivals = StreamDeduplicator(
            is_new=fingerprint("hour_start", "order_status", "order_id")
        )
        self.counts = self._table("counts", "hour_start", "order_status")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_sql = f"{hour_start('changed_at')} AS hour_start"
        return self._arrivals.track(
            usable_updates(stream_df, ORDER_UPDATES).selectExpr(
                ROW_NO, hour_sql, "order_status", "order_id"
            )
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = self._arrivals.firsts(batch_df).selectExpr(
            *self.counts.key, "1L AS order_count"
        )
        if self.counts.exists():
            counts_df = self.counts.rows_for(batch_df).unionByName(counts_df)
        self.counts.add(
            counts_df.groupBy(self.counts.key).agg(
                *aliased_columns(order_count="sum(order_count)")
            ),
            batch_id,
        )


class StatusTracker(StreamJob):
    """Tracks each order's current status, when it took effect and the number of status changes.

    A late update can split an existing status interval, so the full update history is retained and
    every order in a batch is recomputed from its history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._reports = self._table("reports", found_by="order_id")
        self.statuses = self._table("statuses", "order_id")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return usable_updates(stream_df, ORDER_UPDATES).select(
            ROW_NO, "order_id", "order_status", "changed_at"
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reports.add(batch_df, batch_id)
        deduplicated_df = deduplicate_changes(
            self._reports.rows_for(batch_df, on=["order_id"]), "order_id"
        )
        with materialized(self._spark, deduplicated_df) as history_df:
            transitions_df = with_window_columns(
                history_df, ["order_id"], ["changed_at"], before=lag("order_status")
            )
            statuses_df = transitions_df.groupBy("order_id").agg(
                *aliased_columns(
                    order_status="max_by(order_status, changed_at)",
                    last_changed_at="max(changed_at)",
                    status_changes="count_if(order_status != before)",
                    status_since="max(changed_at) FILTER (WHERE order_status IS DISTINCT FROM before)",
                )
            )
            self.statuses.add(statuses_df, batch_id)
