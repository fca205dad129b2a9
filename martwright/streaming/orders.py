"""Streaming jobs for order validation, revenue aggregation and review matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import ORDERS, REVIEWS, Dataset
from martwright.functions.aggregates import total
from martwright.functions.dates import time_literal
from martwright.functions.expressions import aliased_columns
from martwright.functions.text import fingerprint
from martwright.operators import ROW_NO
from martwright.operators.joins import lookup
from martwright.operators.profiling import union_tables
from martwright.operators.validation import (
    REASON_MISSING_VALUE,
    REASON_DUPLICATE_KEY,
    REASON_DUPLICATE_ROW,
)
from martwright.plans.facts import revenue_by_state, aggregate_revenue
from martwright.plans.sales import (
    SALES_INPUTS,
    filter_inputs_by_orders,
    build_weighted_sales,
)
from martwright.plans.silver import Silver, to_silver
from martwright.session import run_concurrently
from martwright.storage.scratch import materialized
from martwright.streaming.first_arrivals import StreamDeduplicator
from martwright.streaming.job import StreamJob

KEPT = "kept"

_PLACED_AT = "order_purchase_timestamp"
_ANSWERED_AT = "review_answer_timestamp"


def _is_complete_sql(dataset: Dataset, prefix: str = "") -> str:
    return (
        "("
        + " AND ".join(f"{prefix}{name} IS NOT NULL" for name in dataset.required)
        + ")"
    )


def _dedup_key_sql(dataset: Dataset, prefix: str = "") -> str:
    """Build the dedup key expression. It is null for incomplete rows, so a later corrected row is not a duplicate."""
    return f"if({_is_complete_sql(dataset, prefix)}, {fingerprint(prefix + dataset.key)}, NULL)"


class StreamValidator(StreamJob):
    """Validates a keyed dataset's stream, writing cleaned valid rows to silver and quarantining the rest.

    The checks match batch validation, except that an accepted row is not retroactively rejected when a
    duplicate key arrives. Silver rows keep their raw key in ``delivered_key``.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        super().__init__(spark, folder)
        self._dataset = dataset
        self._arrivals = StreamDeduplicator(
            first_copy=fingerprint(*dataset.columns),
            first_of_key=_dedup_key_sql(dataset),
        )
        self.silver = self._table("silver")
        self.quarantine = self._table("quarantine")

    def outcomes(self) -> DataFrame:
        """Return the raw key and validation outcome of every row processed so far."""
        key = self._dataset.key
        valid_df = self.silver.read().selectExpr(
            ROW_NO, f"delivered_key AS {key}", f"'{KEPT}' AS outcome"
        )
        return valid_df.unionByName(
            self.quarantine.read().selectExpr(ROW_NO, key, "reject_reason AS outcome")
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._arrivals.track(stream_df)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = (ROW_NO, *self._dataset.columns)
        reason_sql = f"""CASE
            WHEN NOT first_copy THEN '{REASON_DUPLICATE_ROW}'
            WHEN NOT {_is_complete_sql(self._dataset)} THEN '{REASON_MISSING_VALUE}'
            ELSE '{REASON_DUPLICATE_KEY}'
        END AS reject_reason"""
        # Materialize only the row numbers and reasons of rejected rows; Spark broadcasts them if they are few.
        rejected_df = (
            self._arrivals.flag(batch_df)
            .filter("NOT first_of_key")
            .selectExpr(ROW_NO, reason_sql)
        )
        with materialized(self._spark, rejected_df) as reasons_df:
            data_df = self._arrivals.rows(batch_df).selectExpr(*columns)
            valid_df = data_df.join(reasons_df, ROW_NO, "anti").selectExpr(
                "*", f"{self._dataset.key} AS delivered_key"
            )
            run_concurrently(
                self._spark,
                lambda: self.silver.add(
                    to_silver(valid_df, leave=("delivered_key",)), batch_id
                ),
                lambda: self.quarantine.add(data_df.join(reasons_df, ROW_NO), batch_id),
            )


class RevenueMart(StreamJob):
    """Incrementally aggregates new orders' sales into the revenue mart. Assumes the other silver tables are complete."""

    def __init__(self, spark: SparkSession, folder: str, silver: Silver):
        super().__init__(spark, folder)
        self._silver = silver.stored(
            [name for name in SALES_INPUTS if name != ORDERS.name]
        )
        self._arrivals = StreamDeduplicator(is_new=_dedup_key_sql(ORDERS))
        self._sums = self._table("revenue_sums", "customer_state")

    def read(self) -> DataFrame:
        return revenue_by_state(self._sums.read())

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._arrivals.track(stream_df)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            self._spark, to_silver(self._arrivals.firsts(batch_df))
        ) as orders_df:
            batch_revenue_df = aggregate_revenue(
                build_weighted_sales(filter_inputs_by_orders(self._silver, orders_df))
            )
            by_state = (
                self._sums.read_or_empty(batch_revenue_df)
                .unionByName(batch_revenue_df)
                .groupBy("customer_state")
            )
            aggregations = aliased_columns(
                total_orders="sum(total_orders)",
                total_revenue=total("total_revenue"),
                priced_rows="sum(priced_rows)",
            )
            self._sums.add(by_state.agg(*aggregations), batch_id)


def union_orders_and_reviews(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Union the raw order and review streams for :class:`ReviewMatcher`, so one checkpoint covers both."""
    order_events_df = orders_df.selectExpr(
        ROW_NO, f"struct({', '.join(ORDERS.required)}) AS placed"
    )
    review_events_df = reviews_df.selectExpr(
        ROW_NO,
        f"struct({', '.join(REVIEWS.required)}, review_answer_timestamp) AS reviewed",
    )
    return order_events_df.unionByName(review_events_df, allowMissingColumns=True)


class ReviewMatcher(StreamJob):
    """Joins orders to reviews answered within ``days`` of the purchase, regardless of which arrives first."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 30):
        super().__init__(spark, folder)
        self._days = days
        self._arrivals = StreamDeduplicator(
            new_order=_dedup_key_sql(ORDERS, "placed."),
            new_review=_dedup_key_sql(REVIEWS, "reviewed."),
        )
        self._orders = self._table("orders")
        self._reviews = self._table("reviews")
        self.matches = self._table("matches")

    def read(self) -> DataFrame:
        """Return all matches, plus the orders that are still unmatched with null review columns."""
        matches_df = self.matches.read()
        unmatched_df = self._orders.read().join(
            matches_df.select("order_row_no").distinct(), "order_row_no", "anti"
        )
        return matches_df.unionByName(
            unmatched_df.select("order_row_no", "order_id"), allowMissingColumns=True
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._arrivals.track(stream_df)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self._spark, self._arrivals.firsts(batch_df)) as events_df:
            orders_df = events_df.filter("placed IS NOT NULL").selectExpr(
                f"{ROW_NO} AS order_row_no", "placed.*"
            )
            orders_df = to_silver(orders_df).select(
                "order_row_no", "order_id", _PLACED_AT
            )
            reviews_df = to_silver(
                events_df.filter("placed IS NULL").selectExpr(
                    f"{ROW_NO} AS review_row_no", "reviewed.*"
                )
            )
            prior_orders_df = self._near(
                self._orders.read_or_empty(orders_df),
                _PLACED_AT,
                reviews_df,
                _ANSWERED_AT,
            )
            prior_reviews_df = self._near(
                self._reviews.read_or_empty(reviews_df),
                _ANSWERED_AT,
                orders_df,
                _PLACED_AT,
            )
            matches_df = union_tables(
                [
                    self._matching(
                        union_tables([prior_reviews_df, reviews_df]), orders_df
                    ),
                    self._matching(reviews_df, prior_orders_df),
                ]
            )
            # Commit the matches first; otherwise a replay could see this batch as both stored and new and match it twice.
            self.matches.add(matches_df, batch_id)
            run_concurrently(
                self._spark,
                lambda: self._orders.add(orders_df, batch_id),
                lambda: self._reviews.add(reviews_df, batch_id),
            )

    def _near(
        self,
        stored_df: DataFrame,
        stored_time_column: str,
        batch_df: DataFrame,
        batch_time_column: str,
    ) -> DataFrame:
        """Filter stored rows to within ``days`` of the batch's time range. Parquet statistics enable data skipping."""
        if not stored_df.inputFiles():
            return stored_df
        min_time, max_time = batch_df.selectExpr(
            f"min({batch_time_column})", f"max({batch_time_column})"
        ).first()
        if min_time is None:
            return stored_df.filter("false")
        margin = timedelta(days=self._days)
        return stored_df.filter(
            f"{stored_time_column} BETWEEN {time_literal(min_time - margin)} AND {time_literal(max_time + margin)}"
        )

    def _matching(self, reviews_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        return (
            lookup(
                reviews_df, orders_df, "order_id", "inner", spread_by=["review_row_no"]
            )
            .filter(
                f"{_ANSWERED_AT} - {_PLACED_AT} BETWEEN INTERVAL 0 DAYS AND INTERVAL {self._days} DAYS"
            )
            .select(
                "order_row_no", "review_row_no", "order_id", "review_id", "review_score"
            )
        )
