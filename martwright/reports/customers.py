"""Customer reports: RFM scoring, cohort retention and identity resolution."""

from pyspark.sql import DataFrame

from martwright.functions.aggregates import total
from martwright.functions.dates import month_start
from martwright.functions.expressions import aliased_columns
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup
from martwright.operators.windows import running_sum, with_window_columns
from martwright.storage.scratch import materialize, write_scratch

SCORE_LEVELS = 5

# Numeric SQL expression for each RFM measure; higher is always better.
_RFM_MEASURES = {
    "recency": "unix_date(last_day)",
    "frequency": "frequency",
    "monetary": "monetary",
}


def _filter_valid_purchases(order_facts: DataFrame) -> DataFrame:
    return order_facts.filter(
        "order_purchase_timestamp IS NOT NULL AND customer_unique_id != ''"
    )


def compute_rfm_scores(order_facts: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of buyers ranked strictly lower, so ties get
    the same score. Only distinct values are ranked; buyers are then compared with each score's minimum threshold.
    """
    buyer_aggs = aliased_columns(
        last_day="date(max(order_purchase_timestamp))",
        frequency="count(*)",
        monetary=total("order_value"),
    )
    buyers_table = write_scratch(
        _filter_valid_purchases(order_facts)
        .groupBy("customer_unique_id")
        .agg(*buyer_aggs),
        "buyers",
    )
    buyers = buyers_table.read(order_facts.sparkSession)

    measures = ", ".join(
        f"'{name}', cast({expr} AS decimal(38,2))"
        for name, expr in _RFM_MEASURES.items()
    )
    values = buyers.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {measures}) AS (measure, value)"
    )
    values = materialize(
        values.groupBy("measure", "value").agg(*aliased_columns(holders="count(*)")),
        "buyer-values",
    )
    ranked = with_window_columns(
        values, ["measure"], ["value"], not_better=running_sum("holders")
    )
    scored = ranked.selectExpr(
        "*",
        f"1 + {SCORE_LEVELS} * (not_better - holders) DIV {buyers_table.row_count} AS score",
    )

    levels = range(2, SCORE_LEVELS + 1)
    threshold_exprs = ", ".join(
        f"min(value) FILTER (WHERE measure = '{name}' AND score >= {level}) AS {name}_{level}"
        for name in _RFM_MEASURES
        for level in levels
    )
    thresholds = scored.selectExpr(
        f"struct(int(max(value) FILTER (WHERE measure = 'recency')) AS today, {threshold_exprs})"
    )
    return buyers.withColumn("bar", thresholds.scalar()).selectExpr(
        "customer_unique_id",
        "bar.today - unix_date(last_day) AS recency_days",
        "frequency",
        "monetary",
        *(
            "1"
            + "".join(f" + if({expr} >= bar.{name}_{level}, 1, 0)" for level in levels)
            + f" AS {name}_score"
            for name, expr in _RFM_MEASURES.items()
        ),
    )


def compute_retention(order_facts: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    activity = _filter_valid_purchases(order_facts).selectExpr(
        "customer_unique_id", f"{month_start('order_purchase_timestamp')} AS month"
    )
    # Each buyer, then each cohort, is reduced to one row per month, which bounds partition size in both windows.
    return (
        activity.distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month"
        )
        .groupBy("cohort_month", "month")
        .agg(*aliased_columns(active_buyers="count(*)"))
        .selectExpr(
            "cohort_month",
            "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_since",
            "active_buyers",
            "first(active_buyers) OVER (PARTITION BY cohort_month ORDER BY month) AS cohort_size",
        )
        .selectExpr("*", "active_buyers / cohort_size AS retention")
    )


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Group accounts transitively linked by shared person IDs, using the minimum ``customer_id`` as the group ID.

    ``accounts`` holds every historical ``customer_unique_id`` for each ``customer_id``. Empty IDs create no links.
    """
    links = materialize(
        accounts.select("customer_id", "customer_unique_id").distinct(), "account-links"
    )
    valid_links = links.filter("customer_unique_id != ''")
    # Linking a person's accounts to their minimum account ID connects them all with one edge per account.
    min_account_ids = valid_links.groupBy("customer_unique_id").agg(
        *aliased_columns(other="min(customer_id)")
    )
    edges = lookup(
        valid_links, min_account_ids, "customer_unique_id", spread_by=["customer_id"]
    )
    components = materialize(
        connected_components(edges.selectExpr("customer_id AS node", "other")),
        "linked-accounts",
    )

    groups = components.groupBy("component").agg(
        *aliased_columns(lowest="min(node)", size="count(*)")
    )
    members = lookup(
        components, groups, "component", spread_by=["node"]
    ).withColumnRenamed("node", "customer_id")
    return (
        links.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(lowest, customer_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
