"""Fulfilment reports: seller and shipping lane performance, review scores by delay, and daily backlog."""

from pyspark.sql import DataFrame

from martwright.functions.aggregates import true_ratio, total
from martwright.functions.expressions import aliased_columns
from martwright.operators.calendars import fill_missing_days
from martwright.operators.joins import lookup
from martwright.plans.silver import Silver
from martwright.reports.orders import (
    DAYS_LATE,
    get_dated_orders,
    compute_item_totals,
    build_order_facts,
    compute_order_totals,
)

CLOSED_STATUSES = ("canceled", "unavailable")


def compute_seller_metrics(silver: Silver) -> DataFrame:
    """Compute revenue, review score and late rate per seller. Orders are weighted equally regardless of item count."""
    shipments = compute_item_totals(silver, "seller_id")
    order_outcomes = compute_order_totals(silver).select(
        "order_id", "review_score", "is_late"
    )
    seller_metrics = (
        lookup(
            shipments,
            order_outcomes,
            "order_id",
            "inner",
            spread_by=["seller_id"],
            like=silver.scan("order_items"),
        )
        .groupBy("seller_id")
        .agg(
            *aliased_columns(
                items="sum(item_count)",
                orders="count(*)",
                amount=total("billed"),
                average_review_score="avg(review_score)",
                late_share=true_ratio("is_late"),
            )
        )
    )
    return (
        silver.unique("sellers")
        .join(seller_metrics, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "seller_state",
            "coalesce(items, 0) AS item_count",
            "coalesce(orders, 0) AS order_count",
            "coalesce(amount, 0) AS revenue",
            "average_review_score",
            "late_share",
        )
    )


def compute_lane_metrics(silver: Silver) -> DataFrame:
    """Compute delivery times and late rate for each shipping lane (seller state to customer state).

    Percentiles are exact. They are computed from a histogram of whole days, so even a skewed lane with a
    third of all shipments is reduced to a few hundred rows before sorting.
    """
    items_scan = silver.scan("order_items")
    delivered = build_order_facts(silver).filter(
        "customer_state IS NOT NULL AND delivery_days IS NOT NULL"
    )
    shipments = silver.distinct("order_items", "order_id", "seller_id")
    shipments = lookup(
        shipments,
        silver.unique("sellers"),
        "seller_id",
        "inner",
        spread_by=["order_id"],
        like=items_scan,
    )
    shipments = lookup(
        shipments,
        delivered,
        "order_id",
        "inner",
        spread_by=["seller_id"],
        like=items_scan,
    )

    lane_partition = "PARTITION BY seller_state, customer_state"
    histogram = (
        shipments.groupBy("seller_state", "customer_state", "delivery_days")
        .agg(
            *aliased_columns(
                sent="count(*)", late="count_if(is_late)", promised="count(is_late)"
            )
        )
        .selectExpr(
            "*",
            f"sum(sent) OVER ({lane_partition} ORDER BY delivery_days) AS so_far",
            f"sum(sent) OVER ({lane_partition}) AS all_sent",
        )
    )
    return histogram.groupBy("seller_state", "customer_state").agg(
        *aliased_columns(
            shipments="sum(sent)",
            average_days="sum(sent * delivery_days) / sum(sent)",
            median_days="min(delivery_days) FILTER (WHERE 100 * so_far >= 50 * all_sent)",
            p90_days="min(delivery_days) FILTER (WHERE 100 * so_far >= 90 * all_sent)",
            late_share="try_divide(sum(late), sum(promised))",
        )
    )


def aggregate_scores_by_delay(silver: Silver) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date (negative for early deliveries)."""
    order_review_stats = (
        silver.unique("reviews")
        .filter("review_score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                reviews="count(*)",
                points="sum(review_score)",
                low="count_if(review_score <= 2)",
                commented="count_if(review_comment_message != '')",
            )
        )
    )
    delays = (
        silver.unique("orders")
        .selectExpr("order_id", f"{DAYS_LATE} AS days_late")
        .filter("days_late IS NOT NULL")
    )
    return (
        order_review_stats.join(delays, "order_id")
        .groupBy("days_late")
        .agg(
            *aliased_columns(
                review_count="sum(reviews)",
                average_score="sum(points) / sum(reviews)",
                low_share="sum(low) / sum(reviews)",
                comment_share="sum(commented) / sum(reviews)",
            )
        )
    )


def compute_daily_backlog(silver: Silver) -> DataFrame:
    """Count open and overdue orders at the end of each day, through the last purchase date.

    To avoid exploding orders into one row per open day, each order emits +1 on the day it opens or becomes
    overdue and -1 on the day it is delivered. The backlog is the running sum of these daily deltas.
    """
    order_dates = (
        get_dated_orders(silver)
        .filter(f"order_status NOT IN {CLOSED_STATUSES}")
        .selectExpr(
            "date(order_purchase_timestamp) AS bought",
            "date(order_delivered_customer_date) AS delivered",
            "date_add(date(order_estimated_delivery_date), 1) AS due",
        )
        .selectExpr(
            "bought", "delivered", "if(due IS NULL, NULL, greatest(due, bought)) AS due"
        )
        .selectExpr(
            "*",
            "if(delivered <= bought, 0, 1) AS opens",
            "if(due IS NULL OR delivered <= due, 0, 1) AS falls_due",
        )
    )
    deltas = order_dates.selectExpr(
        "stack(3, bought, true, opens, 0, due, false, 0, falls_due, delivered, false, -opens, -falls_due)"
        " AS (backlog_day, is_purchase, opened, fell_due)"
    )
    daily_deltas = (
        deltas.filter("backlog_day IS NOT NULL")
        .groupBy("backlog_day")
        .agg(
            *aliased_columns(
                has_purchase="max(is_purchase)",
                opened="sum(opened)",
                fell_due="sum(fell_due)",
            )
        )
    )
    purchase_day = "if(has_purchase, backlog_day, NULL)"
    return (
        fill_missing_days(daily_deltas, "backlog_day")
        .selectExpr(
            "backlog_day",
            "sum(opened) OVER (ORDER BY backlog_day) AS open_orders",
            "sum(fell_due) OVER (ORDER BY backlog_day) AS overdue_orders",
            f"min({purchase_day}) OVER () AS first_purchase",
            f"max({purchase_day}) OVER () AS last_purchase",
        )
        .filter("backlog_day BETWEEN first_purchase AND last_purchase")
        .select("backlog_day", "open_orders", "overdue_orders")
    )
