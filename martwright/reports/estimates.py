"""Approximate dashboard metrics that shuffle fixed-size sketches instead of raw IDs."""

from pyspark.sql import DataFrame

from martwright.functions.dates import elapsed, month_start
from martwright.functions.expressions import aliased_columns
from martwright.operators.calendars import fill_missing_days
from martwright.operators.joins import lookup
from martwright.plans.silver import Silver
from martwright.reports.orders import get_dated_orders, with_customer

# HyperLogLog with 2^14 buckets has a standard error of 0.8 percent, so it stays well within 5 percent.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _hll_sketch_expr(id_column: str) -> str:
    # The sketch ignores empty strings, which are valid IDs here. Hash first so they are counted.
    return f"hll_sketch_agg(xxhash64({id_column}), {HLL_LG_CONFIG_K})"


def _approx_distinct_expr(id_column: str) -> str:
    return f"hll_sketch_estimate({_hll_sketch_expr(id_column)})"


def estimate_monthly_counts(silver: Silver) -> DataFrame:
    """Count orders and estimate distinct customers, products and sellers per purchase month."""
    month_expr = f"{month_start('order_purchase_timestamp')} AS purchase_month"
    orders = get_dated_orders(silver).selectExpr("order_id", "customer_id", month_expr)
    items = silver.values("order_items", "order_id", "product_id", "seller_id")
    sold_items = lookup(
        items,
        orders,
        "order_id",
        "inner",
        spread_by=["product_id"],
        like=silver.scan("order_items"),
    )
    order_aggs = aliased_columns(
        total_customers=_approx_distinct_expr("customer_id"), total_orders="count(*)"
    )
    item_aggs = aliased_columns(
        total_products=_approx_distinct_expr("product_id"),
        total_sellers=_approx_distinct_expr("seller_id"),
    )
    return (
        orders.groupBy("purchase_month")
        .agg(*order_aggs)
        .join(
            sold_items.groupBy("purchase_month").agg(*item_aggs),
            "purchase_month",
            "left",
        )
        .fillna(0)
    )


def estimate_active_customers(silver: Silver) -> DataFrame:
    """Return daily order counts with rolling 30-day and cumulative estimates of distinct customers.

    The windows merge one sketch per day, so each order is read once rather than thirty times.
    """
    daily = (
        get_dated_orders(silver)
        .groupBy(*aliased_columns(order_day="date(order_purchase_timestamp)"))
        .agg(
            *aliased_columns(
                orders="count(*)", customers=_hll_sketch_expr("customer_id")
            )
        )
    )
    estimate_template = "hll_sketch_estimate(hll_union_agg(customers, true) OVER (ORDER BY order_day ROWS {} PRECEDING))"
    return fill_missing_days(daily, "order_day").selectExpr(
        "order_day",
        "coalesce(orders, 0) AS order_count",
        f"{estimate_template.format(29)} AS active_30d",
        f"{estimate_template.format('UNBOUNDED')} AS customers_to_date",
    )


def estimate_delivery_percentiles(silver: Silver) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times, in whole hours, per customer state."""
    hours_expr = elapsed(
        "hour", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    delivery_times = silver.unique("orders").selectExpr(
        "order_id", "customer_id", f"{hours_expr} AS hours"
    )
    return (
        with_customer(delivery_times, silver, "customer_state")
        .groupBy("customer_state")
        .agg(
            *aliased_columns(
                order_count="count(hours)",
                at=f"approx_percentile(hours, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
            )
        )
        .filter("customer_state IS NOT NULL AND order_count > 0")
        .selectExpr(
            "customer_state",
            "order_count",
            "at[0] AS p50_hours",
            "at[1] AS p90_hours",
            "at[2] AS p99_hours",
        )
    )
