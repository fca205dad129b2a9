"""Forecast daily orders per customer state.

Most states have too few daily orders to estimate their own trend. Trend and weekly seasonality are
therefore fitted once for the whole marketplace, and the forecast is allocated top-down by state share.
"""

from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.operators.calendars import fill_missing_days
from martwright.storage.scratch import materialize

# Exponential decay half-lives in days: short for the trend, long for the more stable state shares.
TREND_HALF_LIFE = 90
SHARE_HALF_LIFE = 365


def forecast_orders(
    order_facts: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily orders for ``horizon_days`` from ``cutoff``, per state with earlier orders."""
    daily = (
        order_facts.filter(
            "order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL"
        )
        .groupBy(
            "customer_state", *aliased_columns(day="date(order_purchase_timestamp)")
        )
        .agg(*aliased_columns(orders="count(*)"))
    )
    daily = materialize(daily, "daily-orders")
    history = daily.filter(f"day < DATE '{cutoff}'")
    day_offset = f"datediff(day, DATE '{cutoff}')"
    weighted_orders = f"sum(orders * pow(2, {day_offset} / {SHARE_HALF_LIFE}))"

    market_orders = f"greatest(market.level + market.slope * {day_offset}, 0) * market.week[weekday(day)]"
    return (
        history.groupBy("customer_state")
        .agg(*aliased_columns(recent=weighted_orders))
        .withColumn(
            "market",
            _fit_market_model(history, cutoff, day_offset, weighted_orders).scalar(),
        )
        .selectExpr(
            "*",
            f"explode(transform(sequence(0, {horizon_days - 1}), n -> date_add(DATE '{cutoff}', n))) AS day",
        )
        .join(daily, ["customer_state", "day"], "left")
        .selectExpr(
            "customer_state",
            "day AS forecast_day",
            "coalesce(orders, 0) AS actual_orders",
            f"{market_orders} * recent / market.recent AS forecast_orders",
        )
    )


def _fit_market_model(
    history: DataFrame, cutoff: date, day_offset: str, weighted_orders: str
) -> DataFrame:
    """Fit a weighted least squares trend and weekday factors to the daily totals, returned as a single struct."""
    day_before_cutoff = history.sparkSession.range(1, numPartitions=1).selectExpr(
        f"date_sub(DATE '{cutoff}', 1) AS day", "0L AS orders"
    )
    totals = (
        history.select("day", "orders")
        .unionByName(day_before_cutoff)
        .groupBy("day")
        .agg(*aliased_columns(orders="sum(orders)"))
    )
    series = fill_missing_days(totals, "day").selectExpr(
        "day",
        "coalesce(orders, 0) AS orders",
        f"double({day_offset}) AS t",
        f"pow(2, t / {TREND_HALF_LIFE}) AS weight",
    )
    weekday_factors = ", ".join(
        f"coalesce(try_divide(avg(if(weekday(day) = {n}, orders, NULL)), avg(orders)), 1)"
        for n in range(7)
    )
    moments = series.agg(
        *aliased_columns(
            t="sum(weight * t) / sum(weight)",
            y="sum(weight * orders) / sum(weight)",
            tt="sum(weight * t * t) / sum(weight)",
            ty="sum(weight * t * orders) / sum(weight)",
            week=f"array({weekday_factors})",
            recent=weighted_orders,
        )
    )
    with_slope = moments.selectExpr(
        "*", "coalesce(try_divide(ty - t * y, tt - t * t), 0) AS slope"
    )
    return with_slope.selectExpr("struct(y - slope * t AS level, slope, week, recent)")
