"""The two fact tables and two data marts of the star schema."""

from pyspark.sql import DataFrame

from martwright.functions.aggregates import total
from martwright.functions.expressions import aliased_columns
from martwright.plans.schemas import GOLD_TABLES
from martwright.plans.silver import Silver

# Aggregates over weighted sales rows.
SALES_REVENUE = total("total_sale * copies")
_PRICED_ROW_COUNT = "sum(if(total_sale IS NULL, 0, copies))"


def sales_fact(sales: DataFrame) -> DataFrame:
    """Select the twelve fact columns from the sales rows, keeping any resulting duplicates."""
    return sales.select(*GOLD_TABLES["fact_sales"].columns)


def review_fact(silver: Silver) -> DataFrame:
    """Return the distinct reviews with their scores and timestamps, excluding comments."""
    return silver.distinct("reviews", *GOLD_TABLES["fact_reviews"].columns)


def aggregate_revenue(weighted_sales: DataFrame) -> DataFrame:
    """Aggregate revenue mart totals by non-null customer state. Totals are additive across sets of orders."""
    agg_exprs = aliased_columns(
        total_orders="sum(copies)",
        total_revenue=SALES_REVENUE,
        priced_rows=_PRICED_ROW_COUNT,
    )
    return (
        weighted_sales.filter("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(*agg_exprs)
    )


def revenue_by_state(state_totals: DataFrame) -> DataFrame:
    """Build the revenue mart from the output of :func:`aggregate_revenue`.

    Metrics use the sales row grain: ``total_orders`` counts rows, and two payments double an item's revenue.
    """
    return state_totals.selectExpr(
        "customer_state",
        "total_orders",
        "total_revenue",
        "try_divide(double(total_revenue), priced_rows) AS average_order_value",
    )


def compute_kpis(weighted_sales: DataFrame) -> DataFrame:
    """Return one row of overall KPIs. IDs use distinct counts; amounts and scores count once per sales row."""
    return weighted_sales.selectExpr(
        "count(DISTINCT customer_id) AS total_customers",
        "count(DISTINCT order_id) AS total_orders",
        "count(DISTINCT product_id) AS total_products",
        "count(DISTINCT seller_id) AS total_sellers",
        f"{SALES_REVENUE} AS total_revenue",
        f"try_divide(double({SALES_REVENUE}), {_PRICED_ROW_COUNT}) AS average_order_value",
        "try_divide(sum(score_sum), sum(score_count)) AS average_review_score",
    )
