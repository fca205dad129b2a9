"""Order-grain tables that revenue and delivery reports can build on without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from martwright.functions.aggregates import total
from martwright.functions.expressions import aliased_columns
from martwright.operators import ROW_NO
from martwright.operators.export import write_sorted
from martwright.operators.joins import lookup
from martwright.plans.sales import DELIVERY_DAYS, TOTAL_SALE
from martwright.plans.silver import Silver

DAYS_LATE = (
    "datediff(date(order_delivered_customer_date), date(order_estimated_delivery_date))"
)
IS_LATE = f"({DAYS_LATE} > 0)"


def get_dated_orders(silver: Silver) -> DataFrame:
    """Return the deduplicated orders that have a purchase timestamp."""
    return silver.unique("orders").filter("order_purchase_timestamp IS NOT NULL")


def with_customer(orders: DataFrame, silver: Silver, *attributes: str) -> DataFrame:
    """Add attributes of each order's customer, null if the customer is unknown."""
    customers = silver.unique("customers").select("customer_id", *attributes)
    return lookup(
        orders,
        customers,
        "customer_id",
        spread_by=["order_id"],
        like=silver.scan("orders"),
    )


def compute_item_totals(silver: Silver, *extra_keys: str) -> DataFrame:
    """Aggregate item counts, amounts and freight by order id and any ``extra_keys``."""
    return (
        silver.rows("order_items")
        .selectExpr("order_id", *extra_keys, "freight_value", f"{TOTAL_SALE} AS amount")
        .groupBy("order_id", *extra_keys)
        .agg(
            *aliased_columns(
                item_count="count(*)",
                billed=total("amount"),
                freight=total("freight_value"),
                unreadable_items="count_if(amount IS NULL)",
            )
        )
    )


def compute_payment_totals(silver: Silver) -> DataFrame:
    totals = aliased_columns(
        paid=total("payment_value"),
        unreadable_payments="count_if(payment_value IS NULL)",
    )
    return silver.rows("payments").groupBy("order_id").agg(*totals)


def compute_order_totals(silver: Silver) -> DataFrame:
    """Return one row per order with its amounts, review score and delivery metrics.

    Items, payments and reviews are aggregated per order before joining. This prevents fan-out and lets
    Spark eliminate any join whose columns a report does not use.
    """
    scores = (
        silver.unique("reviews")
        .groupBy("order_id")
        .agg(*aliased_columns(review_score="avg(review_score)"))
    )
    orders = silver.unique("orders")
    for aggregated in (
        compute_item_totals(silver),
        compute_payment_totals(silver),
        scores,
    ):
        orders = orders.join(aggregated, "order_id", "left")
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "coalesce(item_count, 0) AS item_count",
        "coalesce(billed, 0) AS order_value",
        "coalesce(paid, 0) AS paid_value",
        "review_score",
        f"{DELIVERY_DAYS} AS delivery_days",
        f"{IS_LATE} AS is_late",
    )


def build_order_facts(silver: Silver) -> DataFrame:
    """Enrich :func:`compute_order_totals` with the customer's unique id and state."""
    totals = compute_order_totals(silver)
    customer_columns = ("customer_unique_id", "customer_state")
    return with_customer(totals, silver, *customer_columns).select(
        "order_id", "customer_id", *customer_columns, *totals.columns[2:]
    )


def get_last_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's last review in source order, along with its review count."""
    last_review_expr = (
        f"max_by(struct(review_id, review_score, review_answer_timestamp), {ROW_NO})"
    )
    return (
        reviews.groupBy("order_id")
        .agg(*aliased_columns(last=last_review_expr, review_count="count(*)"))
        .select("order_id", "last.*", "review_count")
    )


def export_by_customer(orders: DataFrame, path: str) -> DataFrame:
    """Write and number all orders, sorted by customer, purchase time (nulls last) and source order."""
    exported = orders.select(
        ROW_NO, "customer_id", "order_id", "order_purchase_timestamp"
    )
    return write_sorted(
        exported,
        ["customer_id", asc_nulls_last("order_purchase_timestamp"), ROW_NO],
        path,
    )
