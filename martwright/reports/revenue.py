"""Revenue by category, day, product and payment method."""

from pyspark.sql import DataFrame

from martwright.functions.aggregates import total
from martwright.functions.dates import month_start
from martwright.functions.expressions import literal, aliased_columns
from martwright.operators.calendars import fill_missing_days
from martwright.operators.dedup import top_per_key
from martwright.operators.joins import lookup
from martwright.plans.dimensions import product_dimension
from martwright.plans.sales import TOTAL_SALE
from martwright.plans.silver import Silver
from martwright.reports.orders import get_dated_orders
from martwright.storage.scratch import materialize

PAYMENT_METHODS = ("credit_card", "debit_card", "bank_slip", "voucher")


def rollup_by_month_and_category(silver: Silver) -> DataFrame:
    """Roll up items, orders and revenue by year, month and English category, with subtotals and a grand total.

    ``detail_level`` is the number of those dimensions a row is grouped by. An order counts once in each of
    its categories and once in every subtotal.
    """
    categories = product_dimension(silver).select(
        "product_id", "product_category_name_english"
    )
    order_category_totals = (
        lookup(
            silver.rows("order_items"),
            categories,
            "product_id",
            like=silver.scan("order_items"),
        )
        .selectExpr(
            "order_id",
            "coalesce(product_category_name_english, 'unknown') AS category",
            f"{TOTAL_SALE} AS amount",
        )
        .groupBy("order_id", "category")
        .agg(*aliased_columns(items="count(*)", amount="sum(amount)"))
        .join(get_dated_orders(silver), "order_id")
        .selectExpr(
            "year(order_purchase_timestamp) AS order_year",
            "month(order_purchase_timestamp) AS order_month",
            "category",
            "items",
            "amount",
            # Flag one category per order so the distinct order count can be computed as a sum.
            "row_number() OVER (PARTITION BY order_id ORDER BY category) = 1 AS stands_for_order",
        )
    )
    # A rollup of empty input has no grand total; a placeholder row with a null year guarantees one.
    placeholder = order_category_totals.sparkSession.range(
        1, numPartitions=1
    ).selectExpr("0L AS items")
    return (
        order_category_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("order_year", "order_month", "category")
        .agg(
            *aliased_columns(
                detail_level="3 - bit_count(grouping_id())",
                item_count="sum(items)",
                order_count="if(grouping(category) = 0, count(*), count_if(stands_for_order))",
                revenue=total("amount"),
            )
        )
        .filter("order_year IS NOT NULL OR detail_level = 0")
        .select(
            "detail_level",
            "order_year",
            "order_month",
            "category",
            "item_count",
            "order_count",
            "revenue",
        )
    )


def aggregate_by_state_and_day(order_facts: DataFrame) -> DataFrame:
    """Return gap-filled daily order counts and revenue per state, with rolling 7-day and cumulative revenue."""
    daily_totals = (
        order_facts.filter(
            "order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL"
        )
        .groupBy(
            "customer_state",
            *aliased_columns(order_day="date(order_purchase_timestamp)"),
        )
        .agg(*aliased_columns(orders="count(*)", amount=total("order_value")))
    )
    window_spec = "PARTITION BY customer_state ORDER BY order_day"
    return fill_missing_days(
        materialize(daily_totals, "daily-revenue"), "order_day", ["customer_state"]
    ).selectExpr(
        "customer_state",
        "order_day",
        "coalesce(orders, 0) AS order_count",
        "coalesce(amount, 0) AS revenue",
        f"coalesce(sum(amount) OVER ({window_spec} ROWS 6 PRECEDING), 0) AS revenue_7d",
        f"coalesce(sum(amount) OVER ({window_spec} ROWS UNBOUNDED PRECEDING), 0) AS revenue_to_date",
    )


def rank_top_products(silver: Silver, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products per category by revenue, excluding freight. Ties go to the lowest id."""
    product_sales = (
        silver.rows("order_items")
        .groupBy("product_id")
        .agg(*aliased_columns(units="count(*)", revenue=total("price")))
    )
    categorized = product_sales.join(
        silver.unique("products").filter("product_category_name IS NOT NULL"),
        "product_id",
    )
    top_products = top_per_key(
        categorized,
        ["product_category_name"],
        ["revenue DESC", "product_id"],
        top_n,
        "product_rank",
    )
    return top_products.select(
        "product_category_name", "product_rank", "product_id", "units", "revenue"
    )


def pivot_by_payment_method(silver: Silver) -> DataFrame:
    """Pivot amounts by method per purchase month, with payment and split-order counts and average installments."""
    method_conditions = {
        method: f"payment_type = '{method}'" for method in PAYMENT_METHODS
    }
    method_conditions["other_types"] = (
        f"payment_type NOT IN ({', '.join(map(literal, PAYMENT_METHODS))})"
    )
    order_payments = (
        silver.rows("payments")
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                **{
                    method: f"sum(if({condition}, payment_value, NULL))"
                    for method, condition in method_conditions.items()
                },
                payments="count(*)",
                installments="sum(payment_installments)",
                installment_plans="count(payment_installments)",
            )
        )
    )
    return (
        order_payments.join(get_dated_orders(silver), "order_id")
        .groupBy(
            *aliased_columns(purchase_month=month_start("order_purchase_timestamp"))
        )
        .agg(
            *aliased_columns(
                **{method: total(method) for method in method_conditions},
                payment_count="sum(payments)",
                split_orders="count_if(payments > 1)",
                average_installments="try_divide(sum(installments), sum(installment_plans))",
            )
        )
    )
