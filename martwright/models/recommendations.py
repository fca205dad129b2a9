"""Recommend products based on each customer's category affinity.

The probability that a customer buys a product next is modelled as the share of their purchases in its
category, smoothed towards the global share, times the product's share of that category's buyers.

That score increases with product popularity, both within a category and across the categories a customer
has not bought in. If a customer owns ``k`` products in a candidate group (``shelf``: a category or the whole
catalogue), their best ``n`` new products are thus among the group's top ``n + k``. Scoring only those gives
the exact top ``n`` at a cost that scales with purchases, not with customers times products.
"""

from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.operators.dedup import top_per_key
from martwright.operators.joins import lookup
from martwright.operators.windows import row_number, with_window_columns
from martwright.plans.silver import Silver
from martwright.storage.scratch import materialize, write_scratch

# Smoothing strength: the global category distribution counts as this many of the customer's own purchases.
PRIOR_PURCHASES = 3

PLACES_PER_BLOCK = 1000

# Each product is in two candidate groups: the whole catalogue, keyed by the empty string, and its category.
_CANDIDATE_GROUPS_EXPR = (
    "explode(array('', '/' || coalesce(product_category_name, ''))) AS shelf"
)


def get_purchases_before(silver: Silver, cutoff: date) -> DataFrame:
    """Return the distinct customer-product pairs from orders placed before ``cutoff``, with the product category."""
    items = silver.scan("order_items")
    orders = silver.unique("orders").filter(
        f"date(order_purchase_timestamp) < DATE '{cutoff}'"
    )
    order_products = silver.values("order_items", "order_id", "product_id")
    order_products = lookup(
        order_products,
        orders.select("order_id", "customer_id"),
        "order_id",
        "inner",
        spread_by=["product_id"],
        like=items,
    )
    categories = silver.unique("products").select("product_id", "product_category_name")
    purchases = order_products.select("customer_id", "product_id").distinct()
    return lookup(
        purchases, categories, "product_id", spread_by=["customer_id"], like=items
    )


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each customer's ``top_n`` products among those that others have bought and they have not."""
    purchases_table = write_scratch(purchases, "purchases")
    purchases = purchases_table.read(purchases.sparkSession)

    buyer_counts = purchases.groupBy("product_id", "product_category_name").agg(
        *aliased_columns(buyers="count(*)")
    )
    group_products = materialize(buyer_counts, "buyers").selectExpr(
        "product_id", "buyers", _CANDIDATE_GROUPS_EXPR
    )
    ranked = with_window_columns(
        group_products, ["shelf"], ["-buyers", "product_id"], place=row_number()
    )
    group_totals = group_products.groupBy("shelf").agg(
        *aliased_columns(shelf_buyers="sum(buyers)")
    )
    popularity = materialize(
        lookup(
            ranked, group_totals, "shelf", spread_by=["product_id"], like=group_products
        ),
        "offers",
    )

    owned_counts = (
        purchases.selectExpr("customer_id", _CANDIDATE_GROUPS_EXPR)
        .groupBy("customer_id", "shelf")
        .agg(*aliased_columns(owned="count(*)"))
    )
    # A reseller may own much of the catalogue, so repartition the ranks in blocks before exploding them to avoid skew.
    rank_blocks = owned_counts.selectExpr(
        "*", f"explode(sequence(1, {top_n} + owned, {PLACES_PER_BLOCK})) AS first_place"
    )
    last_rank = f"least(first_place + {PLACES_PER_BLOCK - 1}, {top_n} + owned)"
    num_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidate_ranks = rank_blocks.repartition(
        num_partitions, "customer_id", "shelf", "first_place"
    ).selectExpr("*", f"explode(sequence(first_place, {last_rank})) AS place")
    affinity = f"if(shelf = '', 0, owned / shelf_buyers) + {PRIOR_PURCHASES / max(purchases_table.row_count, 1)!r}d"
    candidates = lookup(
        candidate_ranks,
        popularity,
        ["shelf", "place"],
        "inner",
        spread_by=["customer_id"],
    ).selectExpr(
        "customer_id",
        "product_id",
        f"buyers * ({affinity}) AS score",
        "false AS is_owned",
    )
    unpurchased = (
        candidates.unionByName(
            purchases.selectExpr(
                "customer_id", "product_id", "0d AS score", "true AS is_owned"
            )
        )
        .groupBy("customer_id", "product_id")
        .agg(*aliased_columns(score="max(score)", is_owned="max(is_owned)"))
        .filter("NOT is_owned")
    )
    top_products = top_per_key(
        unpurchased,
        ["customer_id"],
        ["score DESC", "product_id"],
        top_n,
        "recommendation_rank",
    )
    return top_products.select("customer_id", "recommendation_rank", "product_id")
