"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame

from martwright.operators.baskets import compute_centrality, find_frequent_pairs
from martwright.plans.silver import Silver
from martwright.storage.scratch import materialize


def _materialize_baskets(silver: Silver) -> DataFrame:
    return materialize(
        silver.distinct("order_items", "order_id", "product_id").toDF("basket", "item"),
        "baskets",
    )


def find_copurchase_pairs(silver: Silver, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets.

    ``confidence`` is the fraction of the first product's baskets that also contain the second. ``lift`` is
    the ratio of observed co-occurrence to that expected if the products were independent.
    """
    basket_items = _materialize_baskets(silver)
    pairs = find_frequent_pairs(basket_items, min_orders)
    return pairs.withColumn(
        "all_baskets", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    ).selectExpr(
        "item AS product_a",
        "partner AS product_b",
        "shared AS pair_orders",
        "baskets AS orders_a",
        "partner_baskets AS orders_b",
        "shared / baskets AS confidence",
        "double(shared) * all_baskets / (double(baskets) * partner_baskets) AS lift",
    )


def compute_copurchase_rank(silver: Silver, iterations: int = 10) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph. The scores sum to 1."""
    return compute_centrality(_materialize_baskets(silver), iterations).selectExpr(
        "item AS product_id", "neighbour_count", "score"
    )
