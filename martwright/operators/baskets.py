"""Item co-occurrence analysis over a materialized table of distinct ``(basket, item)`` rows.

A basket of a million items yields half a trillion pairs, so an item's largest baskets are counted without
generating their pairs, and PageRank needs no pairs at all. All results are exact for baskets of any size.
"""

from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.operators.dedup import top_per_key
from martwright.operators.joins import lookup, salted_join
from martwright.operators.skew import find_hot_groups, is_small
from martwright.session import run_concurrently
from martwright.storage.scratch import materialize, write_scratch

# Baskets with more items than this are large: excluded from self-joins where possible, otherwise joined in blocks.
ITEMS_PER_BLOCK = 32

# The PageRank query plan grows with every iteration, so scores are materialized at this interval to truncate lineage.
ITERATIONS_PER_PLAN = 5


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item < partner`` with at least ``min_support`` ``shared`` baskets, and each side's basket count.

    Infrequent items are pruned first. Each item's ``min_support - 1`` largest large baskets (``held``) are
    then excluded from the self-join. A frequent pair is still generated from its smallest shared basket,
    and the excluded baskets are counted afterwards by checking whether they contain both items.
    """
    support = (
        basket_items.groupBy("item")
        .agg(*aliased_columns(baskets="count(*)"))
        .filter(f"baskets >= {min_support}")
    )
    frequent = lookup(
        _with_basket_size(basket_items),
        support,
        "item",
        "inner",
        spread_by=["basket"],
        like=basket_items,
    )
    frequent = materialize(frequent, "frequent-items")
    items = _with_largest_baskets(frequent, min_support - 1).filter(
        "NOT array_contains(held, basket)"
    )
    partners = items.selectExpr(
        "basket",
        "size",
        "item AS partner",
        "baskets AS partner_baskets",
        "held AS its_held",
    )

    pair_columns = ["item", "partner", "baskets", "partner_baskets"]
    candidate_pairs = (
        _block_join_on_basket(items, partners)
        .filter("item < partner")
        .groupBy(*pair_columns, "held", "its_held")
        .agg(*aliased_columns(times_met="count(*)"))
        .selectExpr(
            *pair_columns, "times_met", "array_union(held, its_held) AS unchecked"
        )
        .filter(f"times_met + size(unchecked) >= {min_support}")
        .selectExpr(*pair_columns, "times_met", "explode_outer(unchecked) AS basket")
    )
    for side in ("item", "partner"):
        membership = _filter_large_baskets(frequent).selectExpr(
            "basket", f"item AS {side}", f"true AS has_{side}"
        )
        candidate_pairs = candidate_pairs.join(membership, ["basket", side], "left")
    pair_counts = candidate_pairs.groupBy(pair_columns).agg(
        *aliased_columns(shared="max(times_met) + count_if(has_item AND has_partner)")
    )
    return pair_counts.filter(f"shared >= {min_support}")


def compute_centrality(
    basket_items: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the ``neighbour_count`` and PageRank ``score`` of each item that shares a basket with another.

    The edge between two items is weighted by the number of baskets they share.
    """
    multi_item_baskets = materialize(
        _with_basket_size(basket_items).filter("size > 1"), "shared-baskets"
    )
    neighbour_counts, scores = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(_count_neighbours(multi_item_baskets), "neighbours"),
        lambda: _compute_page_rank(multi_item_baskets, iterations, damping),
    )
    return neighbour_counts.join(scores, "item")


def _count_neighbours(basket_items: DataFrame) -> DataFrame:
    """Count neighbours by inclusion-exclusion for an item's two largest large baskets, and by self-join for the rest."""
    with_largest = materialize(_with_largest_baskets(basket_items, 2), "held-baskets")
    largest_totals = (
        with_largest.filter("array_contains(held, basket)")
        .groupBy("item", "held")
        .agg(*aliased_columns(places="sum(size)"))
    )
    largest_totals = lookup(
        largest_totals,
        _count_basket_overlaps(with_largest),
        "held",
        spread_by=["item"],
        like=_filter_large_baskets(with_largest),
    )

    partners = basket_items.selectExpr("basket", "size", "item AS partner")
    pairs = _block_join_on_basket(
        with_largest.filter("NOT array_contains(held, basket)"), partners
    ).filter("item != partner")
    remaining_pairs = pairs.selectExpr(
        "item", "partner", "get(held, 0) AS one", "get(held, 1) AS other"
    ).distinct()
    for basket_column in ("one", "other"):
        already_counted = _filter_large_baskets(basket_items).selectExpr(
            f"basket AS {basket_column}", "item AS partner"
        )
        remaining_pairs = remaining_pairs.join(
            already_counted, [basket_column, "partner"], "anti"
        )

    counts = largest_totals.selectExpr(
        "item", "places - coalesce(overlap, 0) - 1 AS neighbours"
    )
    counts = counts.unionByName(remaining_pairs.selectExpr("item", "1 AS neighbours"))
    return counts.groupBy("item").agg(
        *aliased_columns(neighbour_count="sum(neighbours)")
    )


def _count_basket_overlaps(with_largest: DataFrame) -> DataFrame:
    """Count the items common to each ``held`` basket pair by semi-joining the smaller basket to the larger."""
    baskets_by_size = "sort_array(collect_set(struct(size, basket))).basket"
    basket_pairs = (
        with_largest.filter("size(held) = 2 AND array_contains(held, basket)")
        .groupBy("held")
        .agg(*aliased_columns(two=baskets_by_size))
    )
    large_baskets = _filter_large_baskets(with_largest).select("basket", "item")
    basket_pairs = basket_pairs.selectExpr(
        "held", "two[0] AS basket", "two[1] AS larger"
    )
    smaller_basket_items = lookup(
        large_baskets,
        basket_pairs,
        "basket",
        "inner",
        spread_by=["item"],
        like=large_baskets,
    )
    common_items = smaller_basket_items.join(
        large_baskets.toDF("larger", "item"), ["larger", "item"], "semi"
    )
    return common_items.groupBy("held").agg(*aliased_columns(overlap="count(*)"))


def _compute_page_rank(
    basket_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank by propagating scores from items to baskets and back, without building item-item edges.

    This also returns an item's own contribution from each of its baskets. A private basket per item,
    with a negative weight, cancels these self-loops exactly.
    """
    spark = basket_items.sparkSession
    items_table = write_scratch(
        basket_items.groupBy("item").agg(
            *aliased_columns(weight="sum(size - 1)", baskets="count(*)")
        ),
        "items",
    )
    items = items_table.read(spark)
    uniform_score = 1 / max(items_table.row_count, 1)
    weighted = lookup(basket_items, items, "item", spread_by=["basket"])
    edges = weighted.selectExpr(
        "item", "basket", "false AS private", "1d / weight AS gives", "1d AS takes"
    )
    self_loop_corrections = items.selectExpr(
        "item",
        "item AS basket",
        "true AS private",
        "1d / weight AS gives",
        "-1d * baskets AS takes",
    )
    edges = materialize(edges.unionByName(self_loop_corrections), "flows")

    item_key = ["item"]
    basket_key = ["basket", "private"]
    hot_items, hot_baskets = (
        {} if is_small(edges) else find_hot_groups(edges, key)
        for key in (item_key, basket_key)
    )
    score_expr = (
        f"{(1 - damping) * uniform_score!r}d + {damping}d * sum(takes * pooled)"
    )
    scores = items.selectExpr("item", f"{uniform_score!r}d AS score")
    for iteration in range(1, iterations + 1):
        item_contributions = salted_join(
            edges, scores, item_key, "inner", basket_key, hot_items
        )
        basket_scores = item_contributions.groupBy(basket_key).agg(
            *aliased_columns(pooled="sum(gives * score)")
        )
        basket_contributions = salted_join(
            edges, basket_scores, basket_key, "inner", item_key, hot_baskets
        )
        scores = basket_contributions.groupBy(item_key).agg(
            *aliased_columns(score=score_expr)
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return scores


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    return lookup(
        basket_items,
        basket_items.groupBy("basket").agg(*aliased_columns(size="count(*)")),
        "basket",
        spread_by=["item"],
    )


def _filter_large_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.filter(f"size > {ITEMS_PER_BLOCK}")


def _with_largest_baskets(basket_items: DataFrame, top_n: int) -> DataFrame:
    """Add ``held``: the ``top_n`` largest of each item's large baskets, ranked in the same order for all items."""
    largest = top_per_key(
        _filter_large_baskets(basket_items),
        ["item"],
        ["size DESC", "basket"],
        top_n,
        "place",
    )
    largest_by_item = largest.groupBy("item").agg(
        *aliased_columns(largest="sort_array(collect_list(basket))")
    )
    joined = lookup(
        basket_items, largest_by_item, "item", spread_by=["basket"], like=basket_items
    )
    return joined.selectExpr(
        *basket_items.columns, "coalesce(largest, array()) AS held"
    )


def _block_join_on_basket(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Join items to partners on basket, salting by partner block to distribute a large basket across many tasks."""
    num_blocks = f"int(ceil(size / {ITEMS_PER_BLOCK}))"
    salted_partners = partners.selectExpr(
        "* EXCEPT (size)", f"pmod(hash(partner), {num_blocks}) AS block"
    )
    replicated_items = items.selectExpr(
        "*", f"explode(sequence(0, {num_blocks} - 1)) AS block"
    )
    return replicated_items.join(salted_partners, ["basket", "block"])
