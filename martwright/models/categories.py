"""Predict each product's category from its measures.

The model is Gaussian naive Bayes on the log-transformed measures, with one pooled variance per measure. It
needs only counts and sums per category, which Spark aggregates in one pass. Missing measures are ignored
when scoring. Subtracting a product's own values from the sums gives the exact leave-one-out model, so a
known category can be checked against a prediction that is free of label leakage.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Row

from martwright.datasets import PRODUCT_MEASURES
from martwright.functions.expressions import aliased_columns
from martwright.operators.joins import lookup
from martwright.storage.scratch import materialize, write_scratch

# Approximate number of products, and of categories, per scoring tile. Bounds task memory for any catalogue size.
BLOCK_SIZE = 2_000

# Each measure is smoothed with one pseudo-observation of this variance, so its variance is never zero.
PRIOR_VARIANCE = 0.1

_PRODUCT_COLUMNS = ["product_id", "known_category"]


def suggest_categories(products: DataFrame, tile_side: int = BLOCK_SIZE) -> DataFrame:
    """Return each product with its ``known_category``, if any, and its leave-one-out ``predicted_category``."""
    logs_expr = f"{_measure_array_expr('if({name} > 0, ln({name}), NULL)')} AS logs"
    features = products.selectExpr(
        "product_id", "nullif(product_category_name, '') AS known_category", logs_expr
    )
    features_table = write_scratch(features, "product-measures")
    features = features_table.read(products.sparkSession)
    aggregates = aliased_columns(
        products="count(*)",
        counts=_measure_array_expr("count(logs[{i}])"),
        sums=_measure_array_expr("sum(logs[{i}])"),
        scatter=_measure_array_expr("var_pop(logs[{i}]) * count(logs[{i}])"),
    )
    stats_table = write_scratch(
        features.groupBy("known_category").agg(*aggregates), "category-sums"
    )
    category_stats = stats_table.read(products.sparkSession)
    labelled_filter = "FILTER (WHERE known_category IS NOT NULL)"
    global_stats = category_stats.agg(
        *aliased_columns(
            means=_measure_array_expr(
                "coalesce(try_divide(sum(sums[{i}]), sum(counts[{i}])), 0)"
            ),
            counts=_measure_array_expr(
                f"coalesce(sum(counts[{{i}}]) {labelled_filter}, 0)"
            ),
            scatter=_measure_array_expr(
                f"coalesce(sum(scatter[{{i}}]) {labelled_filter}, 0)"
            ),
        )
    ).first()

    scored = _score_own_category(
        lookup(features, category_stats, "known_category", spread_by=["product_id"]),
        global_stats,
    )
    scored = materialize(scored, "own-categories")
    num_parts, num_blocks = (
        max(1, math.ceil(table.row_count / tile_side))
        for table in (features_table, stats_table)
    )
    candidates = category_stats.where("known_category IS NOT NULL").select(
        "known_category", "products", "counts", "sums"
    )
    to_score = scored.select(*_PRODUCT_COLUMNS, "logs", "precision")
    tiles = _group_by_block(
        to_score,
        "product_id",
        into=("part", num_parts),
        copied_to=("block", num_blocks),
    ).cogroup(
        _group_by_block(
            candidates,
            "known_category",
            into=("block", num_blocks),
            copied_to=("part", num_parts),
        )
    )
    own_scores = scored.select(*_PRODUCT_COLUMNS, "best.*")
    all_scores = own_scores.union(
        tiles.applyInPandas(_make_block_scorer(global_stats.means), own_scores.schema)
    )
    return all_scores.groupBy(*_PRODUCT_COLUMNS).agg(
        *aliased_columns(predicted_category="max(struct(score, category)).category")
    )


def _measure_array_expr(template: str) -> str:
    return f"array({', '.join(template.format(name=name, i=i) for i, name in enumerate(PRODUCT_MEASURES))})"


def _score_own_category(products: DataFrame, global_stats: Row) -> DataFrame:
    """Compute each product's leave-one-out ``precision`` per measure, and its own category's score as ``best``."""
    means, precisions = [], []
    for i, (global_mean, count, scatter) in enumerate(
        zip(global_stats.means, global_stats.counts, global_stats.scatter)
    ):
        means.append(
            f"coalesce(try_divide(sums[{i}] - logs[{i}], counts[{i}] - 1), {global_mean!r}d)"
        )
        own_scatter = f"coalesce(pow(logs[{i}] - means[{i}], 2) * (1 - try_divide(1, counts[{i}])), 0)"
        variance = f"({scatter + PRIOR_VARIANCE!r}d - {own_scatter}) / ({count + 1} - int(products IS NOT NULL))"
        precisions.append(f"if(logs[{i}] IS NULL, 0, 1 / ({variance}))")
    log_likelihood = " + ".join(
        f"coalesce(precision[{i}] * (logs[{i}] - means[{i}] / 2) * means[{i}], 0)"
        for i in range(len(means))
    )
    return products.selectExpr(
        "product_id",
        "known_category",
        "logs",
        f"array({', '.join(means)}) AS means",
        f"array({', '.join(precisions)}) AS precision",
        f"if(products > 1, struct({log_likelihood} + ln(products - 1) AS score, known_category AS category), NULL) AS best",
    )


def _group_by_block(
    df: DataFrame, key: str, *, into: tuple[str, int], copied_to: tuple[str, int]
) -> GroupedData:
    """Group rows by tile, hashing along ``into`` and replicating along ``copied_to``. Each axis is ``(name, length)``."""
    (hash_axis, num_buckets), (replica_axis, num_replicas) = into, copied_to
    tile_exprs = (
        f"pmod(hash({key}), {num_buckets}) AS {hash_axis}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_axis}",
    )
    return df.selectExpr("*", *tile_exprs).groupBy(*sorted([hash_axis, replica_axis]))


def _make_block_scorer(
    global_means: list[float],
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a vectorized scorer that finds each product's best category in a tile, excluding its own."""

    # Nested so that it is serialized by value and the executors need not import this package.
    def score_block(products: pd.DataFrame, categories: pd.DataFrame) -> pd.DataFrame:
        if products.empty or categories.empty:
            return pd.DataFrame()
        categories = categories.sort_values("known_category", ascending=False)
        names = pd.Index(categories.known_category)
        counts, sums = (
            np.stack(categories[column]).astype(float) for column in ("counts", "sums")
        )
        means = np.where(counts > 0, sums / np.maximum(counts, 1), global_means)

        values = np.nan_to_num(np.stack(products.logs).astype(float))
        weights = np.stack(products.precision)
        scores = (
            (weights * values) @ means.T
            - weights @ (means**2).T / 2
            + np.log(categories.products.to_numpy())
        )
        scores[
            names.get_indexer(products.known_category)[:, None] == np.arange(len(names))
        ] = -np.inf
        best = products[_PRODUCT_COLUMNS].assign(
            score=scores.max(axis=1), category=names[scores.argmax(axis=1)]
        )
        return best[np.isfinite(best.score)]

    return score_block
