"""URL filtering with host and path allowlists and blocklists, without joining pages to rules.

A URL can only match the few rules that combine a suffix of its host with a prefix of its path. These candidate
keys, across all pages, form the universe of a Bloom filter cascade, which gives an exact membership test against
the rules. Pages are scanned twice and never shuffled.
"""

import math
import string
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    translate,
)

from martwright.llm.bloom_cascade import build_cascade
from martwright.llm.runtime import make_array_udf, materialize, workspace
from martwright.llm.texts import list_array, lengths_to_offsets

ALLOW, BLOCK = "allow", "block"

# Larger rule sets are split into multiple cascades, applied sequentially, to bound the size of each broadcast.
RULES_PER_CASCADE = 10_000_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and its ``verdict`` for each input row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host,
    then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end and is ASCII-lowercased. The path runs
    from there to ``?``, ``#`` or the end, with no length limit. Both are empty if the URL is null or has no ``://``.
    Rows are evaluated independently, regardless of id. A null rule path is treated as empty and matches every path.
    Rules with no host, an invalid verdict or a path missing its leading slash never match, and duplicate rules
    count once. Other columns are ignored, and an empty ``pages`` gives an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    spark = pages.sparkSession
    url, pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    parsed_urls = pages.select(
        "page_id",
        _lower_case(regexp_extract(url, pattern, 1)).alias("host"),
        regexp_extract(url, pattern, 2).alias("path"),
        array().cast("array<string>").alias("fitting"),
    )

    with workspace(spark, "url-rules") as store:
        rule_keys = store(_build_rule_keys(rules))
        shapes = (
            rule_keys.rows.select("verdict", "labels", "path_chars")
            .distinct()
            .collect()
        )
        keys = _build_candidate_keys(shapes)
        num_cascades = math.ceil(rule_keys.count / rules_per_cascade)
        bits_per_key = _bits_per_key(
            rule_keys.count / max(1, num_cascades), len(shapes) * pages.count()
        )
        for cascade_id in range(num_cascades):
            if cascade_id:
                parsed_urls = materialize(parsed_urls, "judged-urls").rows
            cascade_rules = rule_keys.rows.filter(
                f"pmod(xxhash64(key), {num_cascades}) = {cascade_id}"
            )
            cascade = build_cascade(
                cascade_rules,
                parsed_urls.select(explode(keys).alias("key")),
                bits_per_key,
            )
            filter_keys = partial(
                _filter_listed_keys, spark.sparkContext.broadcast(cascade)
            )
            matched_keys = make_array_udf(spark, filter_keys, "array<string>")(keys)
            parsed_urls = parsed_urls.withColumn(
                "fitting", concat("fitting", matched_keys)
            )

    by_precedence = (
        "struct(length(key), length(substring_index(key, '/', 1)), key AS key)"
    )
    best_matches = parsed_urls.withColumn(
        "best", expr(f"array_max(transform(fitting, key -> {by_precedence})).key")
    )
    return best_matches.selectExpr(
        "page_id",
        "host",
        "path",
        "substring(best, instr(best, ' ') + 1) AS rule",
        f"coalesce(substring_index(best, ' ', 1), '{default}') AS verdict",
    )


def _lower_case(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the lookup key and shape (verdict, host label count, path length) of each valid rule."""
    host = _lower_case(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & path.rlike(r"^(/|\z)")
    )
    return valid_rules.select(
        _build_key(col("verdict"), host, path).alias("key"),
        "verdict",
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_chars"),
    )


def _build_candidate_keys(shapes: list) -> Column:
    """Build a page's candidate keys for the given rule shapes. Rules are short, so there are few distinct shapes."""
    shapes_sql = ", ".join(
        f"struct('{verdict}', {labels}, {path_chars})"
        for verdict, labels, path_chars in shapes
    )
    all_shapes = expr(f"array({shapes_sql})").cast(
        "array<struct<verdict: string, labels: int, path_chars: int>>"
    )
    return transform(
        F.filter(all_shapes, lambda shape: shape.path_chars <= length("path")),
        lambda shape: _build_key(
            shape.verdict,
            call_function("substring_index", col("host"), lit("."), -shape.labels),
            left("path", shape.path_chars),
        ),
    )


def _bits_per_key(num_keys: float, universe_size: int) -> int:
    """Return enough bits per key for the first level to have fewer false positives than keys, at any corpus size."""
    false_positive_rate = min(0.01, max(1, num_keys) / (4 * max(1, universe_size)))
    return math.ceil(-math.log(false_positive_rate) / math.log(2) ** 2)


def _filter_listed_keys(cascade: Broadcast, keys: pa.Array) -> pa.Array:
    flat_keys = keys.flatten()
    is_match = cascade.value.contains(flat_keys)
    return list_array(
        lengths_to_offsets(is_match)[
            lengths_to_offsets(keys.value_lengths().to_numpy())
        ],
        flat_keys.filter(is_match),
    )
