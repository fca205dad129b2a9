"""Skew-resistant equi-joins that salt hot keys.

Results are identical to a plain join. Adaptive query execution (AQE) alone is not enough here: it does not
split a partition shared with an adjacent aggregate or window, nor the right side of a left join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.operators import ROW_NO
from martwright.operators.skew import (
    group_hash,
    find_hot_groups,
    find_hot_groups_per_grouping,
    is_small,
    get_slice_count,
)

# When all tables are small enough to broadcast, a key with fewer output rows than this is not worth a shuffle.
MIN_ROWS_TO_SPLIT = 100_000

# Maximum size of the broadcast Bloom filter, in 64-bit words: one byte per key at four million keys.
SIEVE_WORDS = 1 << 19

_SALT = "_salt"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (ROW_NO,),
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key (``left``, ``inner``, ``semi`` or ``anti``).

    If either side is small, this is a plain join. Otherwise the fact rows of each hot key, including null,
    are salted with a hash of ``spread_by``, and only the dimension rows of those keys are replicated for
    each salt value. Hashing keeps the salt deterministic across task retries.

    If given, ``like`` is sampled to detect hot keys. It should have a similar key distribution to ``facts``
    and be cheaper to scan, such as the materialized source table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sides = (dimension, facts) if like is None else (like, dimension)
    hot_groups = (
        {}
        if any(map(is_small, sides))
        else find_hot_groups(facts if like is None else like, keys)
    )
    return salted_join(facts, dimension, keys, how, spread_by, hot_groups)


def lookup_each(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *,
    spread_by: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Left-join each dimension on its key column as in :func:`lookup`, sampling ``like`` only once."""
    large_dim_keys = (
        []
        if is_small(like)
        else [key for key, dimension in dimensions.items() if not is_small(dimension)]
    )
    hot_groups = dict(
        zip(
            large_dim_keys,
            find_hot_groups_per_grouping(like, [[key] for key in large_dim_keys]),
        )
    )
    for key, dimension in dimensions.items():
        facts = salted_join(
            facts, dimension, [key], "left", spread_by, hot_groups.get(key, {})
        )
    return facts


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    hot: Mapping[int, int],
) -> DataFrame:
    """Join as in :func:`lookup` using precomputed hot groups, for callers that join the same facts repeatedly."""
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(
            f"Copying dimension rows would change the result of a {how} join"
        )
    if not hot:
        return facts.join(dimension, keys, how)
    num_buckets = _map_key_to_value(expr(group_hash(keys)), hot, default=1)
    salted_df = facts.withColumn(_SALT, _hash_salt(spread_by, num_buckets))
    replicated_df = dimension.withColumn(_SALT, explode(_all_salts(num_buckets)))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def prefilter_for_join(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates for a join with ``keys_df`` and rows that can skip the shuffle.

    Filtering is skipped if either table is small enough to broadcast or the key types differ. Follow this with
    an inner join on distinct keys rather than a semi join, which Spark would push below the Bloom filter.
    """
    if (
        is_small(keys_df)
        or is_small(rows)
        or rows.select(keys_df.columns).dtypes != keys_df.dtypes
    ):
        return rows, rows.filter("false")
    return split_by_keys(rows, keys_df)


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches, without shuffling them.

    Uses a Bloom filter of bounded size: false positives increase as it fills, but there are no false
    negatives. The key columns must have the same types on both sides.
    """
    hash_expr = group_hash(keys_df.columns)
    word_expr = f"pmod({hash_expr}, {SIEVE_WORDS}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = (
        keys_df.selectExpr("*", word_expr)
        .groupBy("_word")
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed_df = rows.selectExpr("*", word_expr).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_word", "_bits")


@dataclass(frozen=True)
class DetailTable:
    """The child table of a one-to-many join. ``spread_by`` must be non-null; see :func:`lookup` for ``like``."""

    rows: DataFrame
    spread_by: str
    like: DataFrame


def join_details(
    parent_df: DataFrame, details: Sequence[DetailTable], key: str
) -> DataFrame:
    """Left-join several one-to-many tables on the same key, shuffling each table once.

    A key's fan-out is the product of its row counts in the tables. If that exceeds one slice of the output, the
    key's rows in each table are hashed into salt buckets, and each combination of buckets is joined separately.
    """
    grids = _plan_salt_grids(details, key)
    if not grids:
        return reduce(
            lambda acc, table: acc.join(table.rows, key, "left"), details, parent_df
        )

    def count_buckets(tables: slice) -> Column:
        return _map_key_to_value(
            col(key),
            {value: math.prod(grid[tables]) for value, grid in grids.items()},
            default=1,
        )

    # An explicit partition count keeps the buckets from being coalesced as small inputs or left in one scan task.
    num_partitions = int(
        parent_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_buckets = count_buckets(slice(None))
    joined_df = parent_df.withColumn(
        _SALT, explode(_all_salts(total_buckets))
    ).repartition(num_partitions, key, _SALT)
    for i, table in enumerate(details):
        # The salt is a mixed-radix number with one digit per table. Each row is hashed to its own table's digit
        # and replicated for every combination of the other digits.
        n_before, n_current, n_after = map(
            count_buckets, (slice(i), slice(i, i + 1), slice(i + 1, None))
        )
        replica = col(_SALT)
        salt = (
            (replica - replica % n_after) * n_current
            + _hash_salt([table.spread_by], n_current) * n_after
            + replica % n_after
        )
        replicated_df = table.rows.withColumn(
            _SALT, explode(_all_salts(n_before * n_after))
        ).withColumn(_SALT, salt)
        # A key split in this table always has detail rows, so an unmatched parent replica is a salting artifact.
        joined_df = joined_df.join(replicated_df, [key, _SALT], "left").filter(
            (n_current == 1) | col(table.spread_by).isNotNull()
        )
    return joined_df.drop(_SALT)


def _plan_salt_grids(
    details: Sequence[DetailTable], key: str
) -> dict[object, list[int]]:
    """Map each key whose fan-out exceeds one slice of the output to its salt bucket count per table."""
    all_small = all(is_small(table.like) for table in details)
    if all_small and len(details) == 1:
        return {}
    num_slices = get_slice_count(details[0].rows.sparkSession)
    observation = Observation()
    fanout = aggregate(
        "counts", lit(1.0), lambda product, count: product * greatest(count, lit(1))
    )
    fanout_df = _count_rows_per_key([table.like for table in details], key).select(
        key, fanout.alias("made")
    )
    top_keys = (
        fanout_df.observe(observation, F.sum("made").alias("total"))
        .orderBy(desc("made"))
        .take(num_slices)
    )
    if not top_keys:
        return {}
    rows_per_slice = max(
        observation.get["total"] / num_slices, MIN_ROWS_TO_SPLIT if all_small else 1
    )
    hot_keys = [value for value, row_count in top_keys if row_count > rows_per_slice]
    if not hot_keys:
        return {}
    # A key may only be split in a table that contains it, so recount the few hot keys in the actual tables.
    actual_counts = _count_rows_per_key(
        [table.rows.filter(col(key).isin(hot_keys)) for table in details], key
    ).collect()
    return {
        value: _compute_salt_grid(counts, rows_per_slice)
        for value, counts in actual_counts
    }


def _count_rows_per_key(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each non-null key with a ``counts`` array holding its row count in each table."""
    tagged_dfs = (df.select(key, lit(i).alias("_table")) for i, df in enumerate(tables))
    counts = array(*(count_if(col("_table") == i) for i in range(len(tables))))
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(counts.alias("counts"))
    )


def _compute_salt_grid(counts: Sequence[int], rows_per_slice: float) -> list[int]:
    """Choose bucket counts per table so each combination yields about a quarter slice, minimizing replication."""
    buckets = [1] * len(counts)
    target_combinations = (
        4 * math.prod(max(count, 1) for count in counts) / rows_per_slice
    )
    while math.prod(buckets) < target_combinations:
        largest_idx = max(range(len(counts)), key=lambda i: counts[i] / buckets[i])
        if counts[largest_idx] <= buckets[largest_idx]:
            break
        buckets[largest_idx] += 1
    return buckets


def _map_key_to_value(
    key: Column, mapping: Mapping[object, int], default: int
) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return when(key.isin(list(mapping)), map_col[key]).otherwise(default)


def _hash_salt(spread_by: Sequence[str], num_buckets: Column) -> Column:
    return pmod(xxhash64(*spread_by), num_buckets).cast("int")


def _all_salts(num_buckets: Column) -> Column:
    return sequence(lit(0), num_buckets - 1)
