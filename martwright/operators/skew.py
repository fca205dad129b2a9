"""Skew detection: find hot groups that are too large for a single task.

These estimates only affect how work is partitioned, never query results.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.expressions import column_list
from martwright.session import get_conf_bytes

SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate from file or cache statistics; very large if there are none."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark broadcasts such a table of its own accord. A table of unknown size is not small.
    """
    return estimate_size_bytes(rows) <= get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of equal-sized slices to split a table into: a few per shuffle partition."""
    return min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )


def group_hash(group_by: Sequence[str]) -> str:
    """Build a SQL hash of the group key. Collisions are harmless: both groups are just split the same way."""
    return f"xxhash64({column_list(group_by)})" if group_by else "0L"


def sort_key_expr(group_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build a global sort key: a struct of the group hash followed by the ``order_by`` expressions."""
    order_fields = "".join(f", 'step_{i}', {expr}" for i, expr in enumerate(order_by))
    return f"named_struct('group', {group_hash(group_by)}{order_fields})"


def find_slice_boundaries(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str] = ()
) -> list[dict]:
    """Return the sorted range boundaries at which to split groups larger than one slice of the table.

    As in Spark's range partitioning, they are estimated from a fixed-size random sample. There are at most
    :func:`get_slice_count` boundaries, regardless of table size.
    """
    return _sample_slice_boundaries(rows, [sort_key_expr(group_by, order_by)])[0]


def find_hot_groups(rows: DataFrame, group_by: Sequence[str]) -> dict[int, int]:
    """Map the :func:`group_hash` of each group larger than one slice to the number of slices it spans."""
    return find_hot_groups_per_grouping(rows, [group_by])[0]


def find_hot_groups_per_grouping(
    rows: DataFrame, groupings: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Return the :func:`find_hot_groups` result for several groupings of a table, using a single sample."""
    boundary_lists = (
        _sample_slice_boundaries(
            rows, [sort_key_expr(group_by) for group_by in groupings]
        )
        if groupings
        else []
    )
    return [
        dict(Counter(boundary["group"] for boundary in boundaries))
        for boundaries in boundary_lists
    ]


def _sample_slice_boundaries(
    rows: DataFrame, sort_keys: Sequence[str]
) -> list[list[dict]]:
    num_slices = get_slice_count(rows.sparkSession)
    row_count = rows.count()
    if not row_count:
        return [[] for _ in sort_keys]
    sample_df = rows.selectExpr(
        *(f"{sort_key} AS position_{i}" for i, sort_key in enumerate(sort_keys))
    ).sample(min(1.0, SAMPLES_PER_SLICE * num_slices / row_count), seed=0)
    sorted_df = sample_df.selectExpr(
        *(f"sort_array(collect_list({name})) AS {name}" for name in sample_df.columns)
    )
    quantiles_template = (
        "to_json(filter({0}, (_, i) -> pmod(i + 1, ceil(size({0}) / {1})) = 0))"
    )
    quantiles = sorted_df.selectExpr(
        *(quantiles_template.format(name, num_slices) for name in sample_df.columns)
    ).first()

    def filter_to_hot_groups(boundaries: list[dict]) -> list[dict]:
        boundaries_per_group = Counter(boundary["group"] for boundary in boundaries)
        return [
            boundary
            for boundary in boundaries
            if boundaries_per_group[boundary["group"]] > 1
        ]

    return [
        filter_to_hot_groups(json.loads(boundaries_json))
        for boundaries_json in quantiles
    ]
