"""Exact, skew-resistant window functions over groups of any size, up to the whole table.

A plain window sorts each group in a single task. Here, hot groups are range-partitioned into slices instead.
The window is evaluated within each slice, then combined with one-row summaries of the other slices: their
row count for a row number, their sum for a running total, their last value for a lag. Other groups are not
split, and with no hot groups this falls back to a plain window.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, broadcast, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from martwright.functions.expressions import column_list, aliased_columns, quoted
from martwright.operators.skew import find_slice_boundaries, group_hash, sort_key_expr

SLICE = "_slice"

_PRECEDING_FRAME = "{order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_RUNNING_FRAME = "{order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FULL_FRAME = "{order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four SQL templates so that it can be computed per slice."""

    within_slice: str
    slice_summary: str
    from_other_slices: str
    combined: str


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return WindowFunction(
        "bigint(row_number() OVER ({order}))",
        "count(*)",
        f"sum({{summary}}) OVER ({_PRECEDING_FRAME})",
        "{within} + coalesce({others}, 0)",
    )


def group_size() -> WindowFunction:
    return WindowFunction(
        f"count(*) OVER ({_FULL_FRAME})",
        "count(*)",
        f"sum({{summary}}) OVER ({_FULL_FRAME})",
        "coalesce({others}, {within})",
    )


def running_sum(expr: str) -> WindowFunction:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return WindowFunction(
        f"sum({expr}) OVER ({_RUNNING_FRAME})",
        f"sum({expr})",
        f"sum({{summary}}) OVER ({_PRECEDING_FRAME})",
        "coalesce({within} + {others}, {within}, {others})",
    )


def max_before(expr: str) -> WindowFunction:
    """Return the maximum value over all preceding rows."""
    return WindowFunction(
        f"max({expr}) OVER ({_PRECEDING_FRAME})",
        f"max({expr})",
        f"max({{summary}}) OVER ({_PRECEDING_FRAME})",
        "greatest({within}, {others})",
    )


def last_non_null(expr: str) -> WindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        f"last({expr}, true) OVER ({_RUNNING_FRAME})",
        f"max_by({expr}, {{position}}) FILTER (WHERE {expr} IS NOT NULL)",
        f"last({{summary}}, true) OVER ({_PRECEDING_FRAME})",
        "coalesce({within}, {others})",
    )


def next_non_null(expr: str) -> WindowFunction:
    """Return the first non-null value after the current row."""
    return WindowFunction(
        f"lead({expr}) IGNORE NULLS OVER ({{order}})",
        f"min_by({expr}, {{position}}) FILTER (WHERE {expr} IS NOT NULL)",
        "lead({summary}) IGNORE NULLS OVER ({order})",
        "coalesce({within}, {others})",
    )


def lag(expr: str) -> WindowFunction:
    return _offset_function(expr, "lag", "max_by")


def lead(expr: str) -> WindowFunction:
    return _offset_function(expr, "lead", "min_by")


def _offset_function(expr: str, offset_fn: str, boundary_agg: str) -> WindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in this slice.
    struct_expr = f"named_struct('value', {expr})"
    return WindowFunction(
        f"{offset_fn}({struct_expr}) OVER ({{order}})",
        f"{boundary_agg}({struct_expr}, {{position}})",
        f"{offset_fn}({{summary}}) OVER ({{order}})",
        "coalesce({within}, {others}).value",
    )


class SlicedWindow:
    """A window specification that splits the hot groups of ``rows`` into slices.

    ``order_by`` expressions sort ascending, nulls first; put ``x IS NULL`` before ``x`` for nulls last.
    They should leave no ties between distinct rows of a group. Sampling boundaries and summarizing slices
    each rescan a few columns, so ``rows`` should be materialized. Otherwise, boundaries can be sampled from
    ``like``: a materialized table with a similar distribution of group keys and the first sort column. Rows
    with equal values for those then fall in the same slice.

    If any group was split, the ``rows`` attribute has an extra ``SLICE`` column with each row's slice index.
    Boundaries are literals, so slice assignment is deterministic across task retries.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ):
        self._group_by = list(group_by)
        self._order_by = ", ".join(order_by)
        self._position = sort_key_expr(group_by, order_by)
        sample_source, split_by = (
            (rows, order_by) if like is None else (like, order_by[:1])
        )
        self._cuts = find_slice_boundaries(sample_source, group_by, split_by)
        hot_hashes = dict.fromkeys(f"{boundary['group']}L" for boundary in self._cuts)
        self._is_hot = f"{group_hash(group_by)} IN ({', '.join(hot_hashes)})"
        # Wrapping the join key in a struct makes the comparison null-safe.
        self._slice_key = f"struct({column_list([*group_by, SLICE])}) AS _slice_key"
        self.rows = rows
        if self._cuts:
            self.rows = rows.withColumn(
                SLICE, when(F.expr(self._is_hot), self._cuts_passed(rows)).otherwise(0)
            )

    def add(self, rows: DataFrame, **window_fns: WindowFunction) -> DataFrame:
        """Add one column per window function to ``self.rows`` or to the result of a previous call.

        Calls can be chained so that dependent window columns share a single shuffle.
        """
        spec = _window_spec(
            [*self._group_by, SLICE] if self._cuts else self._group_by, self._order_by
        )
        windowed_df = rows.selectExpr(
            "*",
            *(
                f"{fn.within_slice.format(order=spec)} AS _within_{name}"
                for name, fn in window_fns.items()
            ),
        )
        if self._cuts:
            # Safe to broadcast: one row per hot group slice, under twice the boundary count at any table size.
            contributions_df = broadcast(self._from_other_slices(rows, window_fns))
            windowed_df = windowed_df.selectExpr("*", self._slice_key).join(
                contributions_df, "_slice_key", "left"
            )
        results = {
            name: fn.combined.format(
                within=f"_within_{name}",
                others=f"_others_{name}" if self._cuts else "NULL",
            )
            for name, fn in window_fns.items()
        }
        return windowed_df.selectExpr(
            *map(quoted, rows.columns),
            *(f"{sql} AS {name}" for name, sql in results.items()),
        )

    def _from_other_slices(
        self, sliced_df: DataFrame, window_fns: dict[str, WindowFunction]
    ) -> DataFrame:
        """For each slice of a hot group, compute the other slices' contribution to each window function."""
        spec = _window_spec(self._group_by, SLICE)
        summaries, contributions = {}, []
        for name, fn in window_fns.items():
            summary_col = f"_summary_{name}"
            summaries[summary_col] = fn.slice_summary.format(position=self._position)
            contributions.append(
                f"{fn.from_other_slices.format(summary=summary_col, order=spec)} AS _others_{name}"
            )
        hot_slices = sliced_df.filter(self._is_hot).groupBy(
            *map(quoted, self._group_by), SLICE
        )
        return hot_slices.agg(*aliased_columns(**summaries)).selectExpr(
            self._slice_key, *contributions
        )

    def _cuts_passed(self, rows: DataFrame) -> Column:
        """Count the boundaries at or before each row's sort key, using binary search."""
        sort_key = F.expr(self._position)
        boundaries = from_json(
            lit(json.dumps(self._cuts)),
            ArrayType(rows.select(sort_key).schema[0].dataType),
        )
        strides = array(
            *(lit(1 << bit) for bit in reversed(range(len(self._cuts).bit_length())))
        )
        return aggregate(
            strides,
            lit(0),
            lambda acc, stride: when(
                get(boundaries, acc + stride - 1) <= sort_key, acc + stride
            ).otherwise(acc),
        )


def with_window_columns(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **window_fns: WindowFunction,
) -> DataFrame:
    """Add window function columns to a materialized table; see :class:`SlicedWindow`."""
    window = SlicedWindow(rows, group_by, order_by)
    return window.add(window.rows, **window_fns).drop(SLICE)


def _window_spec(partition_by: Sequence[str], order_by: str) -> str:
    partition_clause = (
        f"PARTITION BY {column_list(partition_by)} " if partition_by else ""
    )
    return f"{partition_clause}ORDER BY {order_by}"
