"""Deterministic deduplication by key or by full row, using an explicit ordering.

All of these functions reduce each key map-side before the shuffle, so a skewed key holding a third of
the rows shuffles no more data than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.expressions import column_list, quoted
from martwright.operators import ROW_NO


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    Spark plans a filter on ``row_number`` as a partial ``WindowGroupLimit`` ahead of the shuffle.
    """
    window = f"PARTITION BY {column_list(key)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = (ROW_NO,)
) -> DataFrame:
    """Return the first row per key; ``dropDuplicates`` would keep an arbitrary one."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = (ROW_NO,)
) -> DataFrame:
    """Return the last row per key. Nulls in ``order_by`` are treated as earlier than any value."""
    return first_per_key(df, key, [f"{column} DESC NULLS LAST" for column in order_by])


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping the first. The comparison is null-safe and ignores the row number."""
    value_cols = [quoted(name) for name in df.columns if name != ROW_NO]
    return (
        df.groupBy(*value_cols)
        .agg(expr(f"min({ROW_NO}) AS {ROW_NO}"))
        .selectExpr(*map(quoted, df.columns))
    )
