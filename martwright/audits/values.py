"""Audits of raw values: failed casts, heavy hitters and late-arriving updates."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from martwright.datasets import DATASETS, SILVER_TYPES, Dataset
from martwright.functions.dates import elapsed
from martwright.functions.expressions import literal, aliased_columns
from martwright.operators import ROW_NO
from martwright.operators.profiling import union_tables
from martwright.operators.validation import get_valid_rows
from martwright.operators.windows import max_before, with_window_columns


def find_coercion_losses(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values that pass validation but become null because they cannot be cast to a timestamp or number."""
    return union_tables(
        _find_failed_casts(df, DATASETS[name])
        for name, df in raw_tables.items()
        if _typed_columns(DATASETS[name])
    )


def _typed_columns(dataset: Dataset) -> list[str]:
    return [name for name in dataset.columns if SILVER_TYPES.typed(name, name)]


def _find_failed_casts(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    columns = _typed_columns(dataset)
    if not dataset.key:
        # Exact duplicates fail the same casts, so only the few failing rows need to be shuffled and deduplicated.
        raw_df = raw_df.filter(
            " OR ".join(_is_failed_cast(name, name) for name in columns)
        )
    columns_by_predicate = defaultdict(list)
    for name in columns:
        columns_by_predicate[_is_failed_cast(name, "raw_value")].append(literal(name))
    stack_args = ", ".join(
        f"'{name}', {name}, {name in dataset.required}" for name in columns
    )
    return (
        get_valid_rows(raw_df, dataset.required, dataset.key)
        .selectExpr(
            f"'{dataset.name}' AS table_name",
            ROW_NO,
            f"stack({len(columns)}, {stack_args}) AS (column_name, raw_value, is_required)",
        )
        .filter(
            " OR ".join(
                f"column_name IN ({', '.join(names)}) AND {predicate}"
                for predicate, names in columns_by_predicate.items()
            )
        )
    )


def _is_failed_cast(column: str, value_expr: str) -> str:
    return (
        f"{value_expr} IS NOT NULL AND {SILVER_TYPES.typed(column, value_expr)} IS NULL"
    )


def find_heavy_hitters(
    tables_by_column: Mapping[str, DataFrame], min_support: float = 0.01
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``, in one pass and without shuffling them.

    ``tables_by_column`` maps each column name to the DataFrame that contains it. A frequent-items sketch estimates
    each frequency to within ``0.1 * min_support``. A reporting threshold of ``0.75 * min_support`` therefore
    includes every value that reaches ``min_support`` and none below ``0.5 * min_support``.
    """
    values_df = union_tables(
        df.filter(f"{name} IS NOT NULL").selectExpr(
            f"'{name}' AS column_name", f"string({name}) AS value"
        )
        for name, df in tables_by_column.items()
    )
    sketch = f"approx_top_k(value, {int(2 / min_support)}, {int(30 / min_support)})"
    return (
        values_df.groupBy("column_name")
        .agg(*aliased_columns(total_rows="count(*)", heaviest=sketch))
        .selectExpr(
            "column_name",
            "inline(heaviest) AS (key_value, estimated_rows)",
            "total_rows",
        )
        .filter(f"estimated_rows >= {0.75 * min_support} * total_rows")
    )


def find_late_arrivals(
    updates_df: DataFrame, key: str, allowed_lateness_hours: int = 1
) -> DataFrame:
    """Find updates more than ``allowed_lateness_hours`` behind the latest event time seen before they arrived.

    The reported lateness is how long an event-time load would have had to wait for each update.
    """
    events_df = updates_df.filter("changed_at IS NOT NULL").select(
        ROW_NO, key, "changed_at"
    )
    return (
        with_window_columns(
            events_df, [], [ROW_NO], newest_before=max_before("changed_at")
        )
        .filter(f"newest_before - changed_at > INTERVAL {allowed_lateness_hours} HOURS")
        .selectExpr(
            "*", f"{elapsed('second', 'changed_at', 'newest_before')} AS late_seconds"
        )
    )
