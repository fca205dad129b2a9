"""Table-level and column-level data profiling."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from martwright.functions.expressions import literal, aliased_columns, quoted
from martwright.functions.text import strip


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def profile_tables(tables: Mapping[str, DataFrame], *extra_aggs: str) -> DataFrame:
    """Return one row per table, even if empty, with its row, column and null counts and any ``extra_aggs``."""
    return union_tables(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            *extra_aggs,
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            " + ".join(f"count_if({quoted(column)} IS NULL)" for column in df.columns)
            + " AS null_values",
        )
        for name, df in tables.items()
    )


def profile_columns(
    tables: Mapping[str, DataFrame], **extra_aggs: Callable[[str, str], str]
) -> DataFrame:
    """Return row and null counts for each table and column, scanning each table once.

    Each callable in ``extra_aggs`` takes a quoted column name and its data type and returns a SQL aggregate.
    """

    def build_stats_expr(column: str, dtype: str) -> str:
        extra_fields = "".join(
            f", '{name}', {agg_fn(quoted(column), dtype)}"
            for name, agg_fn in extra_aggs.items()
        )
        null_count = f"count_if({quoted(column)} IS NULL)"
        return f"named_struct('column_name', {literal(column)}, 'row_count', count(*), 'null_count', {null_count}{extra_fields})"

    return union_tables(
        df.selectExpr(
            f"array({', '.join(build_stats_expr(*column) for column in df.dtypes)}) AS counts"
        ).selectExpr(f"{literal(name)} AS table_name", "inline(counts)")
        for name, df in tables.items()
    )


def profile_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank, padded and distinct counts, maximum length and mode for each table and column.

    Values are compared as strings. Frequencies are aggregated first, so the other metrics are computed once
    per distinct value, and even a value that fills a third of a column is shuffled only once per task.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0 before the cast to string.
        value_exprs = [
            f"string({quoted(c)} + 0d)" if dtype == "double" else f"string({quoted(c)})"
            for c, dtype in df.dtypes
        ]
        exploded_df = df.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (place, value)"
        )
        return exploded_df.selectExpr(
            f"{columns.index((name, df.columns[0]))} + place AS column_no", "value"
        )

    unpivoted_df = union_tables(unpivot_table(name, df) for name, df in tables.items())
    frequencies = unpivoted_df.groupBy("column_no", "value").agg(
        *aliased_columns(uses="count(*)")
    )
    # A zero-count null placeholder per column ensures that columns of empty tables still appear in the output.
    placeholders = unpivoted_df.sparkSession.range(len(columns), numPartitions=1)
    placeholders = placeholders.selectExpr(
        "int(id) AS column_no", "string(NULL) AS value", "0L AS uses"
    )
    profile = (
        frequencies.unionByName(placeholders)
        .selectExpr("*", f"{strip('value')} AS trimmed")
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                row_count="sum(uses)",
                null_count="sum(if(value IS NULL, uses, 0))",
                blank_count="sum(if(trimmed = '', uses, 0))",
                padded_count="sum(if(trimmed != '' AND trimmed != value, uses, 0))",
                distinct_count="count(value)",
                max_length="max(length(value))",
                top_value="min_by(value, struct(-uses, value)) FILTER (WHERE value IS NOT NULL)",
                top_count="max(if(value IS NULL, 0, uses))",
            )
        )
    )
    table_names, column_names = (
        ", ".join(map(literal, names)) for names in zip(*columns)
    )
    return profile.selectExpr(
        f"array({table_names})[column_no] AS table_name",
        f"array({column_names})[column_no] AS column_name",
        "* EXCEPT (column_no)",
    )
