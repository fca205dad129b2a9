"""Standardize column names, trim strings, and parse timestamps and numbers in one projection that keeps every row."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from martwright.functions.coercion import to_money, to_number, to_time
from martwright.functions.expressions import quoted
from martwright.functions.text import standardize_name, strip


@dataclass(frozen=True)
class ColumnTypes:
    """The monetary, numeric and timestamp columns of a table, by standardized name.

    A column is also treated as a timestamp when its name contains ``date`` or ``timestamp``. List false
    positives such as ``updated_by`` in ``not_times``, and non-ISO timestamp formats in ``time_formats``.
    """

    money: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    not_times: tuple[str, ...] = ()
    time_formats: Mapping[str, str] = field(default_factory=dict)

    def is_time(self, name: str) -> bool:
        if name in self.times or name in self.time_formats:
            return True
        return name not in self.not_times and any(
            keyword in name for keyword in ("date", "timestamp")
        )

    def typed(self, name: str, string_expr: str) -> str | None:
        """Return an expression that parses ``string_expr`` as this column's type, or ``None`` if no cast applies."""
        if name in self.money:
            return to_money(string_expr)
        if name in self.numbers:
            return to_number(string_expr)
        return (
            to_time(string_expr, self.time_formats.get(name))
            if self.is_time(name)
            else None
        )


def with_standard_names(df: DataFrame) -> DataFrame:
    """Standardize every column name, raising ``ValueError`` if the resulting names collide."""
    names = [standardize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns would be named {', '.join(duplicates)}: {df.columns}"
        )
    return df if names == df.columns else df.toDF(*names)


def _clean_column_expr(name: str, source_type: str, types: ColumnTypes) -> str:
    """Return the expression that cleans one column, given its Spark type in the source."""
    column = quoted(name)
    if source_type == "string":
        return types.typed(name, column) or strip(column)
    if source_type == "timestamp_ntz":
        return column
    return types.typed(name, f"string({column})") or column


def clean(df: DataFrame, types: ColumnTypes, leave: tuple[str, ...] = ()) -> DataFrame:
    """Standardize column names and clean all columns except those in ``leave``, preserving nulls and value case."""
    df = with_standard_names(df)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in leave
                else f"{_clean_column_expr(name, source_type, types)} AS {quoted(name)}"
            )
            for name, source_type in df.dtypes
        )
    )
