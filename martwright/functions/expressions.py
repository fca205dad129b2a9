"""Helpers for building Spark SQL identifiers, literals and aliases."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Build a string literal, Unicode-escaping characters that SQL parsing or variable substitution could misread."""
    return (
        "'"
        + "".join(
            c if c.isprintable() and c not in "'\\$" else f"\\U{ord(c):08X}"
            for c in text
        )
        + "'"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns from ``name="expression"`` pairs, e.g. ``agg(*aliased_columns(orders="count(*)"))``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
