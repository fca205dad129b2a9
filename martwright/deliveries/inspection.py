"""Pre-load checks for delivered files. These checks only report issues; they never reject a file."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from martwright.datasets import Dataset
from martwright.deliveries.inbox import FILE_IDENTITY
from martwright.functions.expressions import literal, aliased_columns
from martwright.functions.text import to_standard_name
from martwright.operators.joins import lookup
from martwright.sources.documents import parse_documents
from martwright.storage.scratch import materialize

_STANDARD_NAMES = (
    f"transform(column_names, name -> {to_standard_name('name')}) AS standard_names"
)


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's parse status, record count and the file number of its first delivery."""
    summary_df = parse_documents(files_df).selectExpr(
        "file_no",
        "dataset",
        "status",
        "bigint(array_size(records)) AS record_count",
        f"{FILE_IDENTITY} AS identity",
    )
    # Materialize so that later steps shuffle only digests and do not re-read the file contents.
    summary_df = materialize(summary_df, "deliveries")
    first_deliveries_df = summary_df.groupBy("identity").agg(
        *aliased_columns(first_file_no="min(file_no)")
    )
    return lookup(
        summary_df, first_deliveries_df, "identity", spread_by=["file_no"]
    ).drop("identity")


def find_missing_columns(files_df: DataFrame, datasets: Iterable[Dataset]) -> DataFrame:
    """Find expected columns with no exact match in each readable file, flagging those that match once standardized."""
    expected_columns = {
        literal(dataset.name): f"array({', '.join(map(literal, dataset.columns))})"
        for dataset in datasets
    }
    column_map_expr = f"map({', '.join(f'{name}, {columns}' for name, columns in expected_columns.items())})"
    return (
        parse_documents(files_df.filter(f"dataset IN ({', '.join(expected_columns)})"))
        .selectExpr("file_no", "dataset", "column_names", _STANDARD_NAMES)
        .selectExpr(
            "*",
            f"explode(array_except({column_map_expr}[dataset], column_names)) AS missing_column",
        )
        .selectExpr(
            "file_no",
            "dataset",
            "missing_column",
            "array_contains(standard_names, missing_column) AS found_when_normalized",
        )
    )


def audit_header_names(files_df: DataFrame) -> DataFrame:
    """List each readable CSV file's header fields with their standardized names, flagging name collisions."""
    return (
        parse_documents(files_df.filter("file_format = 'csv'"), ["csv"])
        .selectExpr("file_no", "column_names", _STANDARD_NAMES)
        .selectExpr(
            "file_no",
            "standard_names",
            "posexplode(column_names) AS (place, source_name)",
        )
        .selectExpr(
            "file_no",
            "place + 1 AS column_no",
            "source_name",
            "standard_names[place] AS normalized_name",
            "size(array_remove(standard_names, standard_names[place])) < size(standard_names) - 1 AS collides",
        )
    )
