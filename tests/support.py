"""Shared test helpers for building small input tables, creating DuckDB views and comparing rows."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.datasets import CUSTOMER_UPDATES, DATASETS, ORDER_UPDATES
from martwright.session import build_session

TABLES = {
    **DATASETS,
    CUSTOMER_UPDATES.name: CUSTOMER_UPDATES,
    ORDER_UPDATES.name: ORDER_UPDATES,
}

# Disable automatic broadcast joins so that every join uses the strategy it would on large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_NO_AQE_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}

# The tests run thousands of tiny jobs, so query planning and codegen dominate the runtime.
SMALL_JOBS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


def start_session() -> SparkSession:
    spark = build_session("local[*]", SMALL_JOBS_CONF)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_row_numbers(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend an increasing, unevenly spaced row number to each row."""
    return [(i**3, *row) for i, row in enumerate(rows, 1)]


def make_delivery_rows(files: Iterable[tuple[str, str, str, str]]) -> list[tuple]:
    """Build rows for the deliveries table from (name, dataset, format, content) tuples."""
    return [
        (i, *file[:3], datetime(2025, 2, 1), file[3]) for i, file in enumerate(files, 1)
    ]


def connect_duckdb(parquet_dir: str):
    connection = duckdb.connect()
    for path in Path(parquet_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats are compared last, rounded to tolerate floating-point error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats use a 1e-9 relative tolerance."""
    actual = rows_of(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, connection, sql: str) -> None:
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> list[int]:
    """Run the query and return the row count of each shuffle containing the column. Build the query with AQE off."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
