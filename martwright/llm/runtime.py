"""Helpers for running Python code on executors and materializing an operator's intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

import martwright
from martwright.llm.texts import iter_slices
from martwright.storage.commits import write_parquet
from martwright.storage.folders import Folder
from martwright.storage.scratch import create_scratch_folder, get_shared_folder

MAX_BROADCAST_KEYS = 1_000_000

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class StoredTable:
    """A table materialized to shared storage. Lineage is truncated, so executor loss only reruns the read tasks."""

    rows: DataFrame
    count: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast, assuming one or two integer columns."""
        return self.count <= MAX_BROADCAST_KEYS

    def as_keys(self) -> DataFrame:
        """Return this table of integer join keys, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


Store = Callable[[DataFrame], StoredTable]


def materialize(rows: DataFrame, label: str) -> StoredTable:
    """Materialize a DataFrame to scratch storage for the lifetime of the application."""
    return _write_table(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to a temporary folder, which is deleted on exit."""
    table_ids = count()
    with Folder(spark, get_shared_folder(spark)).child_for_block(label) as folder:
        yield lambda rows: _write_table(rows, f"{folder}/{next(table_ids)}")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this library importable on the executors."""
    _prepare(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function whose first argument is a text array.

    ``compute`` is called on about 1 MB of text at a time to keep its intermediate arrays small.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(*(column[chunk] for column in columns))
                for chunk in iter_slices(columns[0])
            ]
        )

    return make_array_udf(spark, apply, returns)


def make_array_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function over Arrow arrays."""

    def apply(*columns: pa.Array) -> pa.Array:
        return compute(*columns)

    _prepare(spark)
    # The UDF is deterministic, but marking it nondeterministic stops Spark inlining it into every filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()


def _write_table(rows: DataFrame, path: str) -> StoredTable:
    """Write a DataFrame to Parquet with shuffle cleanup enabled, since its shuffle files will not be reused."""
    spark = rows.sparkSession
    with settings(spark, {_SHUFFLE_CLEANUP: "true"}):
        write_result = write_parquet(rows, path)
    return StoredTable(write_result.read(spark), write_result.row_count)


def _prepare(spark: SparkSession) -> None:
    # Spark's default batch size suits numeric data. Text batches would take tens of megabytes, in several copies.
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "1m")
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute the library's source files to the executors, unless it was already submitted as an archive."""
    package_dir = Path(martwright.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    folder.create_bytes("martwright-sources.zip", buffer.getvalue())
    context.addPyFile(f"{folder.path}/martwright-sources.zip")
