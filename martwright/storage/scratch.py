"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local_mode
from martwright.storage.commits import WrittenTable, write_parquet
from martwright.storage.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).temporary_child(prefix)


def write_scratch(rows: DataFrame, prefix: str) -> WrittenTable:
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, prefix)}/rows"
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage. Unlike a checkpoint, the table supports column pruning, and Spark can use its
    size on disk to decide whether to broadcast it.
    """
    return write_scratch(rows, prefix).read(rows.sparkSession)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the ``with`` block exits.

    Use this for steps that repeat indefinitely and must not accumulate files.
    """
    with Folder(spark, get_shared_folder(spark)).child_for_block("batch") as folder:
        yield write_parquet(rows, f"{folder}/rows").read(spark)
