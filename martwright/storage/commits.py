"""Parquet table folders and the commit log that tracks which of them are current."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.expressions import aliased_columns
from martwright.storage.folders import Folder


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows during the write and exposes the count as the ``rows`` metric."""
    observation = Observation()
    return df.observe(observation, *aliased_columns(rows="count(*)")), observation


@dataclass(frozen=True)
class WrittenTable:
    """Metadata for a fully written Parquet table, used to read it back without schema inference."""

    path: str
    schema: dict
    row_count: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(self.path)


def write_parquet(df: DataFrame, path: str) -> WrittenTable:
    """Write a DataFrame as Parquet to ``path``, which must not already exist."""
    observed_df, observation = observe_row_count(df)
    observed_df.write.parquet(path)
    return WrittenTable(path, df.schema.jsonValue(), observation.get["rows"])


class CommitLog:
    """Versioned JSON state, stored as one numbered file per commit. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, f"{folder}/_commits")

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its state, or ``(0, {})`` if there are no commits."""
        # Versions are contiguous, so exponential search finds the latest without listing a stream's many commits.
        low, high = 0, 1
        while self._folder.has(_commit_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.has(_commit_file_name(mid)) else (low, mid)
            )
        return low, (
            json.loads(self._folder.read_text(_commit_file_name(low))) if low else {}
        )

    def state(self) -> dict:
        return self.latest()[1]

    def commit(self, state: dict, after: int | None = None) -> None:
        """Commit a new state. If ``after`` is given, fail if a commit newer than that version exists."""
        base_version = self.latest()[0] if after is None else after
        self._folder.create_text(_commit_file_name(base_version + 1), json.dumps(state))


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the superseded data folders of a layer, stored table or quarantine.

    Nothing is deleted. The owner is responsible for cleanup once no reader or interrupted run needs them.
    """
    state_json = json.dumps(CommitLog(spark, folder).state())
    data_folders = [
        name for name in Folder(spark, folder).names() if not name.startswith("_")
    ]
    active_folders = [name for name in data_folders if name in state_json]
    return [
        f"{folder}/{name}"
        for name in data_folders
        if name not in active_folders and name < max(active_folders, default="")
    ]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
