"""Shared components for streaming jobs: a file source, checkpointing and a micro-batch handler."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.session import is_local_mode
from martwright.storage.scratch import materialized
from martwright.storage.tables import SegmentedTable

# Process a backlog in batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 1000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files, oldest first, or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if the path is a glob pattern.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one shared folder and resume from it.

    On restart, Spark replays the interrupted micro-batch. Each table records its last committed batch ID,
    so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or process all available data and stop."""
        writer = (
            self._prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._take_once)
        )
        with self._state_settings():
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until it is written."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream and write the resulting changes."""

    def _table(
        self, name: str, *key: str, found_by: str | None = None
    ) -> SegmentedTable:
        return SegmentedTable(
            self._spark, f"{self._folder}/{name}", key, found_by=found_by
        )

    def _take_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since each additional action on it would update the state store again.
        with materialized(self._spark, batch_df) as materialized_df:
            self._take(materialized_df, batch_id)

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily set the session configs that a query copies at startup, then restore the originals.

        Use RocksDB unless a state store provider is configured, since the default keeps all state on the heap.
        Each shuffle partition opens its own store, so cap the partition count at the core count in local mode.
        """
        conf = self._spark.conf
        overrides = {
            _STATE_STORE_PROVIDER_CONF: conf.get(
                _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
            )
        }
        if is_local_mode(self._spark):
            overrides[_SHUFFLE_PARTITIONS_CONF] = min(
                int(conf.get(_SHUFFLE_PARTITIONS_CONF)),
                self._spark.sparkContext.defaultParallelism,
            )
        original_values = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
