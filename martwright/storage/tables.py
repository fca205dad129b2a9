"""A Parquet table that supports batch appends and upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.functions.expressions import aliased_columns, quoted
from martwright.operators.joins import lookup, prefilter_for_join
from martwright.storage.commits import CommitLog, WrittenTable, write_parquet
from martwright.storage.folders import generate_folder_name

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 65_536

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class TableSegment(WrittenTable):
    """The rows of one batch, partitioned into one subfolder per bucket if ``buckets`` is greater than one."""

    buckets: int = 1


class SegmentedTable:
    """Stores each batch in a new folder, a *segment*, so write cost scales with the batch rather than the table.

    With a ``key``, batches are upserted: their rows replace all earlier rows with the same key. A key may
    have many rows but must not be null. Without a key, batches are appended. Above ``max_segments``, the
    latest segments are compacted into one to keep reads cheap. Large segments are partitioned by a hash of
    ``found_by`` (the first key column by default), so key lookups can prune partitions. This costs a
    shuffle and a second write; set ``bucketed=False`` to avoid both for tables that are only read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        max_segments: int = 16,
        found_by: str | None = None,
        bucketed: bool = True,
    ):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)
        self._max_segments = max_segments
        self._found_by = (found_by or next(iter(key), None)) if bucketed else None
        self.key = list(key)

    def exists(self) -> bool:
        return "segments" in self._log.state()

    def read(self) -> DataFrame:
        return self._current_rows(self._segments())

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``like`` if it does not exist yet."""
        return self.read() if self.exists() else like.filter("false")

    def rows_for(self, wanted: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows that match ``wanted`` on the table key, or on the ``on`` columns if it has none."""
        on = self.key or list(on)
        segments = self._segments()
        stored_df = self._stacked(segments, wanted if self._found_by in on else None)
        candidates_df, _ = prefilter_for_join(stored_df, wanted.select(on))
        matched_df = lookup(
            candidates_df,
            wanted.select(on).distinct(),
            on,
            "inner",
            spread_by=stored_df.columns,
            like=stored_df,
        )
        return self._newest(
            matched_df.select(stored_df.columns), stored_df, len(segments)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._log.commit({"segments": [asdict(self._write(rows))]})

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append or upsert a batch atomically. A streaming ``batch_id`` that is already committed is skipped."""
        version, state = self._log.latest()
        last_batch_id = state.get("batch_id", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return
        all_segments = [
            *(TableSegment(**segment) for segment in state.get("segments", [])),
            self._write(rows),
        ]
        segments = [
            segment for segment in all_segments if segment.row_count
        ] or all_segments[-1:]
        if len(segments) > self._max_segments:
            segments = self._folded(segments)
        self._log.commit(
            {
                "segments": list(map(asdict, segments)),
                "batch_id": last_batch_id if batch_id is None else batch_id,
            },
            after=version,
        )

    def _folded(self, segments: list[TableSegment]) -> list[TableSegment]:
        """Compact from the oldest segment no larger than all later ones combined, so large ones are rarely rewritten."""
        sizes = [segment.row_count for segment in segments]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return [*segments[:start], self._write(self._current_rows(segments[start:]))]

    def _current_rows(self, segments: list[TableSegment]) -> DataFrame:
        stored_df = self._stacked(segments)
        if not self.key or len(segments) == 1:
            return stored_df.drop("_segment")
        candidates_df, unchanged_df = prefilter_for_join(
            stored_df, stored_df.filter("_segment > 0").select(self.key)
        )
        return self._newest(candidates_df, stored_df, len(segments)).union(
            unchanged_df.drop("_segment")
        )

    def _newest(
        self, rows: DataFrame, stored_df: DataFrame, segment_count: int
    ) -> DataFrame:
        """Filter ``rows``, a subset of ``stored_df``, to those not superseded by a later segment."""
        if self.key and segment_count > 1:
            latest_segment_df = (
                stored_df.filter("_segment > 0")
                .groupBy(self.key)
                .agg(*aliased_columns(_newest="max(_segment)"))
            )
            rows = lookup(
                rows,
                latest_segment_df,
                self.key,
                spread_by=stored_df.columns,
                like=stored_df,
            )
            rows = rows.filter("_segment = coalesce(_newest, 0)")
        return rows.selectExpr(
            *(quoted(name) for name in stored_df.columns if name != "_segment")
        )

    def _stacked(
        self, segments: list[TableSegment], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Union the segments, tagged with their index. If ``wanted`` is given, read only the buckets of its keys."""
        segment_dfs = []
        for index, segment in enumerate(segments):
            df = segment.read(self._spark)
            if wanted is not None and segment.buckets > 1:
                buckets = (
                    wanted.selectExpr(self._bucket(segment.buckets))
                    .distinct()
                    .collect()
                )
                df = df.filter(
                    f"{_BUCKET} IN ({', '.join(str(bucket) for (bucket,) in buckets) or 'NULL'})"
                )
            segment_dfs.append(df.drop(_BUCKET).selectExpr("*", f"{index} AS _segment"))
        return reduce(DataFrame.unionByName, segment_dfs)

    def _bucket(self, bucket_count: int) -> str:
        return f"pmod(xxhash64({quoted(self._found_by)}), {bucket_count})"

    def _segments(self) -> list[TableSegment]:
        state = self._log.state()
        if "segments" not in state:
            raise FileNotFoundError(f"No table has been stored in {self._folder}")
        return [TableSegment(**segment) for segment in state["segments"]]

    def _write(self, rows: DataFrame) -> TableSegment:
        """Write a segment. Its row count is known only after writing, so bucketing a large one takes a second write."""
        written = write_parquet(rows, f"{self._folder}/{generate_folder_name()}")
        bucket_count = min(written.row_count // ROWS_PER_BUCKET, MAX_BUCKETS)
        if bucket_count < 2 or not self._found_by:
            return TableSegment(**asdict(written))
        path = f"{self._folder}/{generate_folder_name()}"
        bucketed_df = written.read(self._spark).withColumn(
            _BUCKET, expr(self._bucket(bucket_count))
        )
        bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        return TableSegment(path, written.schema, written.row_count, bucket_count)
