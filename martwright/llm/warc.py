"""Read and write sharded WARC archives with byte-for-byte reproducible output.

Records are range-partitioned by URL into shards whose bounds depend only on the data, not on the input
partitioning. Each shard rolls over to a new file based on compressed size. Files are written to a staging path and
renamed when complete, so task retries are idempotent. The archive is committed once its manifest is written, and
readers open only the files listed there.

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import Batches, map_batches, workspace
from martwright.llm.texts import SLICE_BYTES
from martwright.llm.warc_records import (
    ArchiveError,
    Capture,
    build_warcinfo_record,
    page_record,
    read_records,
)
from martwright.operators.joins import lookup
from martwright.storage.folders import Folder

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file_name string, records long, bytes long, sha256 string"
RECORD_SCHEMA = (
    "file_name string, record_id string, record_type string, page_id long, url string, payload_bytes long, "
    "payload_digest string, refers_to_record string, payload binary"
)

_STAGING_DIR = "_drafts"
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    One task writes each shard. Shards target ``shard_bytes`` of uncompressed records, with the shard count clamped
    between ``min_shards`` and ``max_shards``. A file is at most ``file_bytes`` long unless it holds a single
    record. Payloads of at least ``revisit_bytes`` are deduplicated.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 8_000_000_000
    min_shards: int = 24
    max_shards: int = 30_000
    revisit_bytes: int = 1000


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per page to a folder with no existing archive, and return the manifest.

    The payload is the full ``html`` in UTF-8 (empty if null), and ``fetched_at`` is the UTC timestamp of all
    records. Among pages with the same payload, the one with the largest ``page_id`` (then the largest URL) is
    the response and the rest are revisits. Exact duplicate rows are all written and share a record id.
    A null id sorts first and is omitted from the header. A null or empty URL is written as ``about:blank``, and
    spaces and control characters in a URL are percent-encoded. Other columns are ignored. Empty input produces
    an archive with no files.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).has(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")
    payloads = pages.selectExpr(
        "struct(bigint(page_id) AS page_id, make_valid_utf8(url) AS url) AS capture",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")

    with workspace(spark, "archive") as store:
        sizes = store(
            payloads.selectExpr(
                "capture", "content", "bigint(length(payload)) AS bytes"
            )
        ).rows
        by_content_hash = sizes.where(f"bytes >= {layout.revisit_bytes}").groupBy(
            "content"
        )
        originals = by_content_hash.agg(
            *aliased_columns(original="max(capture)", copies="count(*)")
        ).where("copies > 1")
        originals = store(originals.drop("copies")).rows

        def join_originals(df: DataFrame) -> DataFrame:
            joined = lookup(df, originals, "content", spread_by=["capture"], like=sizes)
            return joined.withColumn("original", expr("nullif(original, capture)"))

        bounds = _compute_shard_bounds(join_originals(sizes), layout)
        date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
        # Compress records before sorting, which halves the shuffle size.
        records = map_batches(
            join_originals(payloads).select("capture", "payload", "original"),
            partial(_compress_records, bounds, date),
            "shard int, url string, page_id long, record binary",
        )
        sorted_records = records.repartitionById(
            len(bounds) + 1, "shard"
        ).sortWithinPartitions(*records.columns)
        write = partial(_write_shards, folder, date, layout.file_bytes)
        map_batches(
            sorted_records.select("shard", "record"), write, MANIFEST_SCHEMA
        ).write.json(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive. File names sort in record order."""
    if not Folder(spark, folder).has(f"{MANIFEST}/_SUCCESS"):
        raise ArchiveError(f"{folder} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archive(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read an archive's response and revisit records into a DataFrame with ``RECORD_SCHEMA``.

    Files are streamed, and the read fails on a manifest checksum or record digest mismatch. With
    ``payloads=False``, payloads are still verified but are returned as null.
    """
    manifest = read_manifest(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read = partial(_read_files, folder, payloads, schema)
    return map_batches(
        manifest.repartition(max(1, manifest.count())), read, RECORD_SCHEMA
    )


def _sort_key(page_id: int | None, url: str | None) -> tuple[str, int]:
    return url or "", -(1 << 63) if page_id is None else page_id


def _compute_shard_bounds(
    sizes: DataFrame, layout: ArchiveLayout
) -> list[tuple[str, int]]:
    """Return the sort keys at which a new shard begins.

    Records are hash-sampled with probability proportional to size, a few dozen per shard, and the bounds are
    quantiles of the sample. Spark's built-in range partitioning would pick different bounds on every run.
    """
    weighted = sizes.selectExpr(
        "capture.*", f"{_HEADER_BYTES} + if(original IS NULL, bytes, 0) AS weight"
    )
    total_bytes = weighted.agg(F.sum("weight")).first()[0] or 0
    num_shards = min(
        layout.max_shards,
        max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes)),
    )
    interval = max(1, total_bytes // (num_shards * _SAMPLES_PER_SHARD))
    sample = (
        weighted.where(f"pmod(xxhash64(page_id, url), {interval}) < weight")
        .select("page_id", "url")
        .distinct()
    )
    keys = sorted(_sort_key(*row) for row in sample.collect())
    return (
        sorted(
            {keys[len(keys) * shard // num_shards] for shard in range(1, num_shards)}
        )
        if keys
        else []
    )


def _compress_records(
    bounds: list[tuple[str, int]], date: str, batches: Batches
) -> Batches:
    for batch in batches:
        captures = [Capture(**capture) for capture in batch["capture"].to_pylist()]
        originals = [
            original and Capture(**original)
            for original in batch["original"].to_pylist()
        ]
        keys = [_sort_key(*capture) for capture in captures]
        records = map(
            partial(page_record, date=date),
            captures,
            batch["payload"].to_pylist(),
            originals,
        )
        yield pa.record_batch(
            {
                "shard": pa.array(
                    [bisect_right(bounds, key) for key in keys], pa.int32()
                ),
                "url": pa.array([url for url, _ in keys], pa.string()),
                "page_id": pa.array([page_id for _, page_id in keys], pa.int64()),
                "record": pa.array(records, pa.binary()),
            }
        )


class _StagedFile:
    """An archive file written to a unique staging path until it is committed."""

    def __init__(self, folder: str, name: str, date: str):
        self._files, root = FileSystem.from_uri(folder)
        self._files.create_dir(f"{root}/{_STAGING_DIR}")
        self._name = name
        self._path = f"{root}/{_STAGING_DIR}/{name}.{uuid.uuid4().hex}"
        self._final_path = f"{root}/{name}"
        self._stream = self._files.open_output_stream(
            self._path, compression=None, buffer_size=SLICE_BYTES
        )
        self._digest = hashlib.sha256()
        self.records = self.bytes = 0
        self._write(build_warcinfo_record(name, date))

    def add(self, record: bytes) -> None:
        self._write(record)
        self.records += 1

    def commit(self) -> pa.RecordBatch:
        """Move the file to its final path and return its manifest entry."""
        self._stream.close()
        self._files.move(self._path, self._final_path)
        entry = {"file_name": self._name, "records": self.records, "bytes": self.bytes}
        return pa.RecordBatch.from_pylist(
            [entry | {"sha256": self._digest.hexdigest()}]
        )

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self._digest.update(content)
        self.bytes += len(content)


def _write_shards(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["record"].to_pylist())
    )
    for shard, records in groupby(rows, key=itemgetter(0)):
        yield from _write_shard(
            folder, date, file_bytes, shard, map(itemgetter(1), records)
        )


def _write_shard(
    folder: str, date: str, file_bytes: int, shard: int, records: Iterable[bytes]
) -> Batches:
    def open_staged_file(index: int) -> _StagedFile:
        return _StagedFile(folder, f"pages-{shard:05d}-{index:05d}.warc.gz", date)

    staged_file, file_index = open_staged_file(0), 0
    for record in records:
        if staged_file.records and staged_file.bytes + len(record) > file_bytes:
            yield staged_file.commit()
            file_index += 1
            staged_file = open_staged_file(file_index)
        staged_file.add(record)
    yield staged_file.commit()


class _HashingReader:
    """A stream wrapper that computes a running SHA-256 of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.digest.update(content)
        return content


def _read_files(
    folder: str, payloads: bool, schema: pa.Schema, batches: Batches
) -> Batches:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(folder, entry):
            rows.append(row if payloads else row | {"payload": None})
            buffered_bytes += _HEADER_BYTES + len(rows[-1]["payload"] or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(
        f"{root}/{entry['file_name']}", compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        reader = _HashingReader(stream)
        for record in read_records(
            io.BufferedReader(gzip.GzipFile(fileobj=reader, mode="rb"))
        ):
            yield {"file_name": entry["file_name"], **record._asdict()}
    if reader.digest.hexdigest() != entry["sha256"]:
        raise ArchiveError(
            f"{entry['file_name']} is not the file that the manifest lists"
        )
