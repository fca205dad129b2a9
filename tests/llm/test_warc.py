import gzip
import hashlib
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from martwright.llm.warc import ArchiveLayout, read_archive, write_archive
from martwright.llm.warc_records import ArchiveError
from tests.llm.corpus import prose
from tests.support import NO_BROADCAST_CONF, assert_rows, make_df, settings

PAGES_SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2025, 3, 1, 12)
SMALL_FILES_LAYOUT = ArchiveLayout(file_bytes=6000, min_shards=3)


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(15)
    payloads = [prose(rng, 200) for _ in range(40)] + [
        "é" * 500,
        "x" * 999,
        "",
        None,
    ] * 3
    payloads += ["\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n", "long " * 500_000]
    return [
        (page_id, f"https://site{rng.randrange(4)}.test/", html)
        for page_id, html in enumerate(payloads)
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(
        make_df(spark, PAGES_SCHEMA, pages),
        str(archive_dir),
        FETCHED_AT,
        SMALL_FILES_LAYOUT,
    )
    return archive_dir


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_stores_large_duplicates_as_revisits(spark, pages, archive):
    records = {
        record.page_id: record for record in read_archive(spark, str(archive)).collect()
    }
    assert len(records) == len(pages)
    for page_id, url, html in pages:
        record, payload = records[page_id], (html or "").encode()
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        if page_id in (40, 44):
            assert (record.record_type, record.refers_to_record) == (
                "revisit",
                records[48].record_id,
            )
        else:
            assert (record.record_type, record.payload) == ("response", payload)


def test_files_are_sorted_and_rolled_by_size(archive):
    files = read_warc_files(archive)
    lines = [gzip.decompress(content).split(b"\r\n") for content in files.values()]
    urls = [
        [line for line in file_lines if line.startswith(b"WARC-Target-URI")]
        for file_lines in lines
    ]
    assert sum(urls, []) == sorted(sum(urls, []))
    assert all(
        len(content) <= 6000 or len(file_urls) == 1
        for content, file_urls in zip(files.values(), urls)
    )
    assert {"pages-00000-00000.warc.gz", "pages-00001-00000.warc.gz"} < set(
        files
    ) and len(files) > 6
    assert not list((archive / "_drafts").iterdir())


def test_output_is_deterministic_across_partitioning_and_retries(
    spark, pages, archive, tmp_path
):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"left by a run that stopped")
    with pytest.raises(ArchiveError):
        read_archive(spark, str(tmp_path))
    with settings(spark, NO_BROADCAST_CONF):
        write_archive(
            make_df(spark, PAGES_SCHEMA, pages[::-1]).repartition(5),
            str(tmp_path),
            FETCHED_AT,
            SMALL_FILES_LAYOUT,
        )
    assert read_warc_files(tmp_path) == read_warc_files(archive)


def test_completed_archive_cannot_be_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, PAGES_SCHEMA, []), str(archive), FETCHED_AT)


def test_writes_edge_case_rows_and_detects_corruption(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (1, "http://a.test/a b\r\nWARC-Type: x", "b"),
        *[(2, "u", "c" * 1000)] * 2,
    ]
    write_archive(
        make_df(spark, f"{PAGES_SCHEMA}, payload int", rows),
        str(tmp_path),
        FETCHED_AT,
        ArchiveLayout(min_shards=1),
    )
    assert_rows(
        read_archive(spark, str(tmp_path))
        .filter("record_type = 'response'")
        .select("page_id", "url"),
        [
            (None, "about:blank"),
            (1, "http://a.test/a%20b%0D%0AWARC-Type:%20x"),
            (2, "u"),
            (2, "u"),
        ],
    )
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"c" * 1000, b"d" * 1000)
        )
    )
    with pytest.raises(PythonException, match="cut off or altered"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert_rows(
        write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), FETCHED_AT), []
    )
    assert_rows(read_archive(spark, str(tmp_path)), [])
