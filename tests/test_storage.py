import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.operators.export import write_sorted
from martwright.storage import scratch, tables
from martwright.storage.commits import CommitLog, list_superseded_folders
from martwright.storage.layers import Layer
from martwright.storage.tables import SegmentedTable
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_rows,
    make_df,
    settings,
    count_shuffled_rows,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def fail_on_negative_values(df):
    return df.selectExpr("key", "if(value < 0, raise_error('stopped'), value) AS value")


def test_commit_log_returns_latest_state_and_rejects_stale_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(1, 12):
        log.commit({"n": version})
        assert log.latest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        log.commit({}, after=10)


def test_layer_replace_is_atomic(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.replace(["a", "b"], lambda name: make_key_value_df(spark, (name, 1)))
    with pytest.raises(Exception, match="While writing the table b"):
        layer.replace(
            ["a", "b"],
            lambda name: fail_on_negative_values(
                make_key_value_df(spark, (name, 2 if name == "a" else -1))
            ),
        )
    assert_rows(layer.read()["a"], [("a", 1)])

    layer.replace(["a"], lambda name: make_key_value_df(spark))
    assert list(layer.read()) == ["a"] and layer.read()["a"].isEmpty()
    assert (
        list_superseded_folders(spark, str(tmp_path))
        == sorted(map(str, tmp_path.glob("2*")))[:2]
    )


def test_upserts_replace_all_rows_per_key_across_compactions(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), ["key"], max_segments=2)
    expected = [(key, value) for key in "abcdefgh" for value in (0, 0)]
    table.replace(make_key_value_df(spark, *expected))
    for batch in (
        [("a", 1)],
        [("b", 2), ("b", 2), ("z", 2)],
        [],
        [(key, 3) for key in "acdefgijklmnopqrs"],
        [("z", 4)],
    ):
        table.add(make_key_value_df(spark, *batch))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows(table.read(), expected)
    assert_rows(
        table.rows_for(make_key_value_df(spark, ("z", 0), ("h", 0), ("?", 0))),
        [("h", 0), ("h", 0), ("z", 4)],
    )


def test_small_batch_lookup_prunes_unrelated_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 25)
    table = SegmentedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, *((f"k{i}", 0) for i in range(200))))
    table.add(make_key_value_df(spark, ("k7", 1)))
    assert_rows(table.read(), [(f"k{i}", int(i == 7)) for i in range(200)])

    files = tmp_path.glob("*/key_bucket=*/*.parquet")
    unrelated_files = [
        file
        for file in files
        if not {"k7", "k8"} & set(pq.read_table(file)["key"].to_pylist())
    ]
    assert len(unrelated_files) >= 6
    for file in unrelated_files:
        file.write_text("spoiled for the test: reading this would fail")
    assert_rows(
        table.rows_for(make_key_value_df(spark, ("k7", 9), ("k8", 9))),
        [("k7", 1), ("k8", 0)],
    )


def test_rows_unaffected_by_upsert_are_not_shuffled(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), ["key"])
    batch = [(f"k{i}", 1) for i in range(20)]
    table.replace(make_key_value_df(spark, *((f"k{i}", 0) for i in range(2000))))
    table.add(make_key_value_df(spark, *batch))
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        full_df = table.read()
        matched_df = table.rows_for(make_key_value_df(spark, *batch))
        assert (
            max(count_shuffled_rows(full_df, "value"))
            == max(count_shuffled_rows(matched_df, "value"))
            == 40
        )
    assert_rows(full_df, [(f"k{i}", int(i < 20)) for i in range(2000)])
    assert_rows(matched_df, batch)


def test_failed_or_replayed_batch_adds_no_rows(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path))
    table.add(make_key_value_df(spark, ("a", 1)), batch_id=0)
    with pytest.raises(Exception, match="stopped"):
        table.add(
            fail_on_negative_values(
                make_key_value_df(spark, ("b", 2), ("c", -1)).repartition(2)
            ),
            batch_id=1,
        )
    table.add(make_key_value_df(spark, ("a", 1)), batch_id=0)
    assert_rows(table.read(), [("a", 1)])


def test_output_is_globally_sorted_when_read_in_filename_order(spark, tmp_path):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 0, hash(id)) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = write_sorted(df, ["key", "id"], str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("*.parquet"))
    written_rows = [
        (row["key"], row["id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 3 and written_rows == sorted(written_rows)
    assert_rows(
        numbered_df, [(position, *row) for position, row in enumerate(written_rows, 1)]
    )


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert Path(scratch.create_scratch_folder(spark, "test")).parent == Path(
        scratch.get_shared_folder(spark)
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
