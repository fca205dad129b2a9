"""Tests for file and database sources. Malformed files are synthetic."""

import json
import string
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id
from martwright.sources.database import Database, create_embedded_database
from martwright.sources.extraction import (
    Source,
    SourceError,
    extract,
    build_extraction_report,
)
from tests.support import assert_rows, make_df, settings

COLUMNS = ("id", "note")


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return create_embedded_database(spark)


def make_source(folder, kind: str, *contents: str, **options: str) -> Source:
    for i, content in enumerate(contents):
        (folder / f"part {i}.{kind}").write_text(content, newline="")
    return Source("notes", kind, str(folder), COLUMNS, options)


def collect_in_source_order(spark, source: Source, columns=COLUMNS) -> list[tuple]:
    return [
        tuple(row)
        for row in source.read(spark).orderBy("row_no").select(*columns).collect()
    ]


def test_csv_preserves_text_and_reads_columns_from_header(spark, tmp_path):
    source = make_source(
        tmp_path,
        "csv",
        '\ufeffnote,extra,id\n" a, ""b""\nc\\",x,007\nNA,,008\n',
        "note,extra,id\n NA,y,001\n",
    )
    assert collect_in_source_order(spark, source, ["id", "note", "extra"]) == [
        ("007", ' a, "b"\nc\\', "x"),
        ("008", None, None),
        ("001", " NA", "y"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_preserves_quoted_newlines_and_pads_short_records(
    spark, tmp_path, line_end
):
    content = line_end.join(["id,note", '1,"a\r\nb\nc"', '"2,2"', "3,plain", ""])
    expected = [("1", "a\r\nb\nc"), ("2,2", None), ("3", "plain")]
    assert (
        collect_in_source_order(spark, make_source(tmp_path, "csv", content))
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "content"), [("json", "[]"), ("xml", "<all/>"), ("csv", "id,note\n")]
)
def test_source_allows_zero_records_but_rejects_empty_files(
    spark, tmp_path, kind, content
):
    assert collect_in_source_order(spark, make_source(tmp_path, kind, content)) == []
    with pytest.raises(SourceError, match="dataset notes"):
        make_source(tmp_path, kind, content, "").read(spark)


@pytest.mark.parametrize(
    ("kind", "start", "record", "end"),
    [
        ("csv", "id\n", "%d\n", "500"),
        ("json", "[", '{"id": %d},', '{"id": 500}]'),
        ("xml", "<a>", '<r id="%d"/>', '<r id="500"/></a>'),
    ],
)
def test_large_file_is_partitioned_and_preserves_row_order(
    spark, tmp_path, kind, start, record, end
):
    source = make_source(
        tmp_path, kind, start + "".join(record % i for i in range(500)) + end
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "450"}):
        rows = (
            source.read(spark)
            .select("row_no", "id", spark_partition_id().alias("task"))
            .collect()
        )
    assert [row.id for row in sorted(rows)] == list(map(str, range(501)))
    assert max(Counter(row.task for row in rows).values()) < 150


def test_large_xml_is_read_in_chunks(spark, tmp_path):
    records = "".join(
        f'<r id="{n}"><!-- </r> --><note>é<![CDATA[<</r>]]></note></r>'
        for n in range(200)
    )
    size_limits = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.sources.binaryFile.maxLength": "5000",
    }
    with settings(spark, size_limits):
        rows = collect_in_source_order(
            spark, make_source(tmp_path, "xml", f"\ufeff<all>{records}</all>")
        )
        assert rows == [(str(n), "é<</r>") for n in range(200)]
        with pytest.raises(SourceError, match="dataset notes"):
            make_source(tmp_path, "xml", f"<all>{records}").read(spark)


@pytest.mark.parametrize("by_column", [False, True])
def test_large_json_is_read_in_chunks(spark, tmp_path, monkeypatch, by_column):
    original_read_text = type(spark.read).text

    def read_without_wholetext(self, path, wholetext=False, **options):
        assert not wholetext
        return original_read_text(self, path, **options)

    monkeypatch.setattr(type(spark.read), "text", read_without_wholetext)
    names = ["id", 'a,"b']
    rows = [
        (str(n), note)
        for n, note in enumerate(['"},{"', "é,,]\\", None, ",\ufeff[", ""] * 60)
    ]
    columns = {name: dict(enumerate(values)) for name, values in zip(names, zip(*rows))}
    content = json.dumps(
        columns if by_column else [dict(zip(names, row)) for row in rows],
        ensure_ascii=False,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert (
            collect_in_source_order(
                spark, make_source(tmp_path, "json", f"\ufeff{content}\n"), names
            )
            == rows
        )
        with pytest.raises(SourceError, match="dataset notes"):
            make_source(tmp_path, "json", content[:-1] + ",").read(spark)


def test_extraction_report_contains_column_statistics(spark, tmp_path):
    report_df = build_extraction_report(
        spark, [make_source(tmp_path, "csv", "id,note\n1,né\n22,NA\n")]
    )
    assert_rows(
        report_df, [("notes", "id", "csv", 2, 0, 3), ("notes", "note", "csv", 2, 1, 2)]
    )


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    ids = [str(i * 7919 % 1000) for i in range(1000)]
    source = make_source(
        tmp_path,
        "csv",
        "id,note\n" + "".join(f"{id_},n\n" for id_ in ids),
        multiLine="false",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert [row[0] for row in collect_in_source_order(spark, source)] == ids


@pytest.mark.parametrize(
    ("content", "options"),
    [
        ('[{"id": "2", "note": "NA"},\n {"note": "", "id": 1}, {"id": "3"}]', {}),
        (
            '{"id": "2", "note": "NA"}\n{"note": "", "id": 1}\n{"id": "3"}\n',
            {"multiLine": "false"},
        ),
        ('\ufeff{"id": "2", "note": "NA"}\n{"note": "", "id": 1}\n\n{"id": "3"}', {}),
        ('{"id": {"10": "3", "0": "2", "9": 1}, "note": {"0": "NA", "9": ""}}', {}),
    ],
)
def test_json_layouts_produce_identical_rows(spark, tmp_path, content, options):
    assert collect_in_source_order(
        spark, make_source(tmp_path, "json", content, **options)
    ) == [
        ("2", "NA"),
        ("1", ""),
        ("3", None),
    ]


def test_xml_parses_attributes_and_elements(spark, tmp_path):
    content = (
        '<all><n id="01"><note> a &amp; <![CDATA[<b>]]></note></n>'
        '<n><id>02</id><note/></n><n note="null" id="00"/><other id="03"></other></all>'
    )
    source = make_source(tmp_path, "xml", content)
    assert collect_in_source_order(spark, source) == [
        ("01", " a & <b>"),
        ("02", None),
        ("00", None),
        ("03", None),
    ]


@pytest.mark.parametrize(
    ("kind", "content", "options"),
    [
        ("json", '[{"id": 1}, {"Extra": "x"}]', {}),
        ("json", '{"id": {"0": 1}, "Extra": {"1": "x"}}', {}),
        ("xml", '<all>\n<row>\n <id>1</id>\n</row>\n<row Extra="x"/>\n</all>', {}),
    ],
)
def test_source_infers_columns_from_data(spark, tmp_path, kind, content, options):
    source = make_source(tmp_path, kind, content, **options)
    assert source.read(spark).columns == ["row_no", "id", "Extra"]
    assert collect_in_source_order(spark, source, ["id", "Extra"]) == [
        ("1", None),
        (None, "x"),
    ]


def test_missing_source_fails_unless_overridden_by_later_source(spark, tmp_path):
    missing_source = Source("notes", "json", str(tmp_path / "absent"), COLUMNS)
    valid_source = make_source(tmp_path, "json", '[{"id": "1"}]')
    assert extract(spark, [missing_source, valid_source])["notes"].count() == 1
    with pytest.raises(SourceError, match="dataset notes"):
        extract(spark, [valid_source, missing_source])


def test_values_round_trip_through_database(spark, database):
    schema = "text string, money decimal(38,2), time timestamp_ntz, flag boolean, ratio double"
    rows = [
        (
            "😀 é" * 20_000,
            Decimal("12345678901234567890.12"),
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            True,
            0.1,
        ),
        ("", Decimal("-0.01"), datetime(1678, 1, 1), False, 1e300),
        (None, None, None, None, None),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        database.replace(make_df(spark, "old int", [(1,)]), "samples")
        database.replace(make_df(spark, schema, rows), "samples")
        assert_rows(database.read(spark, "samples"), rows)


def test_partitioned_read_is_balanced_despite_key_gaps(spark, database):
    keys = [None, -5, *range(1000), *range(10**15, 10**15 + 200), 2**62]
    database.replace(make_df(spark, "k bigint", [(key,) for key in keys]), "gaps")
    partitioned_df = replace(database, connections=4).read(spark, "gaps", split_by="k")
    assert_rows(partitioned_df, [(key,) for key in keys])
    sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 0.4 * len(keys)


def test_read_without_integer_key_uses_all_connections(spark, database):
    keys = [
        None,
        "",
        "😀",
        "o'",
        "é",
        *["hot"] * 300,
        *(string.ascii_letters + "7") * 12,
    ]
    rows = [(key, None if i % 50 == 0 else i - 9) for i, key in enumerate(keys)]
    database.replace(make_df(spark, "id string, version int", rows), "scattered")
    partitioned_df = database.read_scattered(spark, "scattered", ["id", "version"])
    assert_rows(partitioned_df, rows)
    sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == database.connections and max(sizes) < 0.15 * len(rows)


def test_repeated_append_inserts_only_missing_rows(spark, database):
    for num_rows in (3, 3, 5):
        database.append_absent(
            spark.range(num_rows).selectExpr("'x' AS note", "id"), "appended", "id"
        )
    assert_rows(database.read(spark, "appended"), [("x", i) for i in range(5)])


def test_unordered_table_gets_deterministic_row_numbers(spark, database):
    database.replace(
        make_df(spark, "id string, note string", [("b", "x"), ("a", None), ("b", "x")]),
        "unordered",
    )
    df = Source("notes", "database", "unordered", database=database).read(spark)
    assert_rows(df, [("a", None, 1), ("b", "x", 2), ("b", "x", 3)])


def test_table_is_reloaded_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_write, attempts = Database._write, []

    def write_with_one_retry(self, df, table, mode):
        original_write(self, df, table, mode)
        if not attempts:
            original_write(self, df, table, "append")
        attempts.append(mode)

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    database.replace(spark.range(3), "retried")
    assert_rows(database.read(spark, "retried"), [(0,), (1,), (2,)])


def test_missing_table_error_includes_table_name(spark, database):
    with pytest.raises(LookupError, match="no_such_table"):
        database.read(spark, "no_such_table")
