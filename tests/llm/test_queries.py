"""Tests for the queries and the corpus pipeline on the sample tables."""

import hashlib
import re
from html import unescape

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm import queries, statements
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import (
    assert_rows,
    assert_matches_sql,
    data_dir,
    connect_duckdb,
    make_df,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    return connect_duckdb(folder)


def compute_token_digests(text: str, tokenizer: Tokenizer) -> tuple:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return (
        len(ids),
        hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
        hashlib.sha256(decoded.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicates,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            id="near_duplicates",
        ),
        pytest.param(
            queries.top_k_search, statements.TOP_K_SEARCH_SQL, id="top_k_search"
        ),
        pytest.param(queries.url_filter, statements.URL_VERDICTS_SQL, id="url_filter"),
    ],
)
def test_query_matches_reference_sql(spark, folder, tables, query, sql):
    assert_matches_sql(query(spark, folder), tables, sql)


def test_language_id_accuracy_on_held_out_set(spark, folder, tables):
    true_labels = dict(tables.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = queries.language_id(spark, folder).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


def test_quality_classifier_accuracy_on_held_out_set(spark, folder, tables):
    true_labels = dict(tables.sql("SELECT doc_id, quality FROM labels").fetchall())
    held_out = queries.quality_classifier(spark, folder).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in held_out
                if row.doc_id in true_labels
            ]
        )
        > 0.95
    )


def test_flags_documents_containing_benchmark_items(spark, folder, tables):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    assert_matches_sql(
        queries.decontamination(spark, folder).filter("contaminated").select("doc_id"),
        tables,
        expected_sql,
    )


def test_html_extraction_returns_article_text(spark, folder, tables):
    expected = []
    for page_id, html in tables.sql("SELECT page_id, html FROM pages").fetchall():
        blocks = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        expected.append(
            (
                page_id,
                "\n".join(
                    " ".join(unescape(block).split())
                    for block in blocks
                    if block.strip()
                ),
            )
        )
    assert_rows(
        queries.html_extraction(spark, folder).select("page_id", "text"), expected
    )


def test_warc_revisit_records_reference_original_response(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, large_html, 9),
        (9, large_html, None),
        (4, large_html, 9),
        (2, small_html, None),
        (3, small_html, None),
        (5, None, None),
    ]
    make_df(
        spark, "page_id long, html string, url string", [page[:2] for page in pages]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, html, refers_to in pages
        for payload in [(html or "").encode()]
    ]
    assert_rows(
        queries.warc_round_trip(spark, str(tmp_path)).drop("file_name"), expected
    )


def run_pipeline_stages(spark, documents, folder: str, output_dir) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, folder).write.parquet(str(output_dir / name))
        documents = spark.read.parquet(str(output_dir / name))
        results[name] = documents.collect()
    return results


def test_each_pipeline_stage_produces_expected_output(spark, folder, tables, tmp_path):
    ((item,),) = tables.sql("SELECT min(text) FROM benchmark").fetchall()
    words = [f"word{i}" for i in range(30_000)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:15_000]) + "\n" + " ".join(words[15_000:]),
        3: "shared line of text\nown words",
        4: "other things\nShared line of text",
        5: "own words",
        6: f"before {item} after",
        7: "12345",
        8: "",
        9: None,
        None: "nameless",
    }
    schema = f"{DOCUMENTS_SCHEMA}, lang string, n_chars long, language string, n_lines string, others string"
    rows = [
        (doc_id, text, "en" if doc_id != 4 else None, None, "a", "b", "c")
        for doc_id, text in texts.items()
    ]
    results = run_pipeline_stages(
        spark, make_df(spark, schema, [*rows, rows[2]]), folder, tmp_path
    )

    assert {
        name: sorted(row.doc_id or 0 for row in stage_rows)
        for name, stage_rows in results.items()
    } == {
        "language_id": [0, 1, 2, 3, 3, 4, 5, 6],
        "line_dedup": [0, 1, 2, 3, 3, 4, 6],
        "near_dedup": [0, 1, 3, 3, 4, 6],
        "decontamination": [0, 1, 3, 3, 4],
        "bpe": [0, 1, 3, 3, 4],
    }
    assert (4, "other things", None, 12, "a", "b", "c") in results["decontamination"]
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = {
        (row.doc_id, *compute_token_digests(row.text, tokenizer))
        for row in results["decontamination"]
    }
    assert {tuple(row[:4]) for row in results["bpe"]} == expected


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
