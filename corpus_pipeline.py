"""Prepare raw documents for training: language filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. Every stage except
the last returns the retained documents with the same columns as its input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from martwright.functions.expressions import quoted
from martwright.llm.bpe import encode_documents
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.language_id import identify_languages, train_language_model
from martwright.llm.line_dedup import drop_repeated_lines
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.queries import read_table, token_digests, tokenizer_path
from martwright.llm.runtime import materialize
from martwright.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half in one known language, using a model trained on the corpus's labels.

    Documents with null text or no letters are dropped. Documents with a null ``lang`` are excluded from training
    but still scored. If the corpus has no labels, the model has no languages and every document is dropped.
    """
    identified_df = identify_languages(
        _pack_documents(docs), train_language_model(docs)
    )
    return identified_df.filter(col("language.score") >= MIN_LANGUAGE_SCORE).select(
        *_unpack_columns(docs)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that were already null or blank pass through unchanged.
    """
    deduped_df = drop_repeated_lines(_pack_documents(docs), drop_emptied=True)
    return deduped_df.select(
        *_unpack_columns(docs, n_chars=length("text").cast("long"))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ``ids``, token count, and digests of the IDs and the decoded text."""
    return token_digests(encode_documents(docs, tokenizer_path(), decode=True), "ids")


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next to read.

    Duplicate rows are kept or dropped together, extra columns pass through, and empty input yields empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct to avoid name collisions with operator output columns."""
    passthrough_columns = [
        docs[quoted(name)] for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*passthrough_columns).alias("others"))


def _unpack_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Return expressions that restore the columns of ``docs`` from their packed form, applying ``overrides``."""
    overrides = {"text": col("text"), **overrides}
    return [
        overrides.get(name, col("others")[name]).alias(name) for name in docs.columns
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
