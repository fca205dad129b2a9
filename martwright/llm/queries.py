"""Queries that run the operators with their production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.llm.bpe import encode_documents
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.html_extraction import extract_main_text
from martwright.llm.language_id import identify_languages, train_language_model
from martwright.llm.line_dedup import drop_repeated_lines
from martwright.llm.near_duplicates import near_duplicate_groups
from martwright.llm.quality import score_quality, train_quality_model, with_statistics
from martwright.llm.runtime import materialize
from martwright.llm.top_k import quantize, top_k_by_inner_product
from martwright.llm.url_filter import apply_url_rules
from martwright.llm.warc import read_archive, write_archive
from martwright.operators.joins import lookup
from martwright.operators.skew import estimate_size_bytes
from martwright.storage.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"

# The crawl policy, as SQL rows of (verdict, host, path).
URL_RULES = """VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')"""

# Placeholder: the pages have no fetch timestamp, but every WARC record requires one.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1)

# Spark reads a single file of this size in one task, but processing its text takes several seconds.
_REPARTITION_SIZE_RANGE = range(2 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is a single medium-sized file."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if (
        estimate_size_bytes(table) in _REPARTITION_SIZE_RANGE
        and len(table.inputFiles()) == 1
    ):
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(directory, TOKENIZER_FILE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items that contaminate it."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        documents, train_language_model(documents.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the documents from training."""
    features = with_statistics(read_table(spark, data_dir, "documents"))
    features = materialize(
        features.select("doc_id", _in_fold(1, of=3).alias("held_out"), "statistics"),
        "statistics",
    ).rows
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = train_quality_model(features.filter("NOT held_out").join(labels, "doc_id"))
    return score_quality(features, model).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return token_digests(
        encode_documents(
            read_table(spark, data_dir, "documents"), tokenizer_path(), decode=True
        )
    )


def token_digests(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``n_tokens``, SHA-256 digests of the token ids and decoded text, and ``extra_columns``."""
    digests = ("sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
    return tokens.selectExpr("doc_id", "n_tokens", *digests, *extra_columns)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read them back, resolving each revisit to its original page."""
    archive_dir = create_scratch_folder(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_FETCH_TIME)
    records = materialize(
        read_archive(spark, archive_dir, payloads=False), "warc-records"
    ).rows
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    ).distinct()
    revisits = lookup(
        records.filter("record_type = 'revisit'"),
        targets,
        "refers_to_record",
        spread_by=["record_id"],
    )
    resolved = revisits.unionByName(responses, allowMissingColumns=True)
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches by inner product for every 20th embedding, with vectors quantized in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page. Pages that match no rule are allowed."""
    rules = spark.sql(URL_RULES).toDF("verdict", "host", "path")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. A null id is in no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
