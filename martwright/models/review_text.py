"""Sentiment classification and complaint topic modelling for review text."""

import math
from datetime import date

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    RegexTokenizer,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from martwright.functions.expressions import literal, aliased_columns
from martwright.operators.joins import lookup
from martwright.storage.scratch import materialize

# Matches a run of letters and digits in any script, or a single symbol such as an emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

WORDS_PER_TOPIC = 6
EMPTY_TOPIC_LABEL = "(no words)"

# Words are hashed into this many buckets, which bounds the topic model's size for any vocabulary.
NUM_HASH_BUCKETS = 1 << 16
# Minimum weight, given to words that are no more frequent in complaints than in other reviews.
COMMON_WORD_WEIGHT = 0.02


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Materialize reviews with a message and a valid score, tokenizing title and message into lowercase ``words``."""
    valid_reviews = reviews.filter(
        "review_comment_message != '' AND review_score BETWEEN 1 AND 5"
    ).selectExpr(
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "review_score <= 2 AS is_negative",
        "concat_ws(' ', review_comment_title, review_comment_message) AS text",
    )
    tokenizer = RegexTokenizer(
        inputCol="text",
        outputCol="words",
        pattern=TOKEN_PATTERN,
        gaps=False,
        toLowercase=True,
    )
    return materialize(tokenizer.transform(valid_reviews).drop("text"), "review-words")


def predict_negative(tokenized: DataFrame, cutoff: date) -> DataFrame:
    """Predict from text alone the probability that each review created on or after ``cutoff`` scores 2 or less.

    A naive Bayes model is trained on the earlier reviews. It is stored as a table with one row per word, so the
    vocabulary size is unbounded. Out-of-vocabulary words are ignored.
    """
    training_df = tokenized.filter(f"date(review_creation_date) < DATE '{cutoff}'")
    scoring_df = tokenized.filter(f"date(review_creation_date) >= DATE '{cutoff}'")
    summary = training_df.selectExpr(
        "coalesce(avg(int(is_negative)), 0.5d)", "max(size(words))"
    )
    negative_prior, max_words = summary.first()
    if not max_words or negative_prior in (0, 1):
        return scoring_df.selectExpr(
            "review_id", "is_negative", f"{negative_prior!r}d AS negative_probability"
        )

    word_counts = materialize(
        _count_words_by_sentiment(training_df, "words"), "word-uses"
    )
    negative_total, other_total = word_counts.selectExpr(
        "sum(in_complaints + 1)", "sum(in_others + 1)"
    ).first()
    likelihood_ratio = (
        f"(in_complaints + 1) / (in_others + 1) * {other_total / negative_total!r}d"
    )
    words = scoring_df.selectExpr(
        "review_id", "is_negative", "explode_outer(words) AS word"
    )
    word_scores = lookup(
        words,
        word_counts.selectExpr("word", f"ln({likelihood_ratio}) AS evidence"),
        "word",
        spread_by=["review_id"],
    )
    log_odds = f"{math.log(negative_prior / (1 - negative_prior))!r}d + coalesce(sum(evidence), 0)"
    return word_scores.groupBy("review_id", "is_negative").agg(
        *aliased_columns(negative_probability=f"1 / (1 + exp(-({log_odds})))")
    )


def assign_complaint_topics(
    tokenized: DataFrame, topics: int = 6, max_iterations: int = 12
) -> DataFrame:
    """Fit a topic model to the reviews that score 2 or less, and assign each its dominant topic.

    Topics come from latent Dirichlet allocation over all words, each weighted by how specific it is to
    complaints. ``topic_words`` labels the topic and ``topic_share`` is its proportion of the review. Only
    reviews with no words get topic 0.
    """
    complaints = tokenized.filter("is_negative")
    review_columns = ["review_id", "order_id", "review_score"]
    # HashingTF matches the SQL hash function for integers but not for strings, so words are pre-hashed to integers.
    word_counts = _count_words_by_sentiment(
        tokenized, "array_distinct(words)"
    ).selectExpr("*", f"pmod(hash(hash(word)), {NUM_HASH_BUCKETS}) bucket")
    word_counts = materialize(word_counts.filter("in_complaints > 0"), "word-uses")
    weights = _compute_bucket_weights(tokenized, word_counts)
    if not weights.any():
        return complaints.selectExpr(
            *review_columns,
            "0 AS topic_no",
            f"'{EMPTY_TOPIC_LABEL}' AS topic_words",
            "double(NULL) AS topic_share",
        )

    terms = complaints.selectExpr(
        *review_columns, "transform(words, word -> hash(word)) AS terms"
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=NUM_HASH_BUCKETS, binary=True
    ).transform(terms)
    # Drop empty buckets: they only add prior mass, which dilutes the topics of a small vocabulary.
    active_buckets = np.flatnonzero(weights).tolist()
    sliced = VectorSlicer(
        inputCol="present", outputCol="used", indices=active_buckets
    ).transform(hashed)
    weighted = ElementwiseProduct(
        scalingVec=weights[active_buckets], inputCol="used", outputCol="features"
    ).transform(sliced)
    estimator = LDA(
        k=topics,
        maxIter=max_iterations,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=0,
    )
    model = estimator.fit(weighted)
    topic_labels = [
        EMPTY_TOPIC_LABEL,
        *_build_topic_labels(model, active_buckets, word_counts),
    ]
    return (
        model.transform(weighted)
        .select(*review_columns, vector_to_array("topicDistribution").alias("shares"))
        .selectExpr("*", "nullif(array_max(shares), 0) AS topic_share")
        .selectExpr(
            *review_columns,
            "coalesce(int(array_position(shares, topic_share)), 0) AS topic_no",
            f"array({', '.join(map(literal, topic_labels))})[topic_no] AS topic_words",
            "topic_share",
        )
    )


def _count_words_by_sentiment(tokenized: DataFrame, words_expr: str) -> DataFrame:
    by_word = tokenized.selectExpr(
        "is_negative", f"explode({words_expr}) AS word"
    ).groupBy("word")
    return by_word.agg(
        *aliased_columns(
            in_complaints="count_if(is_negative)", in_others="count_if(NOT is_negative)"
        )
    )


def _compute_bucket_weights(tokenized: DataFrame, word_counts: DataFrame) -> np.ndarray:
    """Weight each bucket by the fraction of its frequency in complaints that exceeds its rate in other reviews.

    This acts as a language-independent stop-word list that down-weights common words instead of removing them.
    """
    num_complaints, num_others = tokenized.selectExpr(
        "count_if(is_negative)", "count_if(NOT is_negative)"
    ).first()
    excess_share = f"1 - sum(in_others) * {num_complaints / max(num_others, 1)!r}d / sum(in_complaints)"
    weights = np.zeros(NUM_HASH_BUCKETS)
    for bucket, weight in (
        word_counts.groupBy("bucket")
        .agg(*aliased_columns(weight=excess_share))
        .collect()
    ):
        weights[bucket] = max(weight, COMMON_WORD_WEIGHT)
    return weights


def _build_topic_labels(
    model: LDAModel, active_buckets: list[int], word_counts: DataFrame
) -> list[str]:
    """Label each topic with the most frequent complaint word from each of its top buckets."""
    topics = sorted(model.describeTopics(WORDS_PER_TOPIC).collect())
    top_buckets = [
        [active_buckets[index] for index in topic.termIndices] for topic in topics
    ]
    candidates = word_counts.filter(
        word_counts.bucket.isin(
            [bucket for buckets in top_buckets for bucket in buckets]
        )
    )
    word_by_bucket = dict(
        candidates.groupBy("bucket")
        .agg(*aliased_columns(word="max(struct(in_complaints, word)).word"))
        .collect()
    )
    return [
        ", ".join(
            word_by_bucket[bucket] for bucket in buckets if bucket in word_by_bucket
        )
        for buckets in top_buckets
    ]
