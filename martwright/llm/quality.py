"""Document quality scoring using regularised quadratic discriminant analysis (Friedman 1989).

Each class is modelled as a Gaussian over a few document statistics, transformed to be approximately normal. Its
covariance is shrunk towards the pooled covariance and towards a diagonal, which keeps it invertible even with few
or near-identical examples. Training aggregates moments within each task, and scoring uses the Cholesky factors
stored in the model.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import Batches, make_array_udf, map_batches, make_text_udf
from martwright.llm.texts import (
    code_points,
    all_unicode_chars,
    list_array,
    offsets_to_run_ids,
    unique_counts,
    window_hashes,
    word_hashes,
)

STATISTICS = (
    "words",
    "characters_per_word",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_trigram_share",
)
SHORT_WORD_CHARS = 3

# Smoothing added to a ratio and its complement, so one character in a long text cannot dominate the log odds.
_SHARE_FLOOR = 0.01
_MIN_VARIANCE = 1e-4
_SYMBOL, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SPACE, _LINE_FEED = _KINDS = range(7)
# Punctuation used in ordinary prose. Any other punctuation counts as a symbol.
_PROSE_MARKS = ".,;:?'\"()-–—‘’“”«»¿¡…。、"


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian, stored as its mean and the Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.empty_like(features)
        for i, row in enumerate(self.cholesky):
            explained = (whitened[:, :i] * row[:i]).sum(axis=1)
            whitened[:, i] = (features[:, i] - self.mean[i] - explained) / row[i]
        squared_mahalanobis = (whitened**2).sum(axis=1)
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` column with the ``STATISTICS`` of the full ``text``, as logarithms or log odds.

    The values are always finite, and a null text is treated as empty. An existing ``statistics`` column is
    overwritten.
    """
    return documents.withColumn(
        "statistics",
        make_text_udf(documents.sparkSession, _compute_statistics, "array<double>")(
            "text"
        ),
    )


def train_quality_model(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Train on the ``statistics`` of all rows whose ``label`` is 1 (good) or 0 (poor); other labels are ignored.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight
    of its diagonal. Duplicate rows each count. If either class has no examples, the model falls back to the
    prior and scores every document as the smoothed fraction of good examples (0.5 with no examples at all).
    """
    labelled = examples.filter("label IN (0, 1)").selectExpr(
        "int(label) AS label", "statistics"
    )
    partial_sums = map_batches(
        labelled, _sum_moments, "place long, moment double"
    ).groupBy("place")
    size = len(STATISTICS) + 1
    moments = np.zeros((2, size, size))
    for index, moment in partial_sums.agg(
        *aliased_columns(moment="sum(moment)")
    ).collect():
        moments.flat[index] = moment

    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity(prior, np.zeros(size - 1), np.eye(size - 1))
                for prior in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + np.diag(
        shrinkage * np.diag(pooled) + _MIN_VARIANCE
    )
    return QualityModel(
        *map(ClassDensity, log_priors, means, np.linalg.cholesky(shrunk))
    )


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is good, to the output of :func:`with_statistics`.

    Rows are scored independently, so identical texts get the same score. An existing ``score`` column is
    overwritten, and empty input gives an empty result.
    """
    score_udf = make_array_udf(
        features.sparkSession,
        lambda batch: pa.array(model.probability(_to_matrix(batch))),
        "double",
    )
    return features.withColumn("score", score_udf("statistics"))


def _sum_moments(batches: Batches) -> Batches:
    """Sum the outer products of (1, statistics) per label, giving the count, sums and second moments."""
    size = len(STATISTICS) + 1
    moments = np.zeros((2, size, size))
    for batch in batches:
        augmented = np.column_stack(
            [np.ones(len(batch)), _to_matrix(batch["statistics"])]
        )
        for label, total in enumerate(moments):
            rows = augmented[batch["label"].to_numpy() == label]
            total += rows.T @ rows
    yield pa.record_batch({"place": np.arange(moments.size), "moment": moments.ravel()})


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    char_codes, offsets = code_points(texts)
    char_classes = _char_class_table().take(char_codes)
    char_counts = (
        np.bincount(offsets_to_run_ids(offsets) * len(_KINDS) + char_classes)
        .reshape(len(texts), len(_KINDS))
        .T
    )
    n_non_whitespace = char_counts[:_SPACE].sum(axis=0)

    whitespace_positions = np.flatnonzero(char_classes >= _SPACE)
    word_lengths = np.diff(whitespace_positions, prepend=-1) - 1
    n_short_words = np.diff(
        np.searchsorted(
            whitespace_positions[
                (word_lengths > 0) & (word_lengths <= SHORT_WORD_CHARS)
            ],
            offsets,
        )
    )

    hashes, word_offsets = word_hashes(texts)
    n_words = np.diff(word_offsets)
    text_ids = offsets_to_run_ids(word_offsets)
    n_distinct_words, max_word_counts = _distinct_and_max_counts(
        hashes, text_ids, len(texts)
    )
    trigram_starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    n_trigrams = np.maximum(n_words - 2, 0)
    n_distinct_trigrams, _ = _distinct_and_max_counts(
        window_hashes(hashes, 3)[trigram_starts], text_ids[trigram_starts], len(texts)
    )

    features = {
        "words": np.log1p(n_words),
        "characters_per_word": np.log((n_non_whitespace + 1) / (n_words + 1)),
        "words_per_line": np.log1p(n_words / char_counts[_LINE_FEED]),
        "upper_case_share": _log_odds(char_counts[_UPPER], n_non_whitespace),
        "digit_share": _log_odds(char_counts[_DIGIT], n_non_whitespace),
        "punctuation_share": _log_odds(char_counts[_PUNCTUATION], n_non_whitespace),
        "symbol_share": _log_odds(char_counts[_SYMBOL], n_non_whitespace),
        "short_word_share": _log_odds(n_short_words, n_words),
        "distinct_word_share": _log_odds(n_distinct_words, n_words),
        "commonest_word_share": _log_odds(max_word_counts, n_words),
        "repeated_trigram_share": _log_odds(
            n_trigrams - n_distinct_trigrams, n_trigrams
        ),
    }
    feature_matrix = np.column_stack([features[name] for name in STATISTICS])
    return list_array(
        np.arange(len(texts) + 1) * len(STATISTICS), feature_matrix.ravel()
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    hash_bits = 63 - texts.bit_length()
    keys, counts = unique_counts(
        (text_ids << hash_bits) | (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
    )
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, keys >> hash_bits, counts)
    return np.bincount(keys >> hash_bits, minlength=texts), max_counts


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    ratio = counts / np.maximum(totals, 1)
    return np.log((ratio + _SHARE_FLOOR) / (1 - ratio + _SHARE_FLOOR))


@cache
def _char_class_table() -> np.ndarray:
    characters = all_unicode_chars()
    table = np.full(len(characters), _SYMBOL, np.uint8)
    combining_marks = [
        code_point
        for code_point in range(0x0300, 0x2000)
        if unicodedata.category(chr(code_point)).startswith("M")
    ]
    table[combining_marks] = table[np.strings.isalpha(characters)] = _LOWER
    table[np.strings.isupper(characters)] = _UPPER
    table[np.strings.isdecimal(characters)] = _DIGIT
    table[[ord(mark) for mark in _PROSE_MARKS]] = _PUNCTUATION
    table[[ord(space) for space in " \t\v\f\r"]] = _SPACE
    table[ord("\n")] = _LINE_FEED
    return table
