"""Language identification for monolingual and mixed-language text.

Each word's script determines its candidate languages, which are scored with naive Bayes over character n-grams.
The Viterbi algorithm then finds the best language sequence, with a penalty for each switch, and segments the
text into monolingual spans.
"""

import math
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import Batches, map_batches, make_text_udf
from martwright.llm.texts import (
    HASH_MULTIPLIER_64,
    code_points,
    all_unicode_chars,
    list_array,
    lower_case_table,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_run_ids,
    iter_slices,
    struct_array,
)

UNDETERMINED = "und"

# Together these limits cap the size of the broadcast model at 128 MB.
MAX_LANGUAGES = 256
GRAM_BITS = 17

LONGEST_GRAM = 4
SMOOTHING = 0.1
# A language is a candidate for a script that accounts for at least this fraction of its training letters.
MIN_SCRIPT_SHARE = 0.02
# Maximum evidence, in nats, that one word (such as a name or loanword) can contribute against a candidate.
MAX_WORD_EVIDENCE = 6.0

# Unicode ranges of the major scripts. All remaining letters are assigned to the "other" script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}
# These scripts do not separate words with spaces, so each character is treated as a word.
UNSPACED_SCRIPTS = ("Thai", "Khmer", "Kana", "Han")

_SCRIPTS = ("none", "other", *SCRIPT_RANGES)
_UNSPACED = np.isin(_SCRIPTS, UNSPACED_SCRIPTS)
_BUCKETS = 1 << GRAM_BITS
# Path scores are fixed-point integers with this many units per nat, so sums are order-independent.
_SCALE = 64
_EXCLUDED_SCORE = -(1 << 24)
_LANE_WORDS = 128


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending frequency order, with their n-gram bucket log probabilities and allowed scripts."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model has no languages.
    """
    labeled_examples = examples.select("lang", "text").filter("lang IS NOT NULL")
    if labeled_examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    partial_counts = map_batches(
        labeled_examples, _count_features, "lang string, feature long, uses long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(*aliased_columns(uses="sum(uses)"))
        .toArrow()
    )

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((_BUCKETS + len(_SCRIPTS), len(languages)))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[totals["feature"].to_numpy(), language_indices] = totals["uses"].to_numpy()
    order = np.argsort(-counts[_BUCKETS:].sum(axis=0), kind="stable")
    ngram_counts = counts[:_BUCKETS, order] + SMOOTHING
    letter_counts = counts[_BUCKETS:, order]
    return LanguageModel(
        tuple(languages[index] for index in order),
        np.ascontiguousarray(
            np.log(ngram_counts / ngram_counts.sum(axis=0)), np.float32
        ),
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add a ``language`` struct column with ``lang``, ``score`` and ``spans``, predicted from ``text`` alone.

    ``spans`` lists ``(start, end, lang)`` with zero-based code point offsets. ``lang`` is the language with the
    most letters, with ties broken by training frequency. ``score`` is its fraction of the letters multiplied by
    its probability over those letters. ``switch_penalty`` is in nats.

    Text is never truncated, and each row is classified independently, including duplicates. Null text, text
    without letters, or a model with no languages yields ``und`` with score 0. Text written entirely in scripts
    unseen during training gets the most frequent language with score 0. An existing ``language`` column is
    overwritten, and empty input yields an empty result.
    """
    spark = documents.sparkSession
    return_type = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"
    if not model.languages:
        return documents.withColumn(
            "language",
            expr(f"CAST(struct('{UNDETERMINED}', 0, array()) AS {return_type})"),
        )
    identify = partial(
        _identify_batch,
        spark.sparkContext.broadcast(model),
        round(switch_penalty * _SCALE),
    )
    return documents.withColumn(
        "language", make_text_udf(spark, identify, return_type)("text")
    )


class _Words:
    """A batch of texts tokenized into same-script letter runs, dictionary-encoded to store each distinct word once."""

    def __init__(self, texts: pa.Array):
        codepoints, self.text_offsets = code_points(texts)
        scripts = _script_table().take(codepoints)
        self.has_letter = np.logical_or.reduceat(
            _letter_table().take(codepoints), self.text_offsets[:-1]
        )
        is_run_start = np.concatenate(
            [[True], (scripts[1:] != scripts[:-1]) | _UNSPACED.take(scripts[1:])]
        )
        boundaries = np.flatnonzero(is_run_start)
        # Every text is followed by a newline, so each run of letters has a closing boundary.
        word_runs = np.flatnonzero(scripts[boundaries])
        self.starts = boundaries[word_runs]
        self.lengths = boundaries[word_runs + 1] - boundaries[word_runs]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

        letters = lower_case_table().take(codepoints[scripts > 0])
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths) * letters.itemsize),
            pa.py_buffer(letters),
        ]
        encoded_words = pa.Array.from_buffers(
            pa.large_binary(), len(word_runs), buffers
        ).dictionary_encode()
        self.codes = encoded_words.indices.to_numpy()
        distinct_indices = np.zeros(len(encoded_words.dictionary), np.int64)
        distinct_indices[self.codes] = np.arange(len(word_runs))
        self.distinct_lengths = self.lengths[distinct_indices]
        self.distinct_scripts = scripts[self.starts[distinct_indices]]

        # Pad each distinct word with a zero on both sides to mark the word boundaries.
        self._offsets = lengths_to_offsets(self.distinct_lengths + 2)
        self._spelled = np.zeros(self._offsets[-1] + LONGEST_GRAM, np.uint64)
        word_chars = lower_case_table().take(
            codepoints[
                concat_ranges(self.starts[distinct_indices], self.distinct_lengths)
            ]
        )
        self._spelled[concat_ranges(self._offsets[:-1] + 1, self.distinct_lengths)] = (
            word_chars
        )

    def grams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each n, return the hash buckets of the distinct words' n-grams and the n-gram count per word."""
        hashes = np.ones(self._offsets[-1], np.uint64)
        ngrams = []
        for char_offset in range(LONGEST_GRAM):
            hashes += self._spelled[char_offset : char_offset + len(hashes)]
            hashes *= HASH_MULTIPLIER_64
            counts = np.maximum(self.distinct_lengths + 2 - char_offset, 0)
            ngram_hashes = hashes[concat_ranges(self._offsets[:-1], counts)]
            ngrams.append(
                ((ngram_hashes >> np.uint64(64 - GRAM_BITS)).view(np.int64), counts)
            )
        return ngrams


def _count_features(batches: Batches) -> Batches:
    """Count features per language within a task: n-gram bucket counts followed by letter counts per script."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + len(_SCRIPTS)))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals[language.as_py()]
            for text_slice in iter_slices(texts):
                words = _Words(texts[text_slice])
                frequencies = np.bincount(words.codes).astype(np.float64)
                for buckets, ngrams_per_word in words.grams():
                    counts[:_BUCKETS] += np.bincount(
                        buckets, np.repeat(frequencies, ngrams_per_word), _BUCKETS
                    )
                counts[_BUCKETS:] += np.bincount(
                    words.distinct_scripts,
                    frequencies * words.distinct_lengths,
                    len(_SCRIPTS),
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        frequencies = counts[feature_ids].astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "uses": frequencies,
            }
        )


def _identify_batch(shared_model: Broadcast, penalty: int, texts: pa.Array) -> pa.Array:
    model: LanguageModel = shared_model.value
    words = _Words(texts)
    scores = _score_words(model, words).take(words.codes, axis=0)
    span_starts, span_ends, labels = viterbi_spans(scores, words.offsets, penalty)
    text_ids = np.searchsorted(words.offsets, span_starts, "right") - 1

    # Letters in a script with no candidate language count toward text length, but not toward any language.
    letter_offsets = lengths_to_offsets(words.lengths)
    known_letter_offsets = lengths_to_offsets(
        words.lengths
        * model.candidates.any(axis=1)[words.distinct_scripts][words.codes]
    )
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (text_ids, labels),
        known_letter_offsets[span_ends] - known_letter_offsets[span_starts],
    )
    dominant_labels = letter_counts.argmax(axis=1)
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        np.diff(letter_offsets[words.offsets]), 1
    )

    is_dominant = labels == dominant_labels[text_ids]
    log_likelihoods = np.zeros_like(letter_counts)
    np.add.at(
        log_likelihoods,
        text_ids[is_dominant],
        np.add.reduceat(scores, span_starts, axis=0, dtype=np.int64)[is_dominant]
        / _SCALE,
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    probability = likelihoods[np.arange(len(texts)), dominant_labels] / likelihoods.sum(
        axis=1
    )

    languages = pa.array([*model.languages, UNDETERMINED])
    spans = struct_array(
        start=words.starts[span_starts] - words.text_offsets[text_ids],
        end=(words.starts + words.lengths)[span_ends - 1]
        - words.text_offsets[text_ids],
        lang=languages.take(labels),
    )
    return struct_array(
        lang=languages.take(
            np.where(words.has_letter, dominant_labels, len(model.languages))
        ),
        score=letter_fraction * probability * words.has_letter,
        spans=list_array(np.searchsorted(span_starts, words.offsets), spans),
    )


def _score_words(model: LanguageModel, words: _Words) -> np.ndarray:
    """Return each distinct word's scaled log-likelihood per language, relative to its best candidate language."""
    log_likelihoods = np.zeros(
        (len(words.distinct_lengths), len(model.languages)), np.float32
    )
    for buckets, ngrams_per_word in words.grams():
        word_indices = np.flatnonzero(ngrams_per_word)
        ngram_scores = model.log_probabilities.take(buckets, axis=0)
        log_likelihoods[word_indices] += np.add.reduceat(
            ngram_scores, lengths_to_offsets(ngrams_per_word)[word_indices], axis=0
        )
    # Normalize because each letter is counted once per n-gram length.
    log_likelihoods /= LONGEST_GRAM

    is_candidate = model.candidates[words.distinct_scripts]
    max_log_likelihoods = log_likelihoods.max(
        axis=1, keepdims=True, where=is_candidate, initial=-np.inf
    )
    scores = np.rint(
        np.clip(log_likelihoods - max_log_likelihoods, -MAX_WORD_EVIDENCE, 0) * _SCALE
    ).astype(np.int32)
    return np.where(
        is_candidate | ~is_candidate.any(axis=1, keepdims=True),
        scores,
        np.int32(_EXCLUDED_SCORE),
    )


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each text's Viterbi path into ordered spans: start word index, exclusive end index and language.

    ``scores`` has one row of integers per word, and ``offsets`` gives the index of each text's first word.
    """
    floors = np.full(len(scores), -penalty, np.int32)
    floors[offsets[offsets < len(scores)]] = 0
    path_scores = _viterbi_forward(scores, floors)

    # The best path's current span starts at the last word where switching scored at least as well as staying.
    is_switch = np.ones(scores.shape, bool)
    is_switch[1:] = path_scores[:-1] <= floors[1:, None]
    backpointers = np.maximum.accumulate(
        is_switch * np.arange(len(scores), dtype=np.int32)[:, None], axis=0
    )

    text_ids = offsets_to_run_ids(offsets)
    spans = [np.zeros((3, 0), np.int64)]
    span_ends = offsets[1:][np.diff(offsets) > 0]
    while len(span_ends):
        labels = path_scores[span_ends - 1].argmax(axis=1)
        span_starts = backpointers[span_ends - 1, labels]
        spans.append(np.stack([span_starts, span_ends, labels]))
        span_ends = span_starts[span_starts > offsets[text_ids[span_starts]]]
    all_spans = np.concatenate(spans, axis=1)
    return tuple(all_spans[:, np.argsort(all_spans[0])])


def _viterbi_forward(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return the best path score ending in each language at each word, relative to the best path overall.

    Before each word, path scores are clamped to its floor: the negated penalty, or zero at the start of a text.
    Words are split into lanes that are processed in parallel from a speculative initial state. A lane is
    recomputed whenever the previous lane's final state differs from that state. Path scores quickly become
    independent of the initial state, so this converges in about two passes.
    """
    num_lanes = math.ceil(len(scores) / _LANE_WORDS)
    padding = num_lanes * _LANE_WORDS - len(scores)
    num_languages = scores.shape[1]
    lane_scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(num_lanes, _LANE_WORDS, num_languages)
        .transpose(1, 2, 0)
    )
    lane_floors = np.pad(floors, (0, padding)).reshape(num_lanes, _LANE_WORDS).T

    path_scores = np.empty(lane_scores.shape, np.int32)
    initial_states = np.zeros((num_languages, num_lanes), np.int32)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        steps = np.ascontiguousarray(lane_scores[:, :, stale_lanes])
        state = initial_states[:, stale_lanes]
        for step, floor in zip(steps, lane_floors[:, stale_lanes]):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        path_scores[:, :, stale_lanes] = steps
        stale_lanes = (
            np.flatnonzero(
                (path_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(2, 0, 1).reshape(-1, num_languages)[: len(scores)]


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(all_unicode_chars())


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table of script IDs for letters and for combining marks in a script's ranges; 0 otherwise."""
    table = _letter_table().astype(np.uint8)
    for script, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            block = table[first : last + 1]
            for index in np.flatnonzero(block == 0):
                block[index] = unicodedata.category(chr(first + index)).startswith("M")
            block *= _SCRIPTS.index(script)
    return table
