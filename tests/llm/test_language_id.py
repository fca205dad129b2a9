import random

import numpy as np
import pytest

from martwright.llm.language_id import (
    viterbi_spans,
    identify_languages,
    train_language_model,
)
from martwright.llm.texts import lengths_to_offsets
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import assert_rows, make_df

EXAMPLES_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    examples = [
        (language, prose(rng, 200, language))
        for language in ["el"] * 9 + ["ka", "ру"] * 5
    ]
    return train_language_model(
        make_df(
            spark,
            EXAMPLES_SCHEMA,
            [*examples, (None, "words"), ("xx", None), ("yy", "123")],
        )
    )


def predict_languages(spark, model, texts: list) -> list:
    documents = make_df(spark, f"{DOCUMENTS_SCHEMA}, language int", enumerate(texts))
    return [
        row.language
        for row in identify_languages(documents, model).orderBy("doc_id").collect()
    ]


def test_splits_mixed_language_text_into_spans(spark, model):
    rng = random.Random(5)
    first = prose(rng, 60, "ka")
    second = prose(rng, 12, "el")
    third = prose(rng, 1, "ру")
    mixed, with_loan_word = predict_languages(
        spark, model, [f"😀 {first}; {second} {third}!", f"{first} bergen {first}"]
    )
    second_start = len(first) + 4
    third_start = second_start + len(second) + 1
    assert list(map(tuple, mixed.spans)) == [
        (2, 2 + len(first), "ka"),
        (second_start, second_start + len(second), "el"),
        (third_start, third_start + len(third), "ру"),
    ]
    assert mixed.lang == "ka" and 0.6 < mixed.score < 0.9
    assert len(with_loan_word.spans) == 1 and with_loan_word.score > 0.99


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(6)
    long_text = f"{prose(rng, 100_000, 'el')} {prose(rng, 200_000, 'ka')}"
    results = predict_languages(
        spark, model, [None, "", "12 + 3 ́", "漢字", "KAKITO", "KAKITO", long_text]
    )
    assert [result.lang for result in results] == [
        "und",
        "und",
        "und",
        "el",
        "ka",
        "ka",
        "ka",
    ]
    assert [result.score for result in results[:4]] == [0, 0, 0, 0]
    assert results[-1].spans[-1].end == len(long_text)


def test_texts_without_words_are_undetermined(spark, model):
    assert [result.lang for result in predict_languages(spark, model, [None, "?"])] == [
        "und",
        "und",
    ]


def test_handles_empty_inputs(spark, model):
    assert predict_languages(spark, model, []) == []
    untrained_model = train_language_model(make_df(spark, EXAMPLES_SCHEMA, []))
    assert_rows(
        identify_languages(
            make_df(spark, DOCUMENTS_SCHEMA, [(1, "kato")]), untrained_model
        ),
        [(1, "kato", ("und", 0.0, []))],
    )


@pytest.mark.parametrize("penalty", [0, 7, 300])
def test_span_scores_match_reference_viterbi(penalty):
    offsets = lengths_to_offsets([0, 1, 700, 0, 128, 45, 0])
    scores = np.random.default_rng(7).integers(-9, 1, (offsets[-1], 3), dtype=np.int32)
    span_starts, span_ends, labels = viterbi_spans(scores, offsets, penalty)
    path = np.repeat(labels, span_ends - span_starts)
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3, int)
        for word_scores in scores[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        doc_path = path[start:end]
        assert (
            scores[np.arange(start, end), doc_path].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )
