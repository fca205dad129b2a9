import random
from itertools import combinations

import pytest

from martwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, prose
from tests.support import NO_BROADCAST_CONF, assert_rows, make_df, settings


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        if right not in component[left] and 4 * len(
            shingles[left] & shingles[right]
        ) >= 3 * len(shingles[left] | shingles[right]):
            merged = component[left] | component[right]
            component |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(component[doc_id]),
            doc_id == min(component[doc_id]),
        )
        for doc_id in shingles
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    frequent_text = prose(rng, 150)
    boilerplate = prose(rng, 200)
    long_text = prose(rng, 6000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "É b",
        "é b",
        "a\xa0b",
        "a b",
        "x " * 900,
        "x " * 5,
    ]
    texts += [frequent_text] * 30 + [
        replace_random_words(rng, frequent_text, rng.randint(1, 7)) for _ in range(90)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(20, 150))}" for _ in range(60)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 150),
        replace_random_words(rng, long_text, 200),
    ]
    # A transitive chain whose ends share no shingles, plus one pair exactly at the Jaccard threshold and one just below.
    texts += [
        make_numbered_words("c", start, start + 100) for start in range(0, 300, 12)
    ]
    texts += [
        make_numbered_words(prefix, 0, stop)
        for prefix, stop in [("p", 404), ("p", 304), ("q", 404), ("q", 303)]
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force(spark, corpus):
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(
            near_duplicate_groups(make_df(spark, DOCUMENTS_SCHEMA, corpus)),
            brute_force_near_duplicates(corpus),
        )


def test_dedup_preserves_columns_and_handles_null_or_duplicate_ids(spark):
    text, other_text = "a b c d e f g", "h i j k l m"
    expected = [
        (1, text, "x"),
        (1, text, "x"),
        (None, text, "y"),
        (3, text, None),
        (3, other_text, "z"),
        (5, None, "w"),
    ]
    documents = make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, kept string",
        [*expected, (2, text, "v"), (4, other_text.upper(), "u")],
    )
    assert_rows(drop_near_duplicates(documents), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(make_df(spark, DOCUMENTS_SCHEMA, [])), [])


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=75)
