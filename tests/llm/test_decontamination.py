import random

import numpy as np

from martwright.llm.decontamination import (
    LeakCriteria,
    find_benchmark_matches,
    flag_contaminated,
    drop_contaminated,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import assert_rows, make_df

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which of the seven invented rivers of Orlanth runs uphill in spring, and why does it?"


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text, using the full DP table."""
    code_points = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.minimum(
            row + 1,
            np.concatenate(
                [[len(passage)], row[:-1] + (code_points != ord(character))]
            ),
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return " ".join(text.split())


def test_matches_agree_with_brute_force_alignment(spark):
    rng = random.Random(3)
    items = [prose(rng, 30)[:length].strip() for length in (33, 41, 50, 64, 90, 120)]
    texts = [
        " ".join(
            [
                *prose(rng, rng.randrange(8)).split(),
                add_typos(rng, item, rng.randrange(14)),
            ]
        )
        for item in items * 25
    ]
    expected = []
    for item_id, item in enumerate(items):
        last_start = max(0, len(item) - 64)
        passages = [item[start : start + 64] for start in range(last_start + 1)]
        for doc_id, text in enumerate(texts):
            edits = min(
                min_substring_edit_distance(passage, text) for passage in passages
            )
            if edits <= len(passages[0]) // 10:
                expected.append((doc_id, item_id, edits))
    assert 40 < len(expected) < len(texts)

    documents = make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    assert_rows(
        find_benchmark_matches(
            documents, benchmark, LeakCriteria(passages_per_block=5)
        ).drop("start", "end"),
        expected,
    )


def test_finds_excerpts_at_any_offset(spark):
    """Typos are added deliberately so that many excerpts fall near the edit distance threshold."""
    rng = random.Random(4)
    item = prose(rng, 30)[:110].strip()
    passages = [item[start : start + 64] for start in range(len(item) - 63)]
    texts = [add_typos(rng, passage, rng.randrange(4, 10)) for passage in passages]
    min_distances = [
        min(min_substring_edit_distance(passage, text) for passage in passages)
        for text in texts
    ]
    expected = [
        (doc_id, 0, edits) for doc_id, edits in enumerate(min_distances) if edits <= 6
    ]
    assert 15 < len(expected) < len(texts)

    matches = find_benchmark_matches(
        make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        make_df(spark, ITEMS_SCHEMA, [(0, item)]),
    )
    assert_rows(matches.drop("start", "end"), expected)


def test_finds_every_passage_of_long_item(spark):
    item = "".join(random.Random(5).choices("abcdefghijklmnop", k=2200))
    texts = [item[start : start + 64] for start in range(len(item) - 63)]
    matches = find_benchmark_matches(
        make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        make_df(spark, ITEMS_SCHEMA, [(0, item)]),
    )
    assert_rows(matches, [(doc_id, 0, 0, 64, 0) for doc_id in range(len(texts))])


def test_span_offsets_refer_to_original_text_in_long_document(spark):
    leaked = QUESTION.upper().replace(" ", " \n* ")
    prefix = "😀 la " * 300_000
    documents = make_df(spark, DOCUMENTS_SCHEMA, [(1, f"{prefix}{leaked} and more")])
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(7, QUESTION), (8, "la " * 5 + QUESTION[::-1])]
    )
    assert_rows(
        find_benchmark_matches(documents, benchmark),
        [(1, 7, len(prefix), len(prefix) + len(leaked) - 1, 0)],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    clean_rows = [
        (1, None, "a"),
        (2, "", None),
        (3, "Yes.", "b"),
        (4, QUESTION[:42], "c"),
        (5, QUESTION[42:], "d"),
    ]
    contaminated_rows = [(6, QUESTION, "e"), (6, QUESTION, "e"), (None, QUESTION, "f")]
    documents = make_df(
        spark, f"{DOCUMENTS_SCHEMA}, matches string", clean_rows + contaminated_rows
    )
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "Yes."),
        ],
    )
    assert_rows(drop_contaminated(documents, benchmark), clean_rows)
    assert_rows(
        flag_contaminated(documents, benchmark).selectExpr(
            "doc_id", "contaminated", "size(matches)"
        ),
        [(row[0], False, 0) for row in clean_rows]
        + [(row[0], True, 2) for row in contaminated_rows],
    )


def test_empty_inputs_return_no_matches(spark):
    assert_rows(
        find_benchmark_matches(
            make_df(spark, DOCUMENTS_SCHEMA, [(1, QUESTION)]),
            make_df(spark, ITEMS_SCHEMA, []),
        ),
        [],
    )
    assert_rows(
        flag_contaminated(
            make_df(spark, DOCUMENTS_SCHEMA, []),
            make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]),
        ),
        [],
    )
