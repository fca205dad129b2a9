import random

from pyspark.sql.functions import collect_list

from martwright.llm.line_dedup import HOT_WORD_MIN_LINES, drop_repeated_lines
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, prose
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    make_df,
    get_executed_plan,
    settings,
)


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen_word_sets, results = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = frozenset(line.lower().encode().split())
            if not words or all(
                5 * len(words & other) < 4 * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.add(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    boilerplate = " ".join(f"n{i}" for i in range(20))
    long_line = prose(rng, 3000)
    lines = [
        "",
        " \t",
        "\r",
        "É a",
        "é\tA\r",
        "a b c d",
        "a b c d e",
        "a b c",
        long_line,
        replace_random_words(rng, long_line, 60),
    ] * 2
    lines += [
        replace_random_words(rng, boilerplate, rng.randint(0, 3))
        for _ in range(8 * HOT_WORD_MIN_LINES)
    ]
    lines += [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(500)
    ]
    for original in (prose(rng, rng.randint(5, 60)) for _ in range(60)):
        lines += [
            original,
            replace_random_words(rng, original, 3),
            f"{original} {prose(rng, 4)}",
        ]
    rng.shuffle(lines)
    rows = [
        (100 - start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(
            drop_repeated_lines(make_df(spark, DOCUMENTS_SCHEMA, rows)),
            brute_force_line_dedup(rows),
        )


def test_words_with_hash_collision_stay_distinct(spark):
    words = (
        spark.range(300_000)
        .selectExpr("md5(string(id)) AS word")
        .selectExpr("word", "hash(word) AS hash")
    )
    word_a, word_b = (
        words.groupBy("hash")
        .agg(collect_list("word").alias("words"))
        .filter("size(words) = 2")
        .first()
        .words
    )
    # The first two lines reach the similarity threshold only if the words stay distinct, the last two only if conflated.
    lines = [
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} d e",
        f"{word_b} d e",
    ]
    rows = list(enumerate(lines))
    assert [num_removed for *_, num_removed in brute_force_line_dedup(rows)] == [
        0,
        1,
        0,
        0,
    ]
    assert_rows(
        drop_repeated_lines(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        brute_force_line_dedup(rows),
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b\nb a", "p"),
        (1, "a b\nb a", "p"),
        (2, None, None),
        (3, "", "q"),
        (None, "a b", "r"),
    ]
    rows += [(4, "A B\n\nc", "s"), (4, "d\na b", "t"), (5, "c\n", "u")]
    documents = make_df(
        spark, f"{DOCUMENTS_SCHEMA}, row string, n_removed string", rows
    )
    result = drop_repeated_lines(documents, drop_emptied=True)
    assert result.columns == ["doc_id", "text", "row", "n_removed", "n_lines"]
    expected = [(1, "a b", "p", 1, 2)] * 2 + [
        (2, None, None, 0, 0),
        (3, "", "q", 0, 1),
        (None, "a b", "r", 0, 1),
    ]
    assert_rows(result, [*expected, (4, "\nc", "s", 1, 3), (4, "d", "t", 1, 2)])
    assert "Python" not in get_executed_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_repeated_lines(make_df(spark, DOCUMENTS_SCHEMA, [])), [])
