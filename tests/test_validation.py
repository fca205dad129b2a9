import logging
import random
from collections import Counter

import pytest
from martwright.operators.validation import get_valid_rows, with_validation_results
from tests.support import assert_rows, make_df, add_row_numbers, get_executed_plan

SCHEMA = "row_no bigint, id string, needed string, optional string"


def validate_row_by_row(rows: list[tuple], keyed: bool) -> list[tuple]:
    complete_rows = {row[1:] for row in rows if None not in row[1:3]}
    key_counts = Counter(values[0] for values in complete_rows)
    seen_rows, seen_keys, results = set(), set(), []
    for row in rows:
        if row[1:] in seen_rows:
            results.append((*row, "duplicates", False))
        elif row[1:] not in complete_rows:
            results.append((*row, "nulls", False))
        elif keyed and key_counts[row[1]] > 1:
            results.append((*row, "duplicate_pk", row[1] not in seen_keys))
            seen_keys.add(row[1])
        else:
            results.append((*row, None, True))
        seen_rows.add(row[1:])
    return results


@pytest.mark.parametrize("key", ["id", None])
def test_validation_results_match_row_by_row_reference(spark, key):
    rng = random.Random(1)
    ids = [None, "", "hot", "hot", "hot", " hot", *map(str, range(12))]
    rows = add_row_numbers(
        (rng.choice(ids), rng.choice(["a", "a", "", None]), rng.choice(["x", None]))
        for _ in range(90)
    )
    df = make_df(spark, SCHEMA, rng.sample(rows, len(rows))).repartition(3)
    expected = validate_row_by_row(rows, keyed=key is not None)

    assert_rows(with_validation_results(df, ["id", "needed"], key), expected)
    assert_rows(
        get_valid_rows(df, ["id", "needed"], key),
        [row[:4] for row in expected if row[-1]],
    )


def test_nan_is_treated_as_missing(spark):
    df = make_df(spark, "row_no bigint, price double", [(1, float("nan")), (2, 1.0)])
    assert_rows(get_valid_rows(df, ["price"]), [(2, 1.0)])


def test_full_row_duplicate_check_reuses_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id AS row_no", "nullif(id % 7, 0) AS id", "id % 2 AS other"
    )
    validated_df = with_validation_results(df, ["id"], "id")
    validated_df.collect()
    assert "ReusedExchange" in get_executed_plan(validated_df)


def test_keys_are_partially_deduplicated_before_shuffle(spark):
    plan = get_executed_plan(
        get_valid_rows(
            spark.range(100, numPartitions=4).selectExpr(
                "id AS row_no", "id % 3 AS id"
            ),
            ["id"],
            "id",
        )
    )
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]
