"""Check that splitting hot keys preserves window and join results and balances partitions."""

import random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from martwright.operators import joins, windows
from martwright.operators.joins import DetailTable, join_details, lookup
from martwright.operators.skew import find_hot_groups, is_small
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    make_df,
    get_executed_plan,
    settings,
)

FIXED_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def make_skewed_df(spark, num_rows: int, schema: str, seed: int, hot: str = "hot"):
    rng = random.Random(seed)
    keys = [*[hot] * 8, None, None, None, *map(str, range(12))]
    rows = [
        (rng.choice(keys), n**3, rng.choice([None, None, *range(5)]))
        for n in range(num_rows)
    ]
    return make_df(spark, schema, rows)


def make_hot_key_df(spark):
    return spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS row_no"
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(count(df.columns[-1])).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("group_by", [["key"], []])
def test_sliced_windows_match_native_windows(spark, group_by):
    df = make_skewed_df(spark, 400, "key string, row_no bigint, value int", seed=1)
    window_spec = f"{'PARTITION BY key' if group_by else ''} ORDER BY value % 2 NULLS LAST, row_no"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({window_spec})",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        f"sum(value) OVER ({window_spec})",
        f"max(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"last(value, true) OVER ({window_spec})",
        f"lag(value) OVER ({window_spec})",
        f"lead(value) OVER ({window_spec})",
        f"first(value, true) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    result_df = windows.with_window_columns(
        df,
        group_by,
        ["value IS NULL", "value % 2", "row_no"],
        number=windows.row_number(),
        size=windows.group_size(),
        total=windows.running_sum("value"),
        peak=windows.max_before("value"),
        known=windows.last_non_null("value"),
        before=windows.lag("value"),
        after=windows.lead("value"),
        coming=windows.next_non_null("value"),
    )
    assert "_slice" in get_executed_plan(result_df)
    assert_rows(result_df, expected_df.collect())


def test_window_without_hot_keys_adds_no_join(spark):
    result_df = windows.with_window_columns(
        spark.range(5000).selectExpr("id DIV 2 AS key", "id"),
        ["key"],
        ["id"],
        n=windows.row_number(),
    )
    assert "Join" not in get_executed_plan(result_df)
    assert result_df.filter("n != id % 2 + 1").isEmpty()


def test_window_distributes_hot_key_across_partitions(spark):
    with settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = windows.with_window_columns(
            make_hot_key_df(spark), ["key"], ["row_no"], n=windows.row_number()
        )
        assert max_partition_fraction(numbered_df) < 0.15


def test_lookup_distributes_hot_key_across_partitions(spark):
    with settings(spark, FIXED_PARTITIONS_CONF):
        dim_df = spark.range(-1, 60_000).selectExpr("id AS key", "id AS attribute")
        assert (
            max_partition_fraction(lookup(make_hot_key_df(spark), dim_df, "key")) < 0.15
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    fact_df = make_skewed_df(spark, 200, "key string, row_no bigint, value int", seed=2)
    dim_df = make_df(
        spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("3", "c"), (None, "d")],
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(fact_df, dim_df, "key", how)
        assert "_salt" in get_executed_plan(joined_df)
        assert_rows(joined_df, fact_df.join(dim_df, "key", how).collect())


@pytest.mark.parametrize("words", [1, 4, joins.SIEVE_WORDS])
def test_join_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(500).selectExpr("nullif(id, 7) AS key")
    keys_df = df.filter("key % 5 = 0")
    with settings(spark, NO_BROADCAST_CONF):
        candidates_df, unmatched_df = joins.prefilter_for_join(df, keys_df)
    assert unmatched_df.join(keys_df, "key").isEmpty()
    assert_rows(candidates_df.union(unmatched_df), df.collect())


def test_join_details_matches_left_joins_despite_inaccurate_skew_hint(spark):
    parents_df = make_df(
        spark,
        "key string, parent int",
        [("hot", 1), ("hot", 2), ("warm", 3), ("ghost", 4), ("5", 5), (None, 6)],
    )
    items_df = make_skewed_df(
        spark, 40, "key string, item_no bigint, price int", seed=3
    )
    payments_df = make_skewed_df(
        spark, 30, "key string, payment_no bigint, paid int", seed=4, hot="warm"
    )
    reviews_df = make_skewed_df(
        spark, 12, "key string, review_no bigint, score int", seed=5
    )
    rejected_reviews_df = make_skewed_df(
        spark, 50, "key string, review_no bigint, score int", seed=6, hot="ghost"
    )
    details = [
        DetailTable(items_df, "item_no", items_df),
        DetailTable(payments_df, "payment_no", payments_df),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_details(
            parents_df,
            [*details, DetailTable(reviews_df, "review_no", rejected_reviews_df)],
            "key",
        )
        assert "_salt" in get_executed_plan(joined_df)
        expected_df = (
            parents_df.join(items_df, "key", "left")
            .join(payments_df, "key", "left")
            .join(reviews_df, "key", "left")
        )
        assert_rows(joined_df, expected_df.collect())


@pytest.mark.parametrize(
    "sizes", [NO_BROADCAST_CONF, {}], ids=["shuffled", "broadcast"]
)
def test_high_fanout_key_is_split_even_without_input_skew(spark, sizes):
    def make_detail_table(id_column: str) -> DetailTable:
        df = spark.range(80_000).selectExpr(
            "if(id % 100 = 0, 0, id) AS key", f"id AS {id_column}"
        )
        return DetailTable(df, id_column, df)

    with settings(spark, {**sizes, "spark.sql.shuffle.partitions": "16"}):
        parents_df = spark.range(90_000).toDF("key")
        items = make_detail_table("item_no")
        payments = make_detail_table("payment_no")
        joined_df = join_details(parents_df, [items, payments], "key")
        expected_df = parents_df.join(items.rows, "key", "left").join(
            payments.rows, "key", "left"
        )
        assert max_partition_fraction(joined_df) < 0.15
        checksum_exprs = ("count(*)", "sum(hash(*))")
        assert (
            joined_df.selectExpr(*checksum_exprs).first()
            == expected_df.selectExpr(*checksum_exprs).first()
        )


def test_skew_detection_skips_small_inputs(spark):
    assert is_small(spark.range(10)) and not is_small(spark.range(10**9))
    assert "_salt" not in get_executed_plan(
        lookup(make_hot_key_df(spark), spark.range(5).toDF("key"), "key")
    )
    assert find_hot_groups(spark.range(0), ["id"]) == {}
