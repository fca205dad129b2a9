import math
import random

import pytest

from martwright.llm.top_k import quantize, top_k_by_inner_product
from tests.support import assert_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("largest", "block_queries"), [(9, 12), (10**8, 100)])
def test_top_k_matches_brute_force(spark, largest, block_queries):
    rng = random.Random(13)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0, 0, 0, 0]]
    rows = list(zip(rng.sample(range(-400, 400), len(vectors)), vectors))
    queries = make_df(spark, VECTORS_SCHEMA, rows[::15])
    candidates = make_df(spark, VECTORS_SCHEMA, rows).repartition(3)
    assert_rows(
        top_k_by_inner_product(queries, candidates, 7, block_queries),
        brute_force_top_k(rows[::15], rows, 7),
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    df = make_df(
        spark,
        f"{VECTORS_SCHEMA}, score int",
        [*valid_rows, (5, None), (6, [1, None]), (None, [1]), (7, [2**40])],
    )
    assert_rows(
        top_k_by_inner_product(df, df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert_rows(top_k_by_inner_product(non_empty_df, empty_df, 3), [])
    assert_rows(top_k_by_inner_product(empty_df, non_empty_df, 3), [])


def test_quantize_rounds_down_and_returns_null_for_non_finite_input(spark):
    embeddings = [
        [0.5, -0.01, 0.01],
        [],
        [math.nan],
        [-math.inf, 1.0],
        [None, 1.0],
        None,
    ]
    df = make_df(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    assert [row[0] for row in df.select(quantize("embedding", 64)).collect()] == [
        [32, -1, 0],
        [],
        *[None] * 4,
    ]
