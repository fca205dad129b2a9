"""Check operators that avoid all-pairs enumeration against brute-force results."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martwright.operators.baskets import compute_centrality, find_frequent_pairs
from martwright.operators.components import connected_components
from martwright.operators.proximity import join_within_distance
from martwright.operators.spelling import fuzzy_match_names
from tests.support import NO_BROADCAST_CONF, assert_rows, make_df, settings


@pytest.fixture(scope="module")
def baskets() -> dict[str, list[str]]:
    """Return baskets of varying sizes, some large and overlapping. Basket IDs deliberately collide with item IDs."""
    rng = random.Random(3)
    items = [f"{i:02}" for i in range(70)]
    sizes = [70, 50, 50, 40, 36, *(rng.randint(1, 6) for _ in range(60))]
    return {
        f"{i:02}": sorted({"00", *rng.sample(items, size - 1)})
        for i, size in enumerate(sizes)
    }


def make_basket_items_df(spark, baskets):
    return make_df(
        spark,
        "basket string, item string",
        [(basket, item) for basket, items in baskets.items() for item in items],
    )


def count_item_pairs(baskets) -> Counter:
    return Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )


def test_frequent_pairs_are_exact_with_large_baskets(spark, baskets):
    support = Counter(item for items in baskets.values() for item in items)
    expected = [
        (a, b, support[a], support[b], count)
        for (a, b), count in count_item_pairs(baskets).items()
        if count >= 3
    ]
    assert_rows(find_frequent_pairs(make_basket_items_df(spark, baskets), 3), expected)


def test_frequent_pairs_avoid_pair_explosion_in_large_basket(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS basket", "id % 200000 AS item"
    )
    assert_rows(
        find_frequent_pairs(large_basket_df.union(small_baskets_df), 3)
        .groupBy("shared")
        .count(),
        [(3, 100_000)],
    )


def test_neighbour_counts_avoid_pair_explosion_in_large_overlapping_baskets(spark):
    basket_a_df = spark.range(0, 100_000).selectExpr("-1L AS basket", "id AS item")
    basket_b_df = spark.range(40_000, 120_000).selectExpr("-2L AS basket", "id AS item")
    counts_df = (
        compute_centrality(basket_a_df.union(basket_b_df), iterations=0)
        .groupBy("neighbour_count")
        .count()
    )
    assert_rows(counts_df, [(99_999, 40_000), (119_999, 60_000), (79_999, 20_000)])


def test_centrality_matches_pagerank_on_explicit_edges(spark, baskets):
    graph = defaultdict(dict)
    for (a, b), weight in count_item_pairs(baskets).items():
        graph[a][b] = graph[b][a] = weight
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(3):
        contributions = {
            item: score / sum(graph[item].values()) for item, score in scores.items()
        }
        scores = {
            a: 0.15 / len(graph)
            + 0.85 * sum(contributions[b] * w for b, w in graph[a].items())
            for a in graph
        }
    with settings(spark, NO_BROADCAST_CONF):
        result_df = compute_centrality(
            make_basket_items_df(spark, {**baskets, "alone": ["unpaired"]}),
            iterations=3,
        )
        assert_rows(
            result_df,
            [(item, len(graph[item]), score) for item, score in scores.items()],
        )


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1150)),
        (2000, 2001),
        (2001, 2000),
        (7, 7),
    ]
    components = defaultdict(set)
    for node, component_id in connected_components(
        make_df(spark, "node int, other int", edges)
    ).collect():
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(300)),
        set(range(1000, 1150)),
        {2000, 2001},
    ]


def edit_distance(a: str, b: str) -> int:
    a, b = (
        "".join(
            c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)
        ).lower()
        for t in (a, b)
    )
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_fuzzy_matching_matches_brute_force(spark):
    rng = random.Random(9)

    def generate_names(count: int) -> set[tuple]:
        return {
            (rng.choice("XY"), "".join(rng.choices("abÁc😀", k=rng.randrange(10))))
            for _ in range(count)
        }

    input_names = generate_names(400) | {
        ("Z", "ab"),
        ("X", "\N{COMBINING ACUTE ACCENT}"),
    }
    known_names = {name for name in generate_names(40) if name[1]}
    expected = []
    for state, name in input_names:
        candidates = [
            (edit_distance(name, known_name), known_name)
            for known_state, known_name in known_names
            if known_state == state and name
        ]
        distance, best_match = min(
            (match for match in candidates if match[0] <= 2), default=(None, None)
        )
        expected.append((state, name, best_match, distance))
    input_df = make_df(spark, "state string, name string", input_names)
    known_names_df = make_df(spark, "state string, known_name string", known_names)
    assert_rows(
        fuzzy_match_names(input_df, "name", known_names_df, ["state"]), expected
    )


def test_distance_join_matches_across_pole_and_antimeridian(spark):
    rng = random.Random(4)
    polar_points = [(90 - rng.random(), rng.uniform(-180, 180)) for _ in range(40)]
    antimeridian_points = [
        (rng.uniform(-0.6, 0.6), rng.choice([-1, 1]) * rng.uniform(179.4, 180))
        for _ in range(40)
    ]
    points = [*polar_points, *antimeridian_points, (90.0, 0.0)]

    def great_circle_km(origin, destination) -> float:
        unit_vectors = [
            (
                math.cos(lat) * math.cos(lng),
                math.cos(lat) * math.sin(lng),
                math.sin(lat),
            )
            for lat, lng in (
                map(math.radians, point) for point in (origin, destination)
            )
        ]
        return 2 * 6371 * math.asin(math.dist(*unit_vectors) / 2)

    result_df = join_within_distance(
        make_df(spark, "lat double, lng double", points),
        make_df(spark, "site_lat double, site_lng double", points),
        50,
    )
    assert_rows(
        result_df,
        [
            (*a, *b, great_circle_km(a, b))
            for a in points
            for b in points
            if great_circle_km(a, b) <= 50
        ],
    )
