import random

import pyarrow as pa

from martwright.llm.bloom_cascade import build_cascade
from martwright.llm.url_filter import apply_url_rules
from tests.support import assert_rows, make_df, get_executed_plan

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_deep_bloom_cascade_is_exact_for_known_keys(spark):
    keys = [(f"key {i}",) for i in range(3000)]
    cascade = build_cascade(
        make_df(spark, "key string", keys[::10]),
        make_df(spark, "key string", keys[5:] * 2),
        4,
    )
    assert len(cascade.levels) > 3
    assert cascade.contains(pa.array([key for key, in keys])).tolist() == [
        i % 10 == 0 for i in range(3000)
    ]


def test_verdicts_match_brute_force(spark):
    rng = random.Random(14)

    def make_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            [*rng.choices(["a", "b", "ab"], k=rng.randint(0, max_length)), "test"]
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        (*make_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    url_parts = [make_host_and_path(4) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "block",
            )
        )
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://{host}{path}?q=/x")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    verdicts = apply_url_rules(
        pages, make_df(spark, RULES_SCHEMA, rules), "block", rules_per_cascade=25
    )
    assert_rows(verdicts, expected)
    assert "Join" not in get_executed_plan(verdicts)


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "p" * 100_000
    rules = [
        ("A.test", None, "block"),
        ("a.test", "", "block"),
        (None, "/", "block"),
        ("", "/", "block"),
    ]
    rules += [
        ("b.tes", "t/", "block"),
        ("b.test", "/", None),
        ("a.test", "/p", "allow"),
        ("a.test", "/p", "block"),
    ]
    cases = [
        (None, "", "", None, "allow"),
        ("a.test/p", "", "", None, "allow"),
        ("file:///p", "", "/p", None, "allow"),
        ("HTTP://É.A.TEST#/p", "É.a.test", "", "a.test", "block"),
        ("http://b.test/go?to=http://a.test/", "b.test", "/go", None, "allow"),
        (f"http://a.test{long_path}", "a.test", long_path, "a.test/p", "block"),
    ] * 2
    pages = make_df(
        spark, f"{PAGES_SCHEMA}, host int, rule int", [(None, url) for url, *_ in cases]
    )
    assert_rows(
        apply_url_rules(pages, make_df(spark, RULES_SCHEMA, rules)),
        [(None, *expected) for _, *expected in cases],
    )


def test_handles_empty_inputs(spark):
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")])
    rules = make_df(spark, RULES_SCHEMA, [("test", "/", "block")])
    assert_rows(
        apply_url_rules(pages, rules.limit(0)), [(1, "a.test", "/", None, "allow")]
    )
    assert_rows(apply_url_rules(pages.limit(0), rules), [])
