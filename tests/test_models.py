"""Tests for model accuracy on held-out data and behaviour on edge cases and missing input."""

import math
import random
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from martwright.datasets import PRODUCT_MEASURES, REVIEWS
from martwright.models import queries
from martwright.models.categories import suggest_categories
from martwright.models.recommendations import PRIOR_PURCHASES, recommend
from martwright.models.review_text import (
    assign_complaint_topics,
    predict_negative,
    tokenize_reviews,
)
from martwright.models.zones import cluster_into_zones
from martwright.plans.silver import to_silver
from martwright.statements import with_dependencies
from tests.support import (
    assert_rows,
    data_dir,
    connect_duckdb,
    make_df,
    add_row_numbers,
    rows_of,
)


def fetch_duckdb_rows(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(with_dependencies(sql)).fetchall()


def area_under_roc(rows: list[tuple]) -> float:
    labelled_pdf = pd.DataFrame(
        [row[1:] for row in rows if row[1] is not None], columns=["outcome", "score"]
    )
    assert labelled_pdf.score.between(0, 1).all()
    positives = labelled_pdf.outcome.sum()
    return (
        labelled_pdf.score.rank()[labelled_pdf.outcome].mean() - (positives + 1) / 2
    ) / (len(labelled_pdf) - positives)


def test_late_delivery_model_meets_auc_threshold(spark):
    assert (
        area_under_roc(rows_of(queries.late_delivery_model(spark, data_dir("sf0.01"))))
        >= 0.68
    )


def test_review_model_meets_auc_threshold(spark):
    assert (
        area_under_roc(rows_of(queries.review_text_model(spark, data_dir("sf0.01"))))
        >= 0.8
    )


def make_reviews_df(spark, rows):
    """Build tokenized synthetic reviews from (score, message, creation date) tuples."""
    raw_rows = add_row_numbers(
        (f"r{n:03}", "o", score, None, message, day)
        for n, (score, message, day) in enumerate(rows)
    )
    return tokenize_reviews(to_silver(make_df(spark, REVIEWS.schema, raw_rows)))


def test_review_model_ignores_case_and_does_not_truncate_text(spark):
    train_rows = [
        ("1", "péssimo broken", "2024-01-01"),
        ("5", "great fine", "2024-01-01"),
    ] * 5
    test_rows = [
        ("3", text, "2024-11-01")
        for text in ("péssimo", "PÉSSIMO", "unseen " * 5000 + "péssimo", "?!")
    ]
    scores = [
        row[2]
        for row in rows_of(
            predict_negative(
                make_reviews_df(spark, train_rows + test_rows), date(2024, 10, 1)
            )
        )
    ]
    assert scores[0] == scores[1] == scores[2] > 0.8 and scores[3] == pytest.approx(0.5)


def test_review_model_keeps_rare_terms_in_large_vocabulary(spark):
    common_texts = [
        " ".join(f"w{i}" for i in range(start, start + 30_000))
        for start in range(0, 270_000, 30_000)
    ]
    train_rows = [
        (score, text, "2024-01-01") for score in "15" for text in common_texts
    ] + [("1", "rare", "2024-01-01")]
    test_rows = [("3", text, "2024-11-01") for text in ("rare", "unseen")]
    rare_score, unseen_score = (
        row[2]
        for row in rows_of(
            predict_negative(
                make_reviews_df(spark, train_rows + test_rows), date(2024, 10, 1)
            )
        )
    )
    assert rare_score > unseen_score + 0.1


def test_complaints_are_grouped_by_topic(spark):
    rng = random.Random(2)
    topic_terms = [
        ["late", "waiting", "weeks", "courier", "delayed"],
        ["broken", "cracked", "dented", "torn", "faulty"],
    ]
    complaints = [
        ("1", "the " + " ".join(rng.sample(topic_terms[n % 2], 4)), None)
        for n in range(60)
    ]
    complaints += [("2", "the", None), ("1", "rare", None), ("1", "?", None)]
    reviews_df = make_reviews_df(spark, [*complaints, *[("5", "the best", None)] * 30])
    assignments = rows_of(assign_complaint_topics(reviews_df, topics=2))
    topics = [row[3] for row in assignments]
    assert {tuple(set(topics[:60:2])), tuple(set(topics[1:60:2]))} == {(1,), (2,)}
    assert all(topics[60:62]) and topics[62:] == [0]
    assert set(assignments[0][4].split(", ")[:5]) == set(topic_terms[0])


def test_category_model_meets_accuracy_threshold(spark):
    rows = rows_of(queries.product_category_model(spark, data_dir("sf0.01")))
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}
    assert (
        statistics.mean(label == prediction for _, label, prediction in rows if label)
        >= 0.45
    )


def test_category_suggestions_match_leave_one_out_reference(spark):
    schema = "product_id int, product_category_name string, " + ", ".join(
        f"{name} double" for name in PRODUCT_MEASURES
    )
    rng = random.Random(6)
    products = [
        (
            n,
            rng.choice([*"aabbc", f"only{n}", None]),
            *(rng.choice([None, 0.0, *np.arange(1.0, 9)]) for _ in range(7)),
        )
        for n in range(40)
    ]
    products_pdf = pd.DataFrame(products).set_index(0)
    log_features = np.log(products_pdf.iloc[:, 1:].where(products_pdf.iloc[:, 1:] > 0))
    expected = []
    for product, category, *_ in products:
        train_features = log_features.drop(product)[
            products_pdf[1].drop(product).notna()
        ]
        groups = train_features.groupby(products_pdf[1])
        variance = (((train_features - groups.transform("mean")) ** 2).sum() + 0.1) / (
            train_features.count() + 1
        )
        neg_log_likelihood = (
            (groups.mean().fillna(log_features.mean()) - log_features.loc[product]) ** 2
            / variance
            / 2
        ).sum(axis=1)
        expected.append(
            (product, category, (np.log(groups.size()) - neg_log_likelihood).idxmax())
        )
    assert_rows(
        suggest_categories(make_df(spark, schema, products), tile_side=4), expected
    )
    assert_rows(
        suggest_categories(make_df(spark, schema, [(1, "a", 1.0), (2, "")])),
        [(1, "a", None), (2, None, "a")],
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr("martwright.models.recommendations.PLACES_PER_BLOCK", 3)
    rng = random.Random(8)
    categories = {f"p{n:02}": rng.choice(["a", "b", "c", None]) for n in range(25)}
    products_by_customer = {
        f"c{n}": set(rng.sample(sorted(categories), size))
        for n, size in enumerate([25, 23, 12, *[1, 2, 3] * 8])
    }
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    expected = []
    for customer, purchased in products_by_customer.items():
        affinity = {
            category: sum(categories[p] == category for p in purchased)
            / sum(buyer_counts[p] for p in buyer_counts if categories[p] == category)
            for category in categories.values()
        }
        scores = {
            p: buyer_counts[p]
            * (affinity[categories[p]] + PRIOR_PURCHASES / buyer_counts.total())
            for p in buyer_counts
            if p not in purchased
        }
        expected += [
            (customer, rank, p)
            for rank, p in enumerate(
                sorted(scores, key=lambda p: (-scores[p], p))[:4], 1
            )
        ]
    purchases = [
        (customer, product, categories[product])
        for customer, purchased in products_by_customer.items()
        for product in purchased
    ]
    assert_rows(
        recommend(
            make_df(
                spark,
                "customer_id string, product_id string, product_category_name string",
                purchases,
            ),
            4,
        ),
        expected,
    )


def test_zones_are_compact_and_consistent_with_centroids(spark):
    sql = """-- uses: dim_geolocation
        SELECT DISTINCT geolocation_lat, geolocation_lng FROM dim_geolocation
        WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"""
    points = np.array(fetch_duckdb_rows(data_dir("sf0.01"), sql))
    zones = rows_of(queries.delivery_zones(spark, data_dir("sf0.01")))
    centroids = [zone[1:3] for zone in zones]
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert centroids == sorted(set(centroids)) and [zone[0] for zone in zones] == list(
        range(1, 21)
    )
    assert [zone[3] for zone in zones] == list(
        np.bincount(squared_distances.argmin(axis=1), minlength=20)
    )
    assert [zone[4] for zone in zones] == pytest.approx(
        np.bincount(squared_distances.argmin(axis=1), squared_distances.min(axis=1), 20)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_points_than_zones_yields_one_zone_per_point(spark, count):
    points = [(float(n), -1.0) for n in range(count)]
    zones_df = cluster_into_zones(make_df(spark, "lat double, lng double", points * 2))
    assert_rows(
        zones_df, [(zone_id, *point, 1, 0.0) for zone_id, point in enumerate(points, 1)]
    )
