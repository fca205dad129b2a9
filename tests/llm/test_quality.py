import random

import numpy as np

from martwright.llm.quality import (
    STATISTICS,
    score_quality,
    train_quality_model,
    with_statistics,
)
from tests.llm.corpus import prose
from tests.support import assert_rows, make_df

LABELLED_SCHEMA = "label int, text string"


def make_labelled_texts(rng: random.Random, count: int) -> list[tuple]:
    """Generate synthetic examples of clean prose (label 1) and corrupted prose (label 0)."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:12] * 80,
    ]
    texts = [prose(rng, rng.randint(40, 400)) for _ in range(count)]
    return [
        (1, text) if i % 3 else (0, rng.choice(corruptions)(text))
        for i, text in enumerate(texts)
    ]


def test_classifies_held_out_texts_correctly(spark):
    rng = random.Random(8)
    examples = [
        *make_labelled_texts(rng, 150),
        (None, "unlabelled"),
        (7, "mislabelled"),
        (0, None),
    ]
    model = train_quality_model(
        with_statistics(make_df(spark, LABELLED_SCHEMA, examples))
    )
    scored_df = score_quality(
        with_statistics(make_df(spark, LABELLED_SCHEMA, make_labelled_texts(rng, 60))),
        model,
    )
    assert all((row.score >= 0.5) == row.label for row in scored_df.collect())


def test_scores_match_regularized_qda_formula(spark):
    num_features = len(STATISTICS)
    rng = np.random.default_rng(9)
    classes = [
        rng.normal(size=(count, num_features)) * scale
        for count, scale in [(40, 1.2), (70, 1.0)]
    ]
    rows = [
        (label, point)
        for label, points in enumerate(classes)
        for point in points.tolist()
    ]
    features_df = make_df(spark, "label int, statistics array<double>", rows)

    points, covariances = np.concatenate(classes), [
        np.cov(points.T, bias=True) for points in classes
    ]
    pooled_cov = (40 * covariances[0] + 70 * covariances[1]) / 110
    densities = []
    for class_points, covariance in zip(classes, covariances):
        shrunk_cov = 0.9 * (0.8 * covariance + 0.2 * pooled_cov) + np.diag(
            0.1 * np.diag(pooled_cov) + 1e-4
        )
        centred = points - class_points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(shrunk_cov), centred
        )
        densities.append(
            (len(class_points) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scored_df = score_quality(
        features_df, train_quality_model(features_df, pooling=0.2, shrinkage=0.1)
    )
    assert_rows(
        scored_df.select("score"),
        [(score,) for score in (densities[1] / sum(densities)).tolist()],
    )


def test_edge_case_texts_get_valid_scores_and_duplicates_score_equally(spark):
    texts = [None, "", "same text", "same text", "\n", "😀", "word " * 400_000]
    documents = make_df(
        spark,
        f"{LABELLED_SCHEMA}, score string, statistics int",
        [(i % 2, t) for i, t in enumerate(texts)],
    )
    features_df = with_statistics(documents)
    scores = [
        row.score
        for row in score_quality(features_df, train_quality_model(features_df))
        .select("score")
        .collect()
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[2] == scores[3]
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    empty_df, single_positive_df = (
        with_statistics(make_df(spark, LABELLED_SCHEMA, rows))
        for rows in ([], [(1, "fine words")])
    )
    assert_rows(
        score_quality(single_positive_df, train_quality_model(empty_df)).select(
            "score"
        ),
        [(0.5,)],
    )
    model = train_quality_model(single_positive_df)
    assert_rows(score_quality(single_positive_df, model).select("score"), [(2 / 3,)])
    assert_rows(score_quality(empty_df, model), [])
