"""Tests for quality filtering. The low-quality documents are synthetic."""

import numpy as np
import pytest

from landfall.llm.quality import (
    STATISTICS,
    FourierFeatures,
    QualityModel,
    document_statistics,
    isotonic_curve,
    filter_by_quality,
)
from tests.helpers import row_multiset, sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: text[:6] * 70,
]


def make_labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, quality int")
    )


def make_documents_with_statistics(spark, rows):
    return documents(spark, rows).withColumn("statistics", document_statistics("text"))


def test_filter_generalizes_to_unlabelled_documents(spark):
    texts = [generate_text(n, 40 + n % 200) for n in range(400)]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (None, 0),
        (301, None),
        (1, 1),
    ]
    docs = documents(spark, rows)
    filtered_df = filter_by_quality(docs, make_labels(spark, labels))
    assert filtered_df.columns == docs.columns
    assert sorted_values(filtered_df, "doc_id") == [n for n in range(400) if n % 4]


def test_training_matches_closed_form_ridge_on_nonlinear_boundary(spark):
    points = np.zeros((1500, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(1).standard_normal((1500, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    df = spark.createDataFrame(enumerate(points.tolist()), ["doc_id", "statistics"])
    model = QualityModel.train(
        df, make_labels(spark, list(enumerate(labels[:1000].tolist())))
    )

    features = model.features(points[:1000])
    target = labels[:1000] - labels[:1000].mean()
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(512), features.T @ target
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scores = np.array(sorted(df.select("doc_id", model.score("statistics")).collect()))[
        :, 1
    ]
    assert ((scores >= 0.5) == labels)[1000:].mean() > 0.95


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(903, 1)], 1.0),
        ([(900, 0), (905, 0)], 0.0),
        ([(903, 0), (903, 1)], 0.5),
    ],
)
def test_degenerate_labels_produce_constant_scores_on_edge_case_rows(
    spark, labels, score
):
    df = make_documents_with_statistics(spark, EDGE_CASE_ROWS)
    model = QualityModel.train(df, make_labels(spark, labels))
    assert set(
        sorted_values(df.select(model.score("statistics").alias("score")), "score")
    ) == {score}


def test_empty_input_returns_empty_result(spark):
    assert filter_by_quality(
        documents(spark, []), make_labels(spark, [(1, 1)])
    ).isEmpty()


def test_statistics_are_computed_independently_per_document(spark):
    df = make_documents_with_statistics(
        spark, enumerate(["Go go go go go\n!", "!", "", "Go go go go go\n!"] * 2)
    )
    row_counts = row_multiset(df.coalesce(1).select("text", "statistics"))
    assert len(row_counts) == 3
    stats = dict(zip(STATISTICS, dict(row_counts.keys())["Go go go go go\n!"]))
    assert stats["upper_share"] == 1 / 17
    assert (stats["doubled_words"], stats["repeated_trigrams"]) == (3 / 7, 1 / 7)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.standard_normal((3, 8000)))(
        points
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_calibration_pools_non_monotonic_bins():
    scores, rates = isotonic_curve(
        np.array([[2, 0, 0], [1, 1, 1], [3, 6, 1], [1, 3, 1]], float)
    )
    assert (scores.tolist(), rates.tolist()) == ([0, 1, 2, 3], [0, 0.5, 0.5, 1])
