import math

import numpy as np
import pytest

from landfall.llm import embeddings
from landfall.llm.embeddings import IndexSettings, find_embedding_groups
from landfall.llm.quantiser import Quantiser
from tests.helpers import row_multiset
from tests.llm.samples import find_component_ids, with_conflicting_columns


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_embedding_groups(spark, rows, element_type="float", **settings):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return find_embedding_groups(
        with_conflicting_columns(vectors_df), IndexSettings(**settings)
    )


def find_exact_neighbors(vectors):
    unit_vectors = normalize(vectors.astype(np.float32).astype(float))
    return [
        set(np.flatnonzero(cosines >= 0.95)) - {i}
        for i, cosines in enumerate(unit_vectors @ unit_vectors.T)
    ]


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [base, 3 * rotate_vectors(base, 0.9501, rng), rotate_vectors(base, 0.9499, rng)]
    )
    groups_df = run_embedding_groups(
        spark, list(enumerate(vectors.tolist())), sample_size=2000
    ).orderBy("vec_id")
    n_links = np.array([row.n_links for row in groups_df.collect()])
    expected_n_links = np.array(list(map(len, find_exact_neighbors(vectors))))
    assert (n_links <= expected_n_links).all()
    assert n_links.sum() / expected_n_links.sum() >= 0.97


def make_power_law_vectors(count, exponent, rng):
    return rng.standard_normal((count, 64)) / np.arange(1, 65) ** exponent


def compute_recall(spark, vectors, subset=slice(None)):
    groups_df = run_embedding_groups(spark, list(enumerate(vectors.tolist()))).orderBy(
        "vec_id"
    )
    n_links = np.array([row.n_links for row in groups_df.collect()])
    expected_n_links = np.array(list(map(len, find_exact_neighbors(vectors))))
    assert (n_links <= expected_n_links).all()
    return n_links[subset].sum() / expected_n_links[subset].sum()


def test_high_recall_on_anisotropic_vectors(spark):
    assert (
        compute_recall(spark, make_power_law_vectors(6000, 1, np.random.default_rng(6)))
        >= 0.99
    )


def test_probes_tuned_only_on_true_links_maintain_recall_with_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr("landfall.llm.quantiser._enough_probes", lambda *args: 1)
    rng = np.random.default_rng(7)
    dense_cluster = rotate_vectors(np.eye(64)[[63] * 1500], 0.999, rng)
    vectors = np.vstack([make_power_law_vectors(4000, 1, rng), dense_cluster])
    assert compute_recall(spark, vectors, slice(4000)) >= 0.98


@pytest.mark.parametrize("tile_size", [2048, 40])
def test_counts_each_link_once_in_cluster_of_exact_and_near_duplicates(
    spark, tile_size
):
    rng = np.random.default_rng(2)
    base = normalize(rng.standard_normal((300, 30)))
    dense_cluster = rotate_vectors(base[[0] * 150], 0.995, rng)
    vectors = np.vstack([base, dense_cluster, dense_cluster[:20], base[[1] * 30]])
    ids = list(range(len(vectors)))
    adjacency = find_exact_neighbors(vectors)
    component_ids = find_component_ids(ids, adjacency)
    expected = zip(
        ids, map(len, adjacency), component_ids, map(int.__eq__, ids, component_ids)
    )
    groups_df = run_embedding_groups(
        spark, list(enumerate(vectors.tolist())), tile_size=tile_size
    )
    assert row_multiset(groups_df) == row_multiset(expected)


def test_link_counts_are_exact_at_dense_cluster_boundary(spark):
    rng = np.random.default_rng(4)
    centre = normalize(rng.standard_normal((1, 4)))[[0] * 60]
    vectors = np.vstack(
        [
            rotate_vectors(centre, cosine, rng)
            for cosine in (0.999, 0.995, 0.988, 0.986, 0.97)
        ]
    )
    groups_df = run_embedding_groups(
        spark, list(enumerate(vectors.tolist())), tile_size=40, sample_size=16
    )
    assert row_multiset(groups_df.select("vec_id", "n_links")) == row_multiset(
        enumerate(map(len, find_exact_neighbors(vectors)))
    )


def test_skips_pairwise_comparison_within_dense_cluster(spark, monkeypatch):
    tile_dfs, assign_tiles = [], embeddings._deal
    monkeypatch.setattr(
        embeddings,
        "_deal",
        lambda *args: tile_dfs.append(assign_tiles(*args)) or tile_dfs[0],
    )
    rng = np.random.default_rng(5)
    vectors = rotate_vectors(
        normalize(rng.standard_normal((1, 30)))[[0] * 2000], 0.99, rng
    )
    groups_df = run_embedding_groups(
        spark, list(enumerate(vectors.tolist())), tile_size=100
    )
    assert row_multiset(groups_df) == row_multiset(
        (n, 1999, 0, n == 0) for n in range(2000)
    )
    assert tile_dfs[0].isEmpty()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0, 0.0]),
        (4, [-1.0, 1.0]),
        (4, [-1.0, 1.0]),
        (5, [0.0] * 8 + [1.0, 0.0]),
        (6, [0.0] * 8 + [1.0, 0.1]),
        (7, [0.0] * 8 + [0.0, 1.0]),
    ]
    assert row_multiset(run_embedding_groups(spark, rows, "double")) == row_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(100, 112), 3, 7]),
            *[(1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False)],
            *[(4, 1, 4, True), (4, 1, 4, True), (5, 1, 5, True), (6, 1, 5, False)],
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_handles_too_few_vectors_to_build_index(spark, rows):
    assert row_multiset(run_embedding_groups(spark, rows)) == row_multiset(
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    )


def test_approximate_distance_error_is_bounded_by_quantisation_error():
    vectors = normalize(np.random.default_rng(3).standard_normal((2000, 16))).astype(
        np.float32
    )
    quantiser = Quantiser.fit(vectors, lists=4, cosine=0.95, recall=0.99)
    probes, codes, errors = quantiser.encode(vectors)
    list_mask = probes[:, 0] == 2
    approx_distances = np.sqrt(
        quantiser.squared_distances(vectors[:50], 2, codes[list_mask])
    )
    exact_distances = np.linalg.norm(vectors[list_mask, None] - vectors[:50], axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[list_mask, None] + 1e-4
    ).all()
    assert errors.mean() < 0.35
