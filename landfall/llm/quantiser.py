"""A product quantiser with inverted lists (IVF-PQ), based on Jégou et al., "Product Quantization
for Nearest Neighbor Search" (2011).

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subvectors, each encoded as a one-byte codeword index.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import slice_by_count

SUBSPACE_WIDTH = 4
_CODEWORDS = 256
_KMEANS_PASSES = 8
_SAMPLE_PAIRS = 2000


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: coarse `centroids`, per-subspace `codebooks` and the number of `probes`."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float
    ) -> "Quantiser":
        """Fit on unit vectors, with enough probes to reach `recall` at similarity `cosine`.

        The probe count is tuned on vectors held out from centroid training. They are rotated both
        randomly, to simulate noise, and towards their neighbours. Neighbours lie along the
        principal directions of the data, where list boundaries are closest together.
        """
        rng = np.random.default_rng(0)
        holdout, train = np.split(rng.permutation(sample), [len(sample) // 4])
        centroids = _prune_centroids(_kmeans(train, lists, rng), 2 - 2 * cosine)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        codebooks = np.stack(
            [
                _kmeans(subspace, _CODEWORDS, rng)
                for subspace in _split_subspaces(residuals)
            ]
        )
        queries = rng.choice(holdout if len(holdout) else train, _SAMPLE_PAIRS)
        directions = rng.standard_normal(
            queries.shape, np.float32
        ), _nearest_neighbours(queries, sample, cosine)
        probes = max(
            _enough_probes(queries, direction, centroids, cosine, recall)
            for direction in directions
        )
        return cls(centroids, codebooks, probes)

    def ranks(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probe rank of every list for each vector; its assigned list has rank 1."""
        return np.vstack(
            [
                _probe_ranks(vectors[chunk], self.centroids)
                for chunk in slice_by_count(len(vectors), 512)
            ]
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (nearest first), codes and reconstruction error."""
        distances = _squared_distances(vectors, self.centroids)
        probe_lists = np.argpartition(distances, [0, self.probes - 1], axis=1)[
            :, : self.probes
        ]
        codes, squared_error = [], np.zeros(len(vectors))
        for subspace, codebook in zip(
            _split_subspaces(vectors - self.centroids[probe_lists[:, 0]]),
            self.codebooks,
        ):
            codes.append(_nearest_centroids(subspace, codebook))
            squared_error += np.square(subspace - codebook[codes[-1]]).sum(axis=1)
        return (
            probe_lists,
            np.column_stack(codes).astype(np.uint8),
            np.sqrt(squared_error),
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from a list's codes to queries by table lookup."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        subspaces = _split_subspaces(queries - self.centroids[list_id])
        for subspace, codebook, code in zip(subspaces, self.codebooks, codes.T):
            distances += _squared_distances(codebook, subspace)[code]
        return distances


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, vectors.shape[1] // SUBSPACE_WIDTH)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1, keepdims=True)
    distances += np.square(right).sum(axis=1)
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = slice_by_count(len(points), 512)
    return np.concatenate(
        [
            _squared_distances(points[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = rng.permutation(points)[: 32 * num_clusters]
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_PASSES):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _prune_centroids(centroids: np.ndarray, squared_radius: float) -> np.ndarray:
    """Drop centroids so close to an earlier one that they would only split up near-duplicates."""
    keep_mask = np.ones(len(centroids), bool)
    for i in range(len(centroids)):
        if keep_mask[i]:
            remaining = slice(i + 1, None)
            keep_mask[remaining] &= (
                _squared_distances(centroids[[i]], centroids[remaining])[0]
                > squared_radius
            )
    return centroids[keep_mask]


def _probe_ranks(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the number of probes each vector needs to reach each list."""
    order = _squared_distances(vectors, centroids).argsort(axis=1)
    ranks = np.empty(order.shape, np.min_scalar_type(len(centroids)))
    np.put_along_axis(ranks, order, np.arange(1, len(centroids) + 1), axis=1)
    return ranks


def _nearest_neighbours(
    queries: np.ndarray, sample: np.ndarray, cosine: float
) -> np.ndarray:
    """Return each query's nearest neighbour in the sample, excluding near-duplicates."""
    nearest = []
    for chunk in slice_by_count(len(queries), 64):
        similarities = queries[chunk] @ sample.T
        similarities[similarities >= cosine] = -np.inf
        nearest.append(similarities.argmax(axis=1))
    return sample[np.concatenate(nearest)]


def _enough_probes(
    queries: np.ndarray,
    directions: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
) -> int:
    """Estimate the probes needed for `recall` by rotating each query to the `cosine` threshold."""
    orthogonal = directions - queries * (directions * queries).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
        np.finfo(np.float32).eps
    )
    rotated = cosine * queries + (1 - cosine**2) ** 0.5 * orthogonal
    ranks = _probe_ranks(queries, centroids)
    rotated_ranks = _probe_ranks(rotated, centroids)
    rows = np.arange(len(queries))
    required_probes = np.minimum(
        ranks[rows, rotated_ranks.argmin(axis=1)],
        rotated_ranks[rows, ranks.argmin(axis=1)],
    )
    return int(np.quantile(required_probes, recall, method="higher"))
