"""A packed R-tree over count vectors that generates candidate pairs for a set similarity join.

Tokens are hashed into groups, and each set is represented by its token count per group. The sum of
the element-wise minima of two vectors is an upper bound on the sets' overlap. Applied to the upper
corners of two bounding boxes, it holds for all sets inside them. See Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import concat_ranges, slice_by_count

_FANOUT = 8
_COORDINATES_PER_BATCH = 1 << 20


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether set pairs meet a Jaccard threshold, given their overlap and summed sizes."""
    return 100 * overlap >= threshold_pct * (size_sums - overlap)


class _Boxes(NamedTuple):
    """One tree level: each bounding box's upper corner and its minimum and maximum set size."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        child_offsets = np.arange(0, len(self.corner), _FANOUT)
        return _Boxes(
            np.maximum.reduceat(self.corner, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )

    def below(
        self, parent_ids: np.ndarray, paired_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each parent to its children at this level, repeating its paired id for each."""
        child_counts = np.minimum(_FANOUT, len(self.corner) - parent_ids * _FANOUT)
        return concat_ranges(parent_ids * _FANOUT, child_counts), np.repeat(
            paired_ids, child_counts
        )


class CountVectorTree:
    """An index over one or more non-empty sets of 64-bit token hashes."""

    def __init__(self, token_sets: Sequence[np.ndarray], groups: int):
        sizes = np.array([len(tokens) for tokens in token_sets])
        counts = [
            np.bincount((tokens % groups).astype(int), minlength=groups)
            for tokens in token_sets
        ]
        points = np.array(counts, np.int32)
        self._order = _packing_order(
            np.column_stack([points, sizes]), np.arange(len(token_sets))
        )
        self._levels = [
            _Boxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[-1].corner) > _FANOUT:
            self._levels.append(self._levels[-1].parents())

    def _level(self, height: int) -> _Boxes:
        return (
            self._levels[height]
            if height < len(self._levels)
            else self._levels[-1].parents()
        )

    def join(
        self, other: "CountVectorTree", threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (self, other) index pairs whose Jaccard upper bound meets `threshold_pct`.

        Both trees are traversed in lockstep. A self-join returns each pair once.
        """
        left = right = np.zeros(1, np.int64)
        for height in reversed(range(max(len(self._levels), len(other._levels)))):
            left_boxes = self._level(height)
            right_boxes = other._level(height)
            left, right = left_boxes.below(left, right)
            right, left = right_boxes.below(right, left)
            if other is self:
                is_ordered = left <= right if height else left < right
                left, right = left[is_ordered], right[is_ordered]
            max_overlap = np.minimum(
                left_boxes.largest[left], right_boxes.largest[right]
            )
            for chunk in slice_by_count(
                len(left), _COORDINATES_PER_BATCH // left_boxes.corner.shape[1]
            ):
                minima = np.minimum(
                    left_boxes.corner[left[chunk]], right_boxes.corner[right[chunk]]
                )
                max_overlap[chunk] = np.minimum(max_overlap[chunk], minima.sum(axis=1))
            is_candidate = meets_jaccard_threshold(
                max_overlap,
                left_boxes.smallest[left] + right_boxes.smallest[right],
                threshold_pct,
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return self._order[left], other._order[right]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting the highest-variance dimension at a box boundary."""
    if len(indices) <= _FANOUT:
        return indices
    subset = points[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split_index = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(indices, [split_index])]
    )
