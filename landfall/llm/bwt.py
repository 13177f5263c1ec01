"""Find repeated substrings in one shard of passages using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order, by
breadth-first backward extension of suffix-array intervals. See Beller et al., "Computing the
Longest Common Prefix Array Based on the Burrows-Wheeler Transform" (2013). The search stops at the
minimum match length: adjacent suffixes whose LCP is still unset share at least that many bytes.
"""

from collections.abc import Sequence

import numpy as np

from landfall.llm.arrays import run_start_mask, offsets, concat_ranges

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


def find_repeated_windows(
    passages: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the starts of repeated `length`-byte substrings that do not cross a passage boundary.

    Returns a mask over all positions, and the passage bounds. One separator follows each passage.
    """
    sizes = np.array([len(passage) + 1 for passage in passages])
    bounds = offsets(sizes)
    concatenated = np.frombuffer(b" ".join([*passages, b" "]), np.uint8)
    symbols = concatenated.astype(np.uint16) + _FIRST_BYTE
    symbols[bounds[1:] - 1], symbols[-1] = _SEPARATOR, _END

    suffix_array = build_suffix_array(symbols, length)
    matches_previous = build_lcp_array(symbols[suffix_array - 1], length) == length
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array] = matches_previous[:-1] | matches_previous[1:]
    within_passage = np.arange(bounds[-1]) + length < np.repeat(bounds[1:], sizes)
    return is_repeated[:-1] & within_passage, bounds


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Suffixes that share their first `depth` symbols may appear in any order. The last symbol must
    be a sentinel 0 that occurs nowhere else.
    """
    num_symbols, prefix_length = len(symbols), 4
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(num_symbols, np.int64)
    for offset in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + num_symbols]
    while True:
        order, sorted_keys = _sort_with_indices(keys)
        sorted_ranks = np.cumsum(run_start_mask(sorted_keys))
        if prefix_length >= depth or sorted_ranks[-1] == num_symbols:
            return order
        ranks = np.empty(num_symbols, np.int64)
        ranks[order] = sorted_ranks
        keys = ranks * (sorted_ranks[-1] + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    Indices are packed into the keys when they fit, as a plain sort is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits


def build_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at `max_length`, plus a trailing 0."""
    num_symbols = len(bwt)
    index = _RunLengthIndex(bwt)
    lcp = np.full(num_symbols + 1, max_length, np.int32)
    lcp[[0, num_symbols]] = 0
    starts = np.array([0])
    ends = np.array([num_symbols])
    for length in range(max_length):
        starts, ends = index.extend(starts, ends)
        # Prune intervals whose end already has an LCP value: extending them yields no new ends.
        is_unset = lcp[ends] == max_length
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp


class _RunLengthIndex:
    """A run-length encoded BWT index, which makes repetitive intervals cheap to scan."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = run_start_mask(bwt)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        symbols = bwt[self._bounds[:-1]]
        order = np.argsort(symbols, kind="stable")
        # LF mapping: prepending a run's symbol shifts all its suffixes by the same number of rows.
        self._move = np.empty(len(order), np.int64)
        self._move[order] = (
            offsets(np.diff(self._bounds)[order])[:-1] - self._bounds[order]
        )
        same_symbol = symbols[order[1:]] == symbols[order[:-1]]
        prev_runs = order[:-1][same_symbol]
        next_runs = order[1:][same_symbol]
        self._previous = np.full(len(order), -1)
        self._next = np.full(len(order), len(order))
        self._previous[next_runs], self._next[prev_runs] = prev_runs, next_runs

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol left extensions of the given disjoint suffix-array intervals."""
        first = self._run_at[starts]
        last = self._run_at[ends - 1]
        num_runs = last - first + 1
        run = concat_ranges(first, num_runs)
        interval = np.repeat(np.arange(len(starts)), num_runs)
        is_first = self._previous[run] < first[interval]
        is_last = self._next[run] > last[interval]
        lo_runs, hi_runs = run[is_first], run[is_last]
        lo = (
            np.maximum(self._bounds[lo_runs], starts[interval[is_first]])
            + self._move[lo_runs]
        )
        hi = (
            np.minimum(self._bounds[hi_runs + 1], ends[interval[is_last]])
            + self._move[hi_runs]
        )
        return np.sort(lo), np.sort(hi)
