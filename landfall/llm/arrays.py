"""Vectorised views of a batch of texts, for use inside tasks."""

import unicodedata
from enum import IntEnum
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# No letter, digit or punctuation mark lies beyond the fourth plane of Unicode.
_NUM_CODE_POINTS = 0x40000


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after another."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part along the last axis, which the parts must cover; 0 for an empty one."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((*values.shape[:-1], len(bounds) - 1), kind)
    filled = np.diff(bounds) > 0
    totals[..., filled] = np.add.reduceat(
        values, bounds[:-1][filled], axis=-1, dtype=kind
    )
    return totals


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def slice_by_count(count: int, size: int) -> list[slice]:
    """Slices that cover `count` elements, `size` at a time."""
    return [slice(start, start + size) for start in range(0, count, size)]


def slice_by_bytes(texts: pa.Array, limit: int = 1 << 20) -> list[slice]:
    """Slices of whole texts, each within `limit` bytes plus its last text."""
    before = offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    firsts = np.flatnonzero(run_start_mask(before // limit)).tolist()
    return [slice(*ends) for ends in pairwise([*firsts, len(texts)])]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Consecutive parts as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive values. Its high bits are the best mixed."""
    count = max(len(values) - width + 1, 0)
    hashes = np.full(count, width << 32, np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


class WordBatch:
    """The words of several texts, between ASCII white space.

    Text `i` consists of `distinct[indices[bounds[i] : bounds[i + 1]]]`.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten()
        filled = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.filter(filled).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.indices: np.ndarray = encoded.indices.to_numpy()
        self.bounds = offsets(segment_sums(filled, split.offsets.to_numpy()))


class CharClass(IntEnum):
    """Classes of characters. Letters come first, then the marks that continue a word."""

    LOWER = 0
    UPPER = 1
    IDEOGRAPH = 2
    MARK = 3
    DIGIT = 4
    SPACE = 5
    LINE_END = 6
    STOP = 7
    PUNCTUATION = 8
    SYMBOL = 9
    OTHER = 10


_CATEGORY_TO_CHAR_CLASS = {
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
}


def _classify_char(character: str) -> CharClass:
    if character.isalpha():
        if unicodedata.east_asian_width(character) == "W":
            return CharClass.IDEOGRAPH
        return CharClass.UPPER if character.istitle() else CharClass.LOWER
    if character.isspace():
        return CharClass.LINE_END if character == "\n" else CharClass.SPACE
    if character in ".,。，、":
        return CharClass.STOP
    return _CATEGORY_TO_CHAR_CLASS.get(
        unicodedata.category(character)[0], CharClass.OTHER
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    kinds = (_classify_char(chr(code)) for code in range(_NUM_CODE_POINTS))
    lower = (ord(chr(code).lower()[0]) for code in range(_NUM_CODE_POINTS))
    return np.fromiter(kinds, np.uint8), np.fromiter(lower, np.uint32)


class CodePointBatch:
    """The code points of several texts in one array, with a line end after each text."""

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = offsets([len(text) + 1 for text in texts])
        self.kinds = _build_character_tables()[0].take(self.codes, mode="clip")

    def lower(self) -> np.ndarray:
        """The code points in lower case."""
        return _build_character_tables()[1].take(self.codes, mode="clip")

    def of_kind(self, kind: CharClass) -> np.ndarray:
        """Whether each character is of this kind."""
        return self.kinds == kind.value

    def up_to(self, kind: CharClass) -> np.ndarray:
        """Whether each character is of this kind or an earlier one."""
        return self.kinds <= kind.value
