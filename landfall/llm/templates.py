"""Tokenise texts and convert them to templates, replacing variable tokens with typed slots.

"Tom ran 3.5 km" and "Mary Ann ran twelve miles" both have the template `NAME ran NUMBER UNIT`.
Case, punctuation and spacing are ignored. Digits, signs and capitalised names are recognised in
any language; the word lists are English.
"""

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm import arrays
from landfall.llm.arrays import CodePointBatch, CharClass


class Slot(IntEnum):
    """The slot type of a token in a template. `FIXED` tokens are kept as literals."""

    FIXED = 0
    NUMBER = 1
    PRONOUN = 2
    NAME = 3
    UNIT = 4


# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
"""
# Gendered pronouns, which may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself"
# Units grouped by dimension. Each also matches with a trailing "s".
UNITS = {
    "length": """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer
                 kilometre inch inches ft foot feet yd yard mile""",
    "mass": "mg g kg milligram gram kilogram ton tonne oz ounce lb pound",
    "volume": "ml l milliliter millilitre liter litre cup pint quart gallon",
    "time": "sec second min minute hr hour day week month year decade",
    "speed": "mph kph knot",
    "money": "$ € £ ¥ ₹ cent dollar euro yen rupee usd eur",
    "share": "% percent",
    "degree": "° degree",
}
UNIT_SIGNS = "$€£¥₹%°"
# Common sentence openers, which are often capitalised but are not names.
COMMON_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how i if in is it let of on so suppose that the then there these they this to we what
    when where which while who why with you
"""
# Separators allowed between the tokens of a single name or number.
_JOINERS = {Slot.NAME: " -", Slot.NUMBER: " -.,/:"}

_NOTHING, _LETTERS, _DIGITS, _ALONE = range(4)
_TOKEN_OF_KIND = np.full(len(CharClass), _NOTHING, np.uint8)
_TOKEN_OF_KIND[[CharClass.LOWER, CharClass.UPPER, CharClass.MARK]] = _LETTERS
_TOKEN_OF_KIND[[CharClass.DIGIT, CharClass.IDEOGRAPH]] = _DIGITS, _ALONE


class SymbolSequence(NamedTuple):
    """A batch of texts flattened into one symbol sequence, with text `i` starting at `bounds[i]`.

    Symbol `j` spans the tokens from `tokens[j]` up to `tokens[j + 1]`. It has a slot type and a
    value: the hash of a word or name, or the dimension of a unit.
    """

    symbols: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray


def read(texts: list[str]) -> tuple[SymbolSequence, SymbolSequence]:
    """Tokenise the texts and return their literal and template symbol sequences."""
    characters = CodePointBatch([unicodedata.normalize("NFKC", text) for text in texts])
    starts, lengths, tokens = _tokenise(characters)
    hashes = arrays.hash_strings(tokens.dictionary)[tokens.indices.to_numpy()]
    bounds = np.searchsorted(starts, characters.bounds)
    fixed_slots = np.zeros(len(starts), np.int8)
    literal = SymbolSequence(
        hashes, fixed_slots, hashes, np.arange(len(starts) + 1), bounds
    )

    slots, values = fixed_slots.copy(), hashes.copy()
    slots[characters.of_kind(CharClass.DIGIT)[starts]] = Slot.NUMBER
    slots[characters.of_kind(CharClass.UPPER)[starts]] = Slot.NAME
    words, word_slots, word_values = _build_lexicon()
    word_idx = (
        pc.index_in(tokens.dictionary, words)
        .fill_null(-1)
        .take(tokens.indices)
        .to_numpy()
    )
    matched = np.flatnonzero(word_idx >= 0)
    slots[matched], values[matched] = (
        word_slots[word_idx[matched]],
        word_values[word_idx[matched]],
    )

    is_start = np.ones(len(starts) + 1, bool)
    for slot, joiners in _JOINERS.items():
        candidates = (
            np.flatnonzero((slots[1:] == slot.value) & (slots[:-1] == slot.value)) + 1
        )
        is_adjacent = (
            starts[candidates] == starts[candidates - 1] + lengths[candidates - 1] + 1
        )
        has_joiner = np.isin(
            characters.codes[starts[candidates] - 1], list(map(ord, joiners))
        )
        is_start[candidates[is_adjacent & has_joiner]] = False
    offsets = np.flatnonzero(is_start)
    slots = slots[offsets[:-1]]
    values = np.add.reduceat(values, offsets[:-1])
    symbols = np.where(slots == Slot.FIXED.value, values, slots.astype(np.uint64))
    return literal, SymbolSequence(
        symbols, slots, values, offsets, np.searchsorted(offsets, bounds)
    )


def _tokenise(
    characters: CodePointBatch,
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Split text into letter runs, digit runs, single ideographs and unit signs next to numbers."""
    classes = _TOKEN_OF_KIND[characters.kinds]
    signs = np.flatnonzero(~characters.up_to(CharClass.STOP))
    signs = signs[np.isin(characters.codes[signs], list(map(ord, UNIT_SIGNS)))]
    for side in (-1, 1):
        nearest, second_nearest = (
            characters.kinds.take(signs + side * n, mode="clip") for n in (1, 2)
        )
        near_digit = (nearest == CharClass.DIGIT) | (nearest == CharClass.SPACE) & (
            second_nearest == CharClass.DIGIT
        )
        classes[signs[near_digit]] = _ALONE
    in_token = classes != _NOTHING
    is_start = in_token & (arrays.run_start_mask(classes) | (classes == _ALONE))
    content = characters.lower()[in_token]
    bounds = np.append(np.flatnonzero(is_start[in_token]), len(content))
    buffers = [None, pa.py_buffer(bounds * content.itemsize), pa.py_buffer(content)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return np.flatnonzero(is_start), np.diff(bounds), tokens.dictionary_encode()


@cache
def _build_lexicon() -> tuple[pa.Array, np.ndarray, np.ndarray]:
    slot_words = {
        Slot.FIXED: COMMON_OPENERS,
        Slot.NUMBER: NUMBER_WORDS,
        Slot.PRONOUN: PRONOUNS,
    }
    entries = {
        word: (slot, None)
        for slot, words in slot_words.items()
        for word in words.split()
    }
    for dimension, units in enumerate(UNITS.values(), start=1):
        for unit in units.split():
            entries[unit] = entries[f"{unit}s"] = (Slot.UNIT, dimension)
    words = pa.array([word.encode("utf-32-le") for word in entries], pa.large_binary())
    slots, dimensions = zip(*entries.values())
    values = [
        dim or word_hash
        for dim, word_hash in zip(dimensions, arrays.hash_strings(words))
    ]
    return words, np.array(slots, np.int8), np.array(values, np.uint64)
