"""Encode texts as token ids using a pretrained tokenizer from the `tokenizers` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from landfall.errors import InvalidSettings
from landfall.llm import arrays

_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 4096
_WORDS_PER_TEXT = 64
_SEPARATOR = "\x01"
_SAMPLE_TEXT = " It's  one\tof THE\n\n3 (odd) cafés. "


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    slice_bytes = 1 << 20

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def vocabulary_size(self) -> int:
        """Return the highest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


class WordEncoder(TextEncoder):
    """Encodes word by word, producing the same ids as `TextEncoder` several times faster.

    Requires a tokenizer that discards whitespace. Each distinct word is tokenised once and cached,
    as long as the cache fits in `_MEMORY_BYTES`.
    """

    slice_bytes = 1 << 22

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._separator, _ = self._encode_each([_SEPARATOR])
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        (full_text_ids, _), (per_word_ids, _) = self._encode_each(
            [_SAMPLE_TEXT]
        ), self._encode_each(_SAMPLE_TEXT.split())
        if not np.array_equal(full_text_ids, per_word_ids):
            raise InvalidSettings(
                "this tokenizer keeps white space, so it cannot go word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.WordBatch(texts.cast(pa.large_string()))
        batch_idx = pc.index_in(self._words, words.distinct)
        cache_idx = np.full(len(words.distinct), -1)
        cache_idx[batch_idx.drop_null()] = pc.indices_nonzero(batch_idx.is_valid())
        new_words = words.distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        per_word_ids = ids.take(cache_idx).take(words.indices)
        return per_word_ids.flatten().to_numpy(), np.diff(
            per_word_ids.offsets.to_numpy()[words.bounds]
        )

    def _encode_words(self, word_array: pa.Array) -> pa.ListArray:
        words = word_array.to_numpy(zero_copy_only=False).tolist()
        chunks = arrays.slice_by_count(len(words), _WORDS_PER_CALL)
        return pa.concat_arrays(
            [self._ids[:0], *(self._encode_joined(words[c]) for c in chunks)]
        )

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode words in bulk by joining them with a separator and splitting the ids on it.

        Falls back to encoding each word individually if a word contains the separator token.
        """
        chunks = arrays.slice_by_count(len(words), _WORDS_PER_TEXT)
        ids, _ = self._encode_each(
            [f" {_SEPARATOR} ".join([*words[chunk], ""]) for chunk in chunks]
        )
        separator_idx = np.flatnonzero(np.isin(ids, self._separator))
        if len(separator_idx) == len(words):
            ids = np.delete(ids, separator_idx)
            lengths = np.diff(separator_idx, prepend=-1) - 1
        else:
            ids, lengths = self._encode_each(words)
        return arrays.to_list_array(ids, arrays.offsets(lengths))
