"""A bit-packed file format that stores token ids at the minimum bit width for their vocabulary.

    block ... block | block table | document table | trailer

Each block holds the token ids of whole documents, least significant bit first, padded to a multiple
of eight ids. The block table stores each block's token and byte offsets, and the document table
stores each document's id and token offset. Both end with a sentinel row. All numbers are
little-endian. Groups of eight ids are byte-aligned, which allows random access to any token range.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import offsets

_MAGIC = b"PACKIDS1"
_TRAILER = struct.Struct("<QQQ8s")
_BLOCK_DTYPE = np.dtype([("token", "<i8"), ("byte", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("token", "<i8"), ("id", "<i8"), ("no_id", "?")])
_GROUP_SIZE = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in the vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into `bits` bits each (1 to 32), zero-padding to a multiple of eight ids."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Decode the output of `pack` into token ids, including any padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    groups = np.empty((len(packed), _GROUP_SIZE), "<u4")
    for lane in range(_GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = np.zeros(len(packed), np.uint64)
        for byte in range((shift + bits + 7) // 8):
            shifted |= packed[:, first_byte + byte].astype(np.uint64) << 8 * byte
        groups[:, lane] = shifted >> shift & (1 << bits) - 1
    return groups.ravel()


def write_packed(
    sink: pa.NativeFile,
    blocks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bits: int,
) -> tuple[int, int]:
    """Write blocks of (document ids, lengths, tokens) and return the document and token counts."""
    block_entries = []
    doc_entries = []
    token_pos = 0
    byte_pos = 0
    for doc_ids, lengths, ids in blocks:
        entries = np.empty(len(lengths), _DOCUMENT_DTYPE)
        entries["token"] = token_pos + offsets(lengths)[:-1]
        entries["id"], entries["no_id"] = doc_ids.fill_null(0), doc_ids.is_null()
        doc_entries.append(entries)
        block_entries.append((token_pos, byte_pos))
        token_pos = token_pos + len(ids)
        byte_pos = byte_pos + sink.write(pack(ids, bits))
    block_table = np.array([*block_entries, (token_pos, byte_pos)], _BLOCK_DTYPE)
    doc_table = np.concatenate(
        [*doc_entries, np.array([(token_pos, 0, True)], _DOCUMENT_DTYPE)]
    )
    sink.write(block_table.tobytes() + doc_table.tobytes())
    sink.write(_TRAILER.pack(bits, len(block_table), len(doc_table), _MAGIC))
    return len(doc_table) - 1, token_pos


class PackedFile:
    """Random-access file reader. Document `i` has id `doc_ids[i]` and token offset `starts[i]`."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = max(source.size() - _TRAILER.size, 0)
        trailer = source.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, num_block_entries, num_doc_entries, _ = _TRAILER.unpack(trailer)
        block_table_size = num_block_entries * _BLOCK_DTYPE.itemsize
        tables_size = block_table_size + num_doc_entries * _DOCUMENT_DTYPE.itemsize
        tables = source.read_at(tables_size, trailer_offset - tables_size)
        self._blocks = np.frombuffer(tables[:block_table_size], _BLOCK_DTYPE)
        entries = np.frombuffer(tables[block_table_size:], _DOCUMENT_DTYPE)
        self.starts = entries["token"].copy()
        self.doc_ids = pa.array(
            entries["id"][:-1].copy(), mask=entries["no_id"][:-1].copy()
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(
                f"tokens {start} to {end} are not among the file's {self.starts[-1]}"
            )
        chunks = [np.zeros(0, "<u4")]
        while start < end:
            block = np.searchsorted(self._blocks["token"], start, "right") - 1
            (block_start, byte_pos), (block_end, _) = self._blocks[
                block : block + 2
            ].tolist()
            group, num_skipped = divmod(start - block_start, _GROUP_SIZE)
            num_tokens = min(end, block_end) - start
            num_bytes = -(-(num_skipped + num_tokens) // _GROUP_SIZE) * self.bits
            data = self._source.read_at(num_bytes, byte_pos + group * self.bits)
            chunks.append(
                unpack(data, self.bits)[num_skipped : num_skipped + num_tokens]
            )
            start += num_tokens
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at `index`."""
        return self.tokens(*self.starts[index : index + 2].tolist())
