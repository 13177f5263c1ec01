import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall import InvalidSettings
from landfall.llm import encoding
from landfall.llm.bitpacking import (
    PackedFile,
    min_bit_width,
    pack,
    unpack,
    write_packed,
)
from landfall.llm.corpus import get_tokenizer_path
from landfall.llm.token_files import (
    TokenSettings,
    read_manifest,
    read_tokens,
    write_tokens,
)
from tests.helpers import row_multiset
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

WORDS = get_tokenizer_path("word_bpe_49k.json")
BYTES = get_tokenizer_path("byte_bpe_50k.json")


def encode_sequentially(rows, config):
    def sort_key(row):
        return row[0] is None, row[0], hashlib.sha256((row[1] or "").encode()).digest()

    tokenizer = Tokenizer.from_file(config.tokenizer)
    offset = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            config.end_id,
        ]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize(
    ("chosen", "bits"),
    [
        (TokenSettings(WORDS, 2, by_word=True), 16),
        (TokenSettings(BYTES, 70_000, block_tokens=100, file_tokens=1000), 17),
    ],
)
def test_round_trip_matches_tokenizer_output(spark, tmp_path, chosen, bits):
    rows = [
        *((n * 37 % 200, generate_text(n, n, "abcDEÉ.,'s1")) for n in range(200)),
        *EDGE_CASE_ROWS,
    ]
    folder = tmp_path / "token files [1] 100%"
    write_tokens(documents(spark, rows), str(folder), chosen)
    (folder / "0000000000-000000-lost.tokens").write_bytes(
        b"made up: what a lost task left"
    )
    tokens_df = read_tokens(spark, str(folder)).drop("file")
    assert row_multiset(tokens_df) == row_multiset(encode_sequentially(rows, chosen))

    for entry in read_manifest(spark, str(folder)).collect():
        with pa.OSFile(str(folder / entry.file)) as source:
            assert PackedFile(source).bits == bits
            assert source.size() < entry.tokens * bits / 8 + 50 * entry.documents + 100


def test_duplicate_rows_are_distributed_across_write_tasks(spark, tmp_path):
    rows = [(1, "first"), *[(5, "over and over")] * 4000, (9, "last")]
    folder = str(tmp_path / "tokens")
    config = TokenSettings(WORDS, 2)
    write_tokens(documents(spark, rows), folder, config)
    assert row_multiset(read_tokens(spark, folder).drop("file")) == row_multiset(
        encode_sequentially(rows, config)
    )
    assert read_manifest(spark, folder).filter("documents > 1000").isEmpty()


def test_empty_input_writes_empty_output_and_rejects_overwrite(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path / "tokens"), TokenSettings(WORDS, 2))
    write_tokens(*args)
    assert read_tokens(spark, args[1]).isEmpty()
    with pytest.raises(InvalidSettings):
        write_tokens(*args)


@pytest.mark.parametrize("memory", [200, 1 << 20])
def test_word_encoder_matches_text_encoder(monkeypatch, memory):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", memory)
    tokenizer_json = Tokenizer.from_file(WORDS).to_str()
    word_encoder = encoding.WordEncoder(tokenizer_json)
    text_encoder = encoding.TextEncoder(tokenizer_json)
    fragments = [
        *"aBsΣİé.,'1 \t\n\x0b\x00\x01\x1c\x85\xa0́ 東🛰",
        "<|endoftext|>",
        "'LL",
    ]

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_encodings_match(texts):
        for actual, expected in zip(
            word_encoder.encode(pa.array(texts)), text_encoder.encode(pa.array(texts))
        ):
            assert actual.tolist() == expected.tolist()

    assert_encodings_match()


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(InvalidSettings):
        encoding.WordEncoder(Tokenizer.from_file(BYTES).to_str())


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=30))
def test_bit_packing_stores_ids_contiguously(bits, values):
    ids = [value % 2**bits for value in values]
    packed = pack(np.array(ids, np.uint32), bits)
    assert int.from_bytes(packed, "little") == sum(
        token_id << n * bits for n, token_id in enumerate(ids)
    )
    assert unpack(packed, bits)[: len(ids)].tolist() == ids


def test_packed_file_supports_random_access():
    ids = np.arange(30, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    blocks = [
        (pa.array([7, None]), np.array([4, 9]), ids[:13]),
        (pa.array([8]), [17], ids[13:]),
    ]
    assert write_packed(sink, blocks, bits=5) == (3, 30)
    content = sink.getvalue()
    packed = PackedFile(pa.BufferReader(content))
    assert packed.doc_ids.to_pylist() == [7, None, 8]
    assert packed.document(1).tolist() == list(range(4, 13))
    for start in range(31):
        assert all(
            packed.tokens(start, end).tolist() == [*range(start, end)]
            for end in range(start, 31)
        )
    with pytest.raises(ValueError):
        PackedFile(pa.BufferReader(content[:-1]))


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [min_bit_width(size) for size in (1, 2, 32_000, 65_536, 65_537)] == [
        1,
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)
