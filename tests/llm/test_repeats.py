import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.bwt import build_lcp_array, find_repeated_windows, build_suffix_array
from landfall.llm.repeats import _find_passages, remove_repeats
from tests.helpers import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_remove_repeats(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if window_counts[content[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(content), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def make_repetitive_corpus():
    passage = generate_text("passage", 110)
    window = generate_text("exact", 200)[:400]
    texts = [
        f"{generate_text(n, 70)} {passage} {generate_text(-n, n)}" for n in range(1, 60)
    ]
    texts += [apply_random_edits(generate_text("near", 1500), n, 12) for n in range(4)]
    texts += [
        f"<{window}>",
        f"[{window}]",
        f"({window[::-1][:399]})",
        f"<{window[::-1][:399]}>",
    ]
    texts += [
        generate_text("halves", 120)[:250],
        generate_text("halves", 120)[250:],
        generate_text("halves", 120),
    ]
    texts += [
        f"{generate_text('own', 90)}|{generate_text('own', 90)}",
        "q" * 400,
        "r" * 401,
        "é" * 300 + "è",
    ]
    texts += [
        (generate_text(period, 99)[:period] * 500)[:size]
        for period, size in [(7, 406), (150, 550)]
    ]
    texts += [
        f"{generate_text(n, 9)} {'ho ' * (100 + 37 * n)}{generate_text(-n, 9)}"
        for n in range(1, 40)
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(400, 1 << 20), (400, 9000), (9, 20_000)]
)
def test_remove_repeats_matches_brute_force(spark, length, shard_bytes):
    rows = make_repetitive_corpus()
    result_df = remove_repeats(documents(spark, rows), length, shard_bytes)
    assert row_multiset(result_df) == row_multiset(
        brute_force_remove_repeats(rows, length)
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 20))
def test_lcp_array_matches_naive_suffix_sort(text, limit):
    symbols = np.array([*text, 0], np.uint16)
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    bwt = symbols[build_suffix_array(symbols, limit) - 1]
    assert build_lcp_array(bwt, limit).tolist() == [0, *expected_lcp, 0]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.text("a \x00", max_size=25), min_size=1, max_size=5), st.integers(1, 8)
)
def test_windows_do_not_cross_passage_boundaries(texts, length):
    passages = [text.encode() for text in texts]
    windows = [p[i : i + length] for p in passages for i in range(len(p) + 1)]
    expected = [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]
    assert find_repeated_windows(passages, length)[0].tolist() == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("ab", min_size=12, max_size=80), st.integers(1, 12), st.data())
def test_duplicate_windows_share_a_repeated_anchor(text, window_size, data):
    passages = _find_passages(
        text.encode(), window_size, data.draw(st.integers(0, window_size // 2))
    ).T.tolist()
    anchors = [
        anchor
        for anchor, _, length in passages
        for _ in range(length - window_size + 1)
    ]
    windows = [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))
    anchor_counts = Counter(anchor for anchor, *_ in passages)
    assert all(
        anchor_counts[a] > 1
        for window, a in zip(windows, anchors)
        if windows.count(window) > 1
    )
