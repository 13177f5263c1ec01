"""Exact substring deduplication: remove long repeated strings using per-shard suffix arrays.

A *window* is a substring of the minimum length. Identical windows must land in the same shard, so
each is keyed by its *anchor* (minimizer), the smallest hash among its substrings of about half that
length. Consecutive windows usually share an anchor, and together form a *passage*.

A passage with a unique anchor contains no duplicates and is never shuffled. The rest are
partitioned by anchor and searched with `bwt.find_repeated_windows`. If a skewed anchor has too many
passages for one shard, they are processed recursively with longer anchors. Recursion ends at the
latest when an anchor spans a whole window, because identical texts are searched only once.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.llm import arrays
from landfall.llm.bwt import find_repeated_windows
from landfall.llm.corpus import digest
from landfall.llm.distributed import (
    Batches,
    map_batches,
    map_partitions,
    bloom_filter_join,
    split_by_bloom_filter,
)
from landfall.operators.joins import lookup_join
from landfall.session import parallelism
from landfall.workspace import materialize

_WINDOWS_PER_BATCH = 4096
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "spans array<struct<start:bigint, end:bigint>>"
_PASSAGE_FIELDS = ("anchor", "start", "length")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove from each `text` every substring of at least `min_bytes` that also occurs elsewhere.

    Texts are compared as UTF-8 bytes, with null treated as empty. Occurrences may be in the same
    document and may overlap, but never cross document boundaries. All occurrences are removed,
    based only on the original input.

    Returns each row's `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`)
    and the `kept` bytes, which may be cut mid-character. Duplicate rows count as repeats of each
    other. Ids are only passed through, and other columns are ignored. Task memory is bounded at
    about 150 times `shard_bytes`, which does not affect the result.
    """
    if min_bytes < 1:
        raise InvalidSettings("min_bytes must be positive")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        digest("text").alias("digest"),
        F.coalesce("text", F.lit("")).cast("binary").alias("content"),
    )
    texts_with_counts = texts.select("digest", "content", F.lit(1).alias("copies"))
    spans = _find_repeated_spans(
        texts_with_counts, min_bytes, min_bytes // 2, shard_bytes
    )
    return map_batches(
        bloom_filter_join(texts, spans, "digest", "left"),
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, {_SPANS_SCHEMA}, kept binary",
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Materialize the `digest` and maximal `spans` of each text that has a repeated window.

    Each row represents `copies` identical texts. Anchors are `slack` bytes shorter than a window.
    """
    passage_index = _index_passages(
        texts.filter(F.length("content") >= window_size), window_size, slack
    )
    full_text_spans = passage_index.filter(F.col("copies") > 1).select(
        "digest", F.lit(0).alias("start"), F.col("size").alias("end")
    )
    passages = _shared_passages(texts, passage_index)
    is_skewed = (F.col("anchor_bytes") > shard_bytes) & F.lit(slack > 0)
    matches = full_text_spans.union(
        _search_passages(passages.filter(~is_skewed), window_size, shard_bytes)
    )

    skewed = passages.filter(is_skewed).select(
        F.struct("digest", "start").alias("origin"),
        digest("content").alias("digest"),
        "content",
    )
    if not skewed.isEmpty():
        distinct = skewed.groupBy("digest", "content").agg(F.count("*").alias("copies"))
        passage_spans = _find_repeated_spans(
            materialize(distinct, "passages"), window_size, slack // 8, shard_bytes
        )
        with_origin = lookup_join(skewed.drop("content"), passage_spans, ["digest"])
        text_offsets = (
            F.col("origin.start") + F.col(name) for name in ("start", "end")
        )
        spans = with_origin.select("origin", F.inline("spans")).select(
            "origin.digest", *text_offsets
        )
        matches = matches.union(spans)

    ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    ranges_by_text = matches.groupBy("digest").agg(ranges)
    return materialize(
        map_batches(ranges_by_text, _merge_ranges, f"digest binary, {_SPANS_SCHEMA}"),
        "spans",
    )


def _index_passages(texts: DataFrame, window_size: int, slack: int) -> DataFrame:
    """Build an index of each distinct text's `copies`, `size` and the positions of its `passages`."""

    def index_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in arrays.slice_by_bytes(batch["content"]):
            contents = batch["content"][chunk]
            passages_by_text = [
                _find_passages(content, window_size, slack)
                for content in contents.to_pylist()
            ]
            structs = pa.StructArray.from_arrays(
                list(np.hstack(passages_by_text)), _PASSAGE_FIELDS
            )
            bounds = arrays.offsets(
                [passages.shape[1] for passages in passages_by_text]
            )
            passthrough_columns = batch.select(["digest", "copies"])[chunk].columns
            yield [
                *passthrough_columns,
                pc.binary_length(contents),
                arrays.to_list_array(structs, bounds),
            ]

    schema = """
        digest binary, copies bigint, size bigint,
        passages array<struct<anchor:bigint, start:int, length:int>>
    """
    return materialize(
        map_batches(texts, index_batch, schema)
        .groupBy("digest", "size")
        .agg(F.sum("copies").alias("copies"), F.first("passages").alias("passages")),
        "outlines",
    )


@cache
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _find_passages(content: bytes, window_size: int, slack: int) -> np.ndarray:
    """Return a text's passages as an array with one row per field in `_PASSAGE_FIELDS`."""
    data = np.frombuffer(content, np.uint8)
    anchor_size = window_size - slack
    powers, inverse_powers = _hash_powers(_WINDOWS_PER_BATCH + window_size)
    passages = []
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        block = data[offset : offset + _WINDOWS_PER_BATCH + window_size - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[1 : len(prefix_sums)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
        ) * inverse_powers[: len(prefix_sums) - anchor_size]
        anchors, lookahead = hashes, 0
        while lookahead < slack:
            step = min(lookahead + 1, slack - lookahead)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            lookahead = lookahead + step
        is_start = arrays.run_start_mask(anchors)
        recurrences = (
            np.flatnonzero(~is_start[1:] & (hashes[: len(anchors) - 1] == anchors[1:]))
            + 1
        )
        if len(recurrences):
            is_start[
                _periodic_split_points(
                    recurrences, np.cumsum(is_start)[recurrences], window_size
                )
            ] = True
        starts = np.flatnonzero(is_start)
        lengths = np.append(starts[1:], len(anchors)) - starts + window_size - 1
        passages.append(
            np.array([anchors[starts].view(np.int64), starts + offset, lengths])
        )
    return np.hstack(passages)


def _periodic_split_points(
    recurrences: np.ndarray, passage_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the positions at which to split periodic passages.

    `recurrences` are the windows where one occurrence of the anchor slides out but another remains.
    Only such passages can contain internal repeats, and splitting one makes its anchor non-unique.
    Splits are a whole number of periods apart, so the segments between are short and identical.
    """
    is_first = arrays.run_start_mask(passage_ids)
    indices = np.arange(len(recurrences))
    index_in_passage = indices - np.maximum.accumulate(indices * is_first)
    periods_per_split = np.maximum(window_size // np.diff(recurrences, prepend=-1), 1)
    return recurrences[
        (index_in_passage % periods_per_split == 0) | np.roll(is_first, -1)
    ]


def _shared_passages(texts: DataFrame, passage_index: DataFrame) -> DataFrame:
    """Extract and materialize the passages whose anchor occurs more than once."""
    positions = passage_index.select("digest", F.inline("passages"))
    anchor_stats = positions.groupBy("anchor").agg(
        F.count("*").alias("passages"), F.sum("length").alias("anchor_bytes")
    )
    shared_anchors = materialize(
        anchor_stats.filter(F.col("passages") > 1).drop("passages"), "anchors"
    )
    shared_positions = materialize(
        bloom_filter_join(positions, shared_anchors, "anchor")
        .groupBy("digest")
        .agg(
            F.collect_list(F.struct("start", "length", "anchor", "anchor_bytes")).alias(
                "wanted"
            )
        ),
        "wanted",
    )
    candidate_texts, _ = split_by_bloom_filter(texts, shared_positions, "digest")
    matched_texts = candidate_texts.dropDuplicates(["digest"]).join(
        shared_positions, "digest"
    )
    schema = "digest binary, start bigint, anchor bigint, anchor_bytes bigint, content binary"
    return materialize(
        map_batches(matched_texts, _extract_passages, schema), "passages"
    )


def _extract_passages(batch: pa.RecordBatch) -> Iterator[list]:
    contents = [memoryview(content.as_buffer()) for content in batch["content"]]
    row_indices = pc.list_parent_indices(batch["wanted"])
    positions = batch["wanted"].flatten()
    for chunk in arrays.slice_by_count(len(row_indices), 8192):
        starts, lengths, *anchor_columns = positions[chunk].flatten()
        ranges = zip(
            *(
                column.to_numpy().tolist()
                for column in (row_indices[chunk], starts, lengths)
            )
        )
        passages = [
            bytes(contents[row][start : start + length])
            for row, start, length in ranges
        ]
        yield [
            batch["digest"].take(row_indices[chunk]),
            starts,
            *anchor_columns,
            passages,
        ]


def _search_passages(
    passages: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for shard in _iter_shards(batches, shard_bytes):
            yield from _search_shard(shard, window_size)

    partitioned = passages.repartition(parallelism(passages.sparkSession), "anchor")
    schema = "digest binary, start bigint, end bigint"
    return map_partitions(
        partitioned.sortWithinPartitions("anchor"), search_partition, schema
    )


def _iter_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch passages sorted by anchor into shards, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(arrays.run_start_mask(rows["anchor"].to_numpy()))
        byte_offsets = arrays.offsets(pc.binary_length(rows["content"]).to_numpy())[
            anchor_starts
        ]
        shard_starts = anchor_starts[
            arrays.run_start_mask(byte_offsets // shard_bytes)
        ].tolist()
        yield from (
            rows[start:end] for start, end in zip(shard_starts, shard_starts[1:])
        )
        pending = [rows[shard_starts[-1] :]]
    yield from pending


def _search_shard(shard: pa.RecordBatch, window_size: int) -> Batches:
    """Yield the repeated ranges in a shard.

    Duplicate passages match in full. One copy is still searched to find matches in other passages.
    """
    contents = shard["content"]
    anchors = shard["anchor"].to_numpy()
    content_ids = contents.dictionary_encode().indices.to_numpy()
    is_duplicate = np.bincount(content_ids)[content_ids] > 1
    duplicates = shard.filter(is_duplicate)
    yield _to_text_ranges(
        duplicates, 0, pc.binary_length(duplicates["content"]).to_numpy()
    )

    is_first = arrays.run_start_mask(np.maximum.accumulate(content_ids))
    candidates = shard.filter(is_first & np.isin(anchors, anchors[~is_duplicate]))
    if len(candidates):
        is_repeated, bounds = find_repeated_windows(
            candidates["content"].to_pylist(), window_size
        )
        starts, ends = arrays.find_true_runs(is_repeated)
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        first_window = starts - bounds[row_indices]
        last_window = ends - 1 - bounds[row_indices]
        yield _to_text_ranges(
            candidates.take(row_indices), first_window, last_window + window_size
        )


def _to_text_ranges(
    passages: pa.RecordBatch, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert one range per passage from passage offsets to offsets in the source text."""
    passage_offsets = passages["start"].to_numpy()
    columns = [passages["digest"], passage_offsets + starts, passage_offsets + ends]
    return pa.record_batch(columns, ["digest", "start", "end"])


def _remove_spans(batch: pa.RecordBatch) -> Iterator[list]:
    for chunk in arrays.slice_by_bytes(batch["content"]):
        rows = batch[chunk]
        spans = [row_spans or [] for row_spans in rows["spans"].to_pylist()]
        kept_bytes = list(map(_bytes_outside_spans, rows["content"].to_pylist(), spans))
        yield [rows["doc_id"], pc.binary_length(rows["content"]), spans, kept_bytes]


def _merge_ranges(batch: pa.RecordBatch) -> Iterator[list]:
    yield [
        batch["digest"],
        [_merge_sorted_ranges(ranges.as_py()) for ranges in batch["ranges"]],
    ]


def _merge_sorted_ranges(ranges: list[dict[str, int]]) -> list[dict[str, int]]:
    """Merge sorted ranges that overlap or are adjacent."""
    spans = []
    for span in ranges:
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(span)
    return spans


def _bytes_outside_spans(content: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(content)]
    return b"".join(content[start:end] for start, end in zip(starts, ends))
