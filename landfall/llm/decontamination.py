"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Items and documents are tokenised both literally and as templates (see `templates`). Sliding windows
over each sequence are hashed and joined. Matches that place an item at the same document offset
form an *alignment*, which counts only if its slot substitutions are one-to-one: a recurring name or
unit type always has the same replacement, and distinct values stay distinct. Literal matching
catches copies with changed capitalisation, which would produce a different template.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.llm import arrays, templates
from landfall.llm.corpus import digest, sanitize_utf8
from landfall.llm.distributed import map_batches, bloom_filter_join
from landfall.llm.templates import SymbolSequence, Slot
from landfall.operators.joins import lookup_join
from landfall.workspace import materialize

_FILTER_WORD_BITS = 20
_SLICE_BYTES = 1 << 19
_WINDOW_JOIN_KEY = ["templated", "width", "hash"]
_PAIR_KEY = ["digest", "item_digest", "n_tokens", "templated"]
_WINDOW_SCHEMA = """
    digest binary, templated boolean, width int, hash bigint, position bigint,
    first_token bigint, end_token bigint, n_tokens bigint,
    slots array<tinyint>, values array<bigint>
"""


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for detecting benchmark contamination.

    An item has leaked if matching windows cover at least `min_tokens` or `min_share` of its tokens.

    Each window has `width` symbols, and a shorter item forms a single window. Items with fewer than
    `min_width` symbols are too generic to indicate a leak and are skipped. A window must contain at
    least `min_fixed` fixed (non-slot) symbols.
    """

    width: int = 8
    min_width: int = 4
    min_fixed: int = 3
    min_tokens: int = 13
    min_share: float = 0.6

    def __post_init__(self) -> None:
        if not 0 < self.min_width <= self.width:
            raise InvalidSettings("min_width must be positive and at most width")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) contained in each document (`doc_id`, `text`).

    Returns `doc_id`, `contaminated`, the sorted `item_ids`, `covered` (the highest coverage of any
    leaked item), and `match_kind`: `reparameterised` if any item was altered, otherwise `literal`,
    or null for clean documents.

    Null and blank texts never match, and an empty benchmark leaves all documents clean. Duplicate
    rows get identical results. An item with a null id still marks a document as contaminated but is
    omitted from `item_ids`. Other columns are ignored.
    """
    rows = docs.select("doc_id", digest("text").alias("digest"))
    return lookup_join(
        rows, _find_contaminated_texts(docs, benchmark, settings), ["digest"], "left"
    ).select(
        "doc_id",
        F.col("covered").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("covered", F.lit(0.0)).alias("covered"),
        "match_kind",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, preserving all columns."""
    rows = docs.select(F.struct("*").alias("row"), digest("text").alias("digest"))
    leaks = _find_contaminated_texts(docs, benchmark, settings).select(
        "digest", "covered"
    )
    return (
        bloom_filter_join(rows, leaks, "digest", "left")
        .filter("covered IS NULL")
        .select("row.*")
    )


def _prepare_texts(df: DataFrame) -> DataFrame:
    return df.select(
        digest("text").alias("digest"), sanitize_utf8("text").alias("text")
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Materialise one row per contaminated text, keyed by `digest`."""
    item_windows = _build_item_windows(_prepare_texts(benchmark).distinct(), settings)
    item_lookup = item_windows.select(
        *_WINDOW_JOIN_KEY,
        F.struct(*item_windows.drop(*_WINDOW_JOIN_KEY).columns).alias("item")
    )
    matches = _compute_coverage(
        _build_document_windows(_prepare_texts(docs), item_windows, settings).join(
            item_lookup, _WINDOW_JOIN_KEY
        )
    )
    ratio = F.col("tokens") / F.col("n_tokens")
    leaks = matches.filter(
        (F.col("tokens") >= settings.min_tokens) | (ratio >= settings.min_share)
    )
    item_ids = benchmark.select(
        digest("text").alias("item_digest"), "item_id"
    ).distinct()
    is_reparameterised = F.bool_or(F.col("tokens") > F.col("literal_tokens"))
    return materialize(
        leaks.join(item_ids, "item_digest")
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(ratio).alias("covered"),
            F.when(is_reparameterised, "reparameterised")
            .otherwise("literal")
            .alias("match_kind"),
        ),
        "leaks",
    )


def _compute_coverage(hits: DataFrame) -> DataFrame:
    """Count the item tokens covered by consistent alignments for each (text, item) pair.

    If a pair's hits are consistent as a whole, every alignment is too, regardless of offset.
    Otherwise, alignments are checked using all text and item positions of each window.
    """
    substitutions = F.arrays_zip(
        F.col("slots").alias("slot"),
        F.col("item.values").alias("old"),
        F.col("values").alias("new"),
    )
    hits = hits.select(
        "digest",
        F.col("item.digest").alias("item_digest"),
        "item.n_tokens",
        "templated",
        "positions",
        "item.places",
        "item.tokens",
        F.filter(substitutions, lambda s: s.slot >= Slot.NAME.value).alias("swaps"),
    )
    pairs = materialize(_merge_hits(hits), "pairs")
    aligned_hits = (
        hits.join(pairs.filter("NOT consistent"), _PAIR_KEY, "left_semi")
        .select(*_PAIR_KEY, "swaps", "positions", F.inline("places"))
        .select(
            *_PAIR_KEY,
            "swaps",
            "position",
            _token_positions(),
            F.explode("positions").alias("found_at")
        )
        .withColumn("shift", F.col("found_at") - F.col("position"))
    )
    return (
        pairs.unionByName(_merge_hits(aligned_hits, "shift"))
        .filter("consistent")
        .groupBy("digest", "item_digest", "n_tokens")
        .agg(
            F.size(_collect_union(F.col("tokens"))).alias("tokens"),
            F.size(_collect_union(F.when(~F.col("templated"), F.col("tokens")))).alias(
                "literal_tokens"
            ),
        )
    )


def _merge_hits(hits: DataFrame, *extra_keys: str) -> DataFrame:
    """Union `tokens` per pair and `extra_keys`; flag one-to-one substitutions as `consistent`."""

    def num_distinct(side: str) -> Column:
        return F.size(
            F.array_distinct(F.transform("swaps", lambda s: F.struct(s.slot, s[side])))
        )

    merged = hits.groupBy(*_PAIR_KEY, *extra_keys).agg(
        _collect_union(F.col("tokens")).alias("tokens"),
        _collect_union(F.col("swaps")).alias("swaps"),
    )
    one_to_one = (num_distinct("old") == F.size("swaps")) & (
        num_distinct("new") == F.size("swaps")
    )
    return merged.select(*_PAIR_KEY, "tokens", one_to_one.alias("consistent"))


def _collect_union(array_col: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _token_positions() -> Column:
    return F.sequence("first_token", F.col("end_token") - 1).alias("tokens")


def _deduplicate_windows(windows: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Materialise one row per distinct window in each text to prevent join fan-out."""
    grouped = windows.groupBy(
        "digest", "n_tokens", *_WINDOW_JOIN_KEY, "slots", "values"
    )
    return materialize(grouped.agg(*agg_exprs), "windows")


def _build_item_windows(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Materialise all item windows with their occurrences (`places`) and covered `tokens`."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[list]:
        for digests, templated, sequence in _tokenize_batch(batch):
            window_widths = np.minimum(np.diff(sequence.bounds), settings.width)
            window_widths = window_widths[arrays.segment_ids(sequence.bounds)]
            for width in range(settings.min_width, settings.width + 1):
                hashes = arrays.window_hashes(sequence.symbols, width)
                starts = np.flatnonzero(window_widths[: len(hashes)] == width)
                yield _build_window_columns(
                    digests, templated, sequence, width, hashes, starts, settings
                )

    occurrences = F.collect_set(F.struct("position", "first_token", "end_token")).alias(
        "places"
    )
    tokens = _collect_union(_token_positions()).alias("tokens")
    return _deduplicate_windows(
        map_batches(items, extract_windows, _WINDOW_SCHEMA), occurrences, tokens
    )


def _build_document_windows(
    texts: DataFrame, item_windows: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Build document windows, pruned by a fixed-size Bloom filter of the item window hashes."""
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]

    def compute_masks(batch: pa.RecordBatch) -> Iterator[list]:
        yield list(_bloom_filter_bits(batch["hash"].to_numpy().view(np.uint64)))

    masks = map_batches(
        item_windows.select("hash"), compute_masks, "word bigint, mask bigint"
    )
    merged_masks = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bitset = np.zeros(1 << _FILTER_WORD_BITS, np.int64)
    bitset[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    bloom_filter = texts.sparkSession.sparkContext.broadcast(bitset)

    def extract_windows(batch: pa.RecordBatch) -> Iterator[list]:
        for digests, templated, sequence in _tokenize_batch(batch):
            for width in widths:
                hashes = arrays.window_hashes(sequence.symbols, width)
                word_index, mask = _bloom_filter_bits(hashes)
                starts = np.flatnonzero(bloom_filter.value[word_index] & mask == mask)
                yield _build_window_columns(
                    digests, templated, sequence, width, hashes, starts, settings
                )

    positions = F.collect_set("position").alias("positions")
    return _deduplicate_windows(
        map_batches(texts, extract_windows, _WINDOW_SCHEMA), positions
    )


def _bloom_filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter word index and the mask of its two bits in that word."""
    high_bits = (hashes >> 64 - _FILTER_WORD_BITS - 12).view(np.int64)
    return high_bits >> 12, 1 << (high_bits & 63) | 1 << (high_bits >> 6 & 63)


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, bool, SymbolSequence]]:
    for chunk in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
        literal, template = templates.read(batch["text"][chunk].to_pylist())
        yield batch["digest"][chunk], False, literal
        yield batch["digest"][chunk], True, template


def _build_window_columns(
    digests: pa.Array,
    templated: bool,
    sequence: SymbolSequence,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
    settings: LeakSettings,
) -> list:
    """Build the `_WINDOW_SCHEMA` columns for the windows at `starts`.

    Windows that cross a text boundary or have fewer than `min_fixed` fixed symbols are dropped.
    """
    text_idx = np.searchsorted(sequence.bounds, starts, "right") - 1
    symbol_idx = starts[:, None] + np.arange(width)
    has_min_fixed = (sequence.slots[symbol_idx] == Slot.FIXED).sum(
        axis=1
    ) >= settings.min_fixed
    valid = has_min_fixed & (starts + width <= sequence.bounds[text_idx + 1])
    text_idx = text_idx[valid]
    starts = starts[valid]
    symbol_idx = symbol_idx[valid].ravel()
    token_bounds = sequence.tokens[sequence.bounds]
    list_bounds = np.arange(len(starts) + 1) * width
    return [
        digests.take(text_idx),
        np.full(len(starts), templated),
        np.full(len(starts), width),
        hashes[starts].view(np.int64),
        starts - sequence.bounds[text_idx],
        sequence.tokens[starts] - token_bounds[text_idx],
        sequence.tokens[starts + width] - token_bounds[text_idx],
        np.diff(token_bounds)[text_idx],
        arrays.to_list_array(sequence.slots[symbol_idx], list_bounds),
        arrays.to_list_array(sequence.values[symbol_idx].view(np.int64), list_bounds),
    ]
