"""Exact Jaccard self-join of documents on their word shingles, using count-vector R-trees.

A single tree over the whole corpus would not fit in a task, and its upper bounding boxes would
prune nothing. Documents are therefore first partitioned into overlapping *cells*, such that every
similar pair shares at least one cell:

1. Prefix filtering: shingles are ordered globally by ascending frequency. Two similar sets must
   then share several of their leading shingles, called their *prefix keys*.
2. Partitioning: a key shared by several documents of similar size maps to the cell of the smallest
   node id among them. Each document is assigned to the cells of its keys; most have none. Large
   cells are split into tiles that are compared pairwise, unless all their documents share an
   earlier cell or belong to one clique (see `crowds`).
3. Verification: in each cell, R-trees find candidate pairs with a high enough overlap bound, which
   are verified on their full sets. A pair that shares several cells is counted only in the first.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.llm import arrays
from landfall.llm.corpus import digest, sanitize_utf8
from landfall.llm.crowds import (
    summarize_clique_links,
    find_cliques,
    empty_cliques,
    assign_tile,
    tiles_to_compare,
)
from landfall.llm.distributed import (
    map_batches,
    limit_arrow_batch_size,
    bloom_filter_join,
    split_by_bloom_filter,
    sum_over_partitions,
)
from landfall.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    assign_components,
    summarise_links,
)
from landfall.llm.rtree import CountVectorTree, meets_jaccard_threshold
from landfall.operators.joins import lookup_join
from landfall.workspace import materialize

_SETS_PER_TILE = 512
_TOKENS_PER_BITSET = 1 << 14


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard self-join.

    Documents are linked if their sets of `width`-word shingles are at least `percent` similar.
    The other two settings affect only performance. Shingle frequency is estimated with
    `2 ** rarity_bits` counters, which are broadcast. A tile holds about `tile_shingles` shingles.
    """

    width: int = 5
    percent: int = 80
    rarity_bits: int = 20
    tile_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise InvalidSettings(
                "width must be positive, and percent between 1 and 100"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap, and hence minimum size, needed to match a set of `size`."""
        return -(-size * self.percent // 100)


def find_jaccard_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row. `n_links` is
    the number of other rows linked directly, and `component_id` is the smallest id in the component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    has one shingle; a null or blank text has none and is never linked.

    Each row is a separate document: duplicate rows are linked, but sharing an id does not create a
    link. Null ids are skipped when choosing `component_id`. Other columns are ignored.
    """
    digests = docs.select("doc_id", digest("text").alias("digest"))
    return lookup_join(
        digests, _label_components(docs, settings, count_links=True), ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_jaccard_groups`.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the row.
    """
    linked = _label_components(docs, settings, count_links=False).filter(
        F.col("n_links") > 0
    )
    groups = materialize(linked.select("digest", "component", "component_id"), "groups")
    hashed = docs.select(F.struct("*").alias("row"), digest("text").alias("digest"))
    candidates, unmatched = split_by_bloom_filter(hashed, groups, "digest")
    labelled = lookup_join(candidates, groups, ["digest"], "left")
    has_group = F.col("component").isNotNull()
    representatives = (
        labelled.filter(
            has_group & F.col("row.doc_id").eqNullSafe(F.col("component_id"))
        )
        .groupBy("component")
        .agg(F.min_by("row", digest(F.to_json("row"))).alias("row"))
    )
    singletons = unmatched.select("row").union(
        labelled.filter(~has_group).select("row")
    )
    return singletons.union(representatives.select("row")).select("row.*")


def _label_components(
    docs: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Label each node (distinct text) with its connected component.

    If `count_links` is false, `n_links` only indicates whether the node has any links.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        digest("text").alias("digest"),
        sanitize_utf8("text").alias("text"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        keyed_nodes = deduplicate_by_digest(_with_prefix_keys(texts, settings))
    nodes = keyed_nodes.drop("keys", "least_shared")

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tiles(tile.sort_by("node"), settings)

    members = _assign_cells(keyed_nodes, settings).join(nodes, "node")
    cliques = _find_cell_cliques(texts, members, settings, count_links)
    summaries = (
        _deal(texts, _build_tile_routes(members, cliques, settings))
        .groupBy("cell", "low_tile", "high_tile")
        .applyInArrow(find_links, LINK_SUMMARY_SCHEMA)
    )
    return assign_components(
        nodes, summaries.union(summarize_clique_links(cliques)), F.col("n_shingles") > 0
    )


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in arrays.slice_by_bytes(texts):
        words = arrays.WordBatch(pc.ascii_lower(texts[chunk]))
        word_hashes = arrays.hash_strings(words.distinct)[words.indices]
        window_hashes = arrays.window_hashes(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield arrays.window_hashes(word_hashes[start:end], max(end - start, 1))
            else:
                shingles = np.sort(window_hashes[start : end - width + 1])
                yield shingles[arrays.run_start_mask(shingles)]


def _with_prefix_keys(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Replace each text with its shingle count, prefix keys and minimum number of shared keys.

    At most `size - least_overlap` shingles of a set are missing from a matching set. The prefix is
    `get_prefix_extension(size)` keys longer than that, so it contains that many of the first
    shingles the two sets share.
    """
    shift = 64 - settings.rarity_bits

    def count_shingles(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for shingles in _hash_shingles(batch["text"], settings.width):
            np.add.at(acc, (shingles >> shift).view(np.int64), 1.0)

    counts = sum_over_partitions(
        texts.select("text"), count_shingles, (1 << settings.rarity_bits,)
    )
    ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)
    ranks_bc = texts.sparkSession.sparkContext.broadcast(ranks)

    def get_prefix_extension(size: np.ndarray) -> np.ndarray:
        return size // 16 + 3

    def get_prefix_keys(shingles: np.ndarray) -> np.ndarray:
        rank = ranks_bc.value[(shingles >> shift).view(np.int64)].astype(np.uint64)
        sorted_keys = np.sort(rank << shift | shingles & (1 << shift) - 1)
        size = len(shingles)
        return (
            sorted_keys[
                : size - settings.least_overlap(size) + get_prefix_extension(size)
            ]
            >> 1
        ).view(np.int64)

    def compute_prefixes(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in arrays.slice_by_bytes(batch["text"]):
            shingle_sets = list(_hash_shingles(batch["text"][chunk], settings.width))
            sizes = np.array(list(map(len, shingle_sets)))
            keys = list(map(get_prefix_keys, shingle_sets))
            min_overlap = settings.least_overlap(sizes)
            yield [
                batch["id"][chunk],
                batch["digest"][chunk],
                sizes,
                np.minimum(min_overlap, get_prefix_extension(min_overlap)),
                arrays.to_list_array(
                    np.concatenate(keys), arrays.offsets(list(map(len, keys)))
                ),
            ]

    schema = "id bigint, digest binary, n_shingles bigint, least_shared int, keys array<bigint>"
    return map_batches(texts, compute_prefixes, schema)


def _assign_cells(keyed_nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return materialized (`node`, `cell`) pairs such that any two similar nodes share a cell."""
    keys = keyed_nodes.select(
        "node", "n_shingles", "least_shared", F.explode("keys").alias("key")
    )
    shared_keys = materialize(
        keys.groupBy("key").count().filter(F.col("count") > 1).select("key"), "keys"
    )
    # Only a pair's first shared key is needed, and at least `least_shared - 1` more follow it.
    prefix_length = F.greatest(F.count("*") - F.col("least_shared") + 1, F.lit(0))
    # Length filter: a pair is compared in the size band of its smaller set, so a long document
    # is never compared with much shorter ones that it contains.
    size = F.col("n_shingles")
    size_bands = F.sequence(
        F.floor(F.log2(size * settings.percent / 100)), F.floor(F.log2(size))
    )
    blocking_keys = materialize(
        bloom_filter_join(keys, shared_keys, "key")
        .groupBy("node", "n_shingles", "least_shared")
        .agg(
            F.slice(F.sort_array(F.collect_list("key")), 1, prefix_length).alias("keys")
        )
        .select("node", "keys", F.explode(size_bands).alias("band"))
        .select("node", "band", F.explode("keys").alias("key")),
        "keys",
    )
    key_cells = blocking_keys.groupBy("key", "band").agg(
        F.min("node").alias("cell"), F.count("*").alias("n")
    )
    members = lookup_join(
        blocking_keys, key_cells.filter(F.col("n") > 1), ["key", "band"]
    )
    return materialize(members.select("node", "cell").distinct(), "cells")


def _shingle_load(settings: JaccardSettings) -> Column:
    """Sum a group's shingle counts for tile sizing, clamping each set's contribution."""
    min_load = F.lit(settings.tile_shingles // _SETS_PER_TILE)
    return F.sum(
        F.least(F.greatest("n_shingles", min_load), F.lit(settings.tile_shingles))
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto materialized `nodes`, using a Bloom filter to reduce the shuffle."""
    candidates, _ = split_by_bloom_filter(
        texts.select("digest", "text"), nodes, "digest"
    )
    return candidates.dropDuplicates(["digest"]).join(nodes, "digest")


def _find_cell_cliques(
    texts: DataFrame, members: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Find cliques in cells larger than one tile, testing each node only in its largest cell.

    Counting links requires every pair of members to be similar. The centre is then the shingles
    present in most sets, and two sets overlap by at least the centre shingles that both contain.
    When only components are needed, similarity to one actual document is enough, which admits
    more members.
    """

    def compute_centre(tile: pa.Table) -> np.ndarray:
        shingle_sets = _get_shingle_sets(tile, settings.width)
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        majority_shingles = shingles[2 * doc_counts > len(shingle_sets)]
        if count_links:
            return majority_shingles
        return min(
            shingle_sets,
            key=lambda s: len(s) - 2 * _intersection_size(majority_shingles, s),
        )

    def is_member(shingles: np.ndarray, centre_bytes: pa.BinaryScalar) -> bool:
        centre = np.frombuffer(centre_bytes.as_py(), np.uint64)
        overlap = _intersection_size(centre, shingles)
        if count_links:
            # The bound is linear, so two sets that each pass against themselves also pass as a pair.
            return meets_jaccard_threshold(
                2 * overlap - len(centre), 2 * len(shingles), settings.percent
            )
        return meets_jaccard_threshold(
            overlap, len(shingles) + len(centre), settings.percent
        )

    def is_near_centre(batch: pa.RecordBatch) -> np.ndarray:
        shingle_sets = _hash_shingles(batch["text"], settings.width)
        return np.fromiter(map(is_member, shingle_sets, batch["centre"]), bool)

    cell_loads = members.groupBy("cell").agg(_shingle_load(settings).alias("load"))
    oversized_cells = materialize(
        cell_loads.filter(F.col("load") > settings.tile_shingles), "cells"
    )
    if oversized_cells.isEmpty():
        return empty_cliques(members)
    candidates = (
        lookup_join(members, oversized_cells, ["cell"])
        .groupBy("digest", "node", "copies")
        .agg(
            F.max_by("cell", F.struct("load", "cell")).alias("crowd"),
            F.ceil(F.max("load") / settings.tile_shingles).alias("tiles"),
        )
    )
    return find_cliques(
        _with_texts(materialize(candidates, "candidates"), texts),
        compute_centre,
        is_near_centre,
    )


def _build_tile_routes(
    members: DataFrame, cliques: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the clique (`crowd`), `cells` and per-cell tile counts of each node to be compared.

    A `circle` identifies a subgroup whose nodes need no comparison with each other in a cell:
    either a clique, or nodes whose first cell is the same earlier cell. An oversized cell assigns
    its largest subgroup to the clique tiles, and a cell made up of a single subgroup is skipped.
    """
    first_cell = F.min("cell").over(Window.partitionBy("node"))
    subgroups = F.array_compact(
        F.array("crowd", F.when(first_cell < F.col("cell"), -1 - first_cell))
    )
    members = members.join(cliques.drop("copies"), "node", "left").withColumn(
        "circles", subgroups
    )

    largest_subgroup = F.max(
        F.when(F.col("circle").isNotNull(), F.struct("load", "circle"))
    )
    cell_total_key = F.lit(None).cast("bigint")
    total_load = F.col("total")
    largest_load = F.zeroifnull("largest.load")
    clique_load = F.when(
        (total_load > settings.tile_shingles) | (total_load == largest_load),
        largest_load,
    ).otherwise(0)
    tile_counts = (
        members.withColumn(
            "circle", F.explode(F.concat("circles", F.array(cell_total_key)))
        )
        .groupBy("cell", "circle")
        .agg(_shingle_load(settings).alias("load"))
        .groupBy("cell")
        .agg(F.max("load").alias("total"), largest_subgroup.alias("largest"))
        .withColumn("crowd_tiles", F.ceil(clique_load / settings.tile_shingles))
        .withColumn(
            "tiles", F.ceil((total_load - clique_load) / settings.tile_shingles)
        )
        .filter(F.col("tiles") > 0)
    )
    in_largest_subgroup = F.array_contains("circles", F.col("largest.circle"))
    in_clique = (in_largest_subgroup & (F.col("crowd_tiles") > 0)).alias("in_crowd")
    return materialize(
        lookup_join(members, tile_counts, ["cell"])
        .groupBy("digest", "node", "copies", "crowd")
        .agg(
            F.collect_list(F.struct("cell", "tiles", "crowd_tiles", in_clique)).alias(
                "cells"
            )
        ),
        "routes",
    )


def _deal(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Explode `routes` into one row per node, cell and tile pair in which the node is compared."""
    return (
        _with_texts(routes, texts)
        .select("node", "copies", "crowd", "text", "cells", F.inline("cells"))
        .withColumn("tile", assign_tile(F.col("tiles")))
        .withColumn("met", F.explode(tiles_to_compare(F.col("tiles"))))
        .select(
            "cell",
            F.least("tile", "met").alias("low_tile"),
            F.greatest("tile", "met").alias("high_tile"),
            F.filter("cells.cell", lambda other_cell: other_cell < F.col("cell")).alias(
                "earlier_cells"
            ),
            *("tile", "node", "copies", "crowd", "text"),
        )
    )


def _get_shingle_sets(table: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingles
        for texts in table["text"].chunks
        for shingles in _hash_shingles(texts, width)
    ]


def _intersection_size(shingles: np.ndarray, sorted_set: np.ndarray) -> int:
    """Count how many of the distinct `shingles` are in `sorted_set`, which must be non-empty."""
    return int(
        (
            sorted_set.take(np.searchsorted(sorted_set, shingles), mode="clip")
            == shingles
        ).sum()
    )


def _link_tiles(table: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Find the links within one tile or between two tiles, excluding pairs in the same clique."""
    shingle_sets = _get_shingle_sets(table, settings.width)
    sizes = np.array(list(map(len, shingle_sets)))
    # With two shingles per group, the similarity upper bound for unrelated sets is about 45%.
    num_groups = min(max(int(sizes.mean()) // 2, 16), 4096)
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(table["tile"], table[side]))
        for side in ("low_tile", "high_tile")
    )
    if not len(low_rows) or not len(high_rows):
        return summarise_links(table, low_rows[:0], high_rows[:0])
    low_tree = CountVectorTree([shingle_sets[row] for row in low_rows], num_groups)
    high_tree = (
        low_tree
        if low_rows[0] == high_rows[0]
        else CountVectorTree([shingle_sets[row] for row in high_rows], num_groups)
    )
    low_idx, high_idx = low_tree.join(high_tree, settings.percent)
    left = low_rows[low_idx]
    right = high_rows[high_idx]

    clique_ids = table["crowd"].fill_null(-1).to_numpy()
    is_new_pair = (
        _pairwise_intersection_sizes(table["earlier_cells"].to_numpy(), left, right)
        == 0
    )
    is_new_pair &= (clique_ids[left] < 0) | (clique_ids[left] != clique_ids[right])
    left = left[is_new_pair]
    right = right[is_new_pair]
    overlaps = _pairwise_intersection_sizes(shingle_sets, left, right)
    is_match = meets_jaccard_threshold(
        overlaps, sizes[left] + sizes[right], settings.percent
    )
    return summarise_links(table, left[is_match], right[is_match])


def _pairwise_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitsets of the tokens found in multiple sets."""
    overlaps = np.zeros(len(left), np.int64)
    if not len(left):
        return overlaps
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    is_run_start = arrays.run_start_mask(tokens[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = arrays.segment_ids(arrays.offsets(list(map(len, sets))))[order[is_shared]]
    token_ids = np.cumsum(is_run_start[is_shared]) - 1
    block_starts = np.flatnonzero(
        arrays.run_start_mask(token_ids // _TOKENS_PER_BITSET)
    )
    for start, end in pairwise([*block_starts, len(token_ids)]):
        bit_positions = token_ids[start:end] % _TOKENS_PER_BITSET
        membership = np.zeros((len(sets), bit_positions[-1] // 64 * 64 + 64), bool)
        membership[set_ids[start:end], bit_positions] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for chunk in arrays.slice_by_count(len(left), 4096):
            intersections = bitsets[left[chunk]] & bitsets[right[chunk]]
            overlaps[chunk] += np.bitwise_count(intersections).sum(
                axis=1, dtype=np.int64
            )
    return overlaps
