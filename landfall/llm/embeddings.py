"""Near-duplicate vector detection using a product-quantised inverted index (IVF-PQ).

Each distinct vector is indexed and also used as a query that probes its nearest inverted lists.
Within a list, lookup tables give the distance from the query to each member's PQ codes. A member is
pruned only if it is too far even after allowing for its quantisation error, so quantisation causes
no false negatives. The remaining candidates are reranked by exact cosine similarity. A pair is
missed only if neither vector probes the other's list. To keep that rare, the number of probes is
calibrated against a brute-force search for a sample of queries.

In an oversized list, vectors within half the threshold angle of a common centre are all linked to
each other. They are treated as a clique (see `crowds`) and compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.llm import arrays
from landfall.llm.corpus import digest
from landfall.llm.crowds import (
    summarize_clique_links,
    find_cliques,
    empty_cliques,
    assign_tile,
    tiles_to_compare,
)
from landfall.llm.distributed import map_batches, sum_over_partitions
from landfall.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    assign_components,
    summarise_links,
)
from landfall.llm.quantiser import SUBSPACE_WIDTH, Quantiser
from landfall.operators.joins import lookup_join
from landfall.workspace import materialize

_QUERY_BATCH_SIZE = 256
_NUM_EXACT_QUERIES = 4096
_PROBE_LEVELS = 64
_ROUNDING_TOLERANCE = 1e-4
_CLIQUE_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Vectors are linked if their cosine similarity is at least `min_cosine`.

    The index is fitted on at most `sample_size` distinct vectors. This also bounds the broadcast
    size, since there is at most one list per 16 sampled vectors. The number of probes is chosen to
    reach `recall` on the true links of a random sample and on synthetic pairs at the threshold.
    Each task holds about `tile_size` members and the same number of queries.
    """

    min_cosine: float = 0.95
    recall: float = 0.99
    sample_size: int = 1 << 16
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise InvalidSettings("min_cosine and recall must be above 0 and at most 1")


def find_embedding_groups(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows into connected components of near-duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. `n_links` is the
    number of other rows linked directly, `component_id` is the smallest id in the component, and
    `kept` is true for rows with that id. Cosine similarity is computed in double precision.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are never linked to each other. Duplicate rows are linked, but
    sharing an id does not create a link. Null ids are skipped when choosing `component_id`. Other
    columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    hashed = vectors.select(
        F.col("vec_id").alias("id"),
        digest(F.col("embedding").cast("string")).alias("digest"),
        (is_finite & F.exists("embedding", lambda x: x != 0))
        .eqNullSafe(True)
        .alias("usable"),
        "embedding",
    )
    distinct_vectors = deduplicate_by_digest(hashed)
    summaries = _find_links(distinct_vectors.filter("usable"), settings)
    labelled = assign_components(
        distinct_vectors.drop("embedding"), summaries, F.col("usable")
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(hashed.select("id", "digest"), labelled, ["digest"]).select(
        F.col("id").alias("vec_id"),
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _find_links(df: DataFrame, settings: IndexSettings) -> DataFrame:
    spark = df.sparkSession
    if not (num_vectors := df.count()):
        return spark.createDataFrame([], LINK_SUMMARY_SCHEMA)
    quantiser = _fit_quantiser(df, num_vectors, settings)
    num_probes = max(
        quantiser.probes, _calibrate_probes(df, num_vectors, quantiser, settings)
    )
    quantiser_bc = spark.sparkContext.broadcast(replace(quantiser, probes=num_probes))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile.sort_by("node"), quantiser_bc.value, settings.min_cosine
        )

    index = _build_index(df, quantiser_bc)
    cliques = _find_list_cliques(index, settings)
    return (
        _deal(index.join(cliques.drop("copies"), "node", "left"), settings.tile_size)
        .groupBy("length", "list", "member_tile", "query_tile")
        .applyInArrow(search, LINK_SUMMARY_SCHEMA)
        .union(summarize_clique_links(cliques))
    )


def _fit_quantiser(
    df: DataFrame, num_vectors: int, settings: IndexSettings
) -> Quantiser:
    oversampled = df.filter(
        F.pmod(F.xxhash64("digest"), F.lit(num_vectors)) < 2 * settings.sample_size
    )
    sample = (
        oversampled.orderBy("digest")
        .limit(settings.sample_size)
        .select("embedding")
        .toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    median_length = np.median(pc.list_value_length(embeddings))
    width = SUBSPACE_WIDTH * math.ceil(median_length / SUBSPACE_WIDTH)
    chunks = arrays.slice_by_count(len(embeddings), 1024)
    unit_vectors = np.vstack(
        [_to_unit_vectors(embeddings[chunk], width) for chunk in chunks]
    )
    num_lists = max(1, min(2 * math.isqrt(num_vectors), len(unit_vectors) // 16))
    return Quantiser.fit(unit_vectors, num_lists, settings.min_cosine, settings.recall)


def _calibrate_probes(
    df: DataFrame, num_vectors: int, index: Quantiser, settings: IndexSettings
) -> int:
    """Return the probe count that reaches `recall` for sampled queries, measured by brute force.

    Links within a single list are always found, so they are excluded to avoid inflating recall.
    """
    sample_hash = F.xxhash64("digest", F.lit("query"))
    oversampled = df.filter(
        F.pmod(sample_hash, F.lit(num_vectors)) < 2 * _NUM_EXACT_QUERIES
    ).orderBy(sample_hash)
    queries = oversampled.limit(_NUM_EXACT_QUERIES).select("embedding").toArrow()
    width = index.centroids.shape[1]
    queries_by_length = {}
    for length, query_ids, vectors in _group_by_length(
        queries["embedding"].combine_chunks()
    ):
        batches = [
            vectors[chunk]
            for chunk in arrays.slice_by_count(len(vectors), _QUERY_BATCH_SIZE)
        ]
        query_vectors = np.vstack(
            [_to_unit_vectors(batch, length) for batch in batches]
        )
        ranks = np.vstack(
            [index.ranks(_to_unit_vectors(batch, width)) for batch in batches]
        )
        queries_by_length[length] = (
            query_ids,
            query_vectors,
            ranks,
            ranks.argmin(axis=1),
        )
    calibration_bc = df.sparkSession.sparkContext.broadcast((index, queries_by_length))
    probe_levels = np.unique(
        np.geomspace(1, len(index.centroids), _PROBE_LEVELS).round()
    )

    def accumulate_links(links: np.ndarray, batch: pa.RecordBatch) -> None:
        index, queries_by_length = calibration_bc.value
        for chunk in arrays.slice_by_count(len(batch), _QUERY_BATCH_SIZE):
            for length, _, vectors in _group_by_length(batch["embedding"][chunk]):
                if length not in queries_by_length:
                    continue
                query_ids, query_vectors, query_ranks, query_lists = queries_by_length[
                    length
                ]
                is_match = (
                    _to_unit_vectors(vectors, length) @ query_vectors.T
                    >= settings.min_cosine
                )
                match_idx, query_idx = np.nonzero(is_match)
                ranks = index.ranks(_to_unit_vectors(vectors, width))
                match_list_ranks = query_ranks[
                    query_idx, ranks.argmin(axis=1)[match_idx]
                ]
                min_levels = np.searchsorted(
                    probe_levels,
                    np.minimum(
                        match_list_ranks, ranks[match_idx, query_lists[query_idx]]
                    ),
                )
                np.add.at(
                    links,
                    (query_ids[query_idx[min_levels > 0]], min_levels[min_levels > 0]),
                    1.0,
                )

    links = sum_over_partitions(
        df.select("embedding"), accumulate_links, (len(queries), len(probe_levels))
    )
    return int(probe_levels[_min_level_for_recall(links, settings.recall)])


def _min_level_for_recall(links: np.ndarray, recall: float) -> int:
    """Return the lowest probe level that reaches `recall`, given new links per query and level.

    Both overall and mean per-query recall must reach the target. Otherwise the easily found links
    of a large clique would dominate the estimate.
    """
    cumulative = links[links.any(axis=1)].cumsum(axis=1)
    if not len(cumulative):
        return 0
    overall_recall = cumulative.sum(axis=0) / links.sum()
    mean_recall = (cumulative / cumulative[:, -1:]).mean(axis=0)
    return int(np.argmax(np.minimum(overall_recall, mean_recall) >= recall))


def _group_by_length(
    embeddings: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, pa.ListArray]]:
    """Yield (length, row indices, vectors) for each distinct vector length."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for length in np.unique(lengths).tolist():
        row_idx = np.flatnonzero(lengths == length)
        yield length, row_idx, embeddings.take(row_idx)


def _scale_vectors(
    embeddings: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled vectors, padded or truncated to `width`, and their untruncated norms.

    Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    values = embeddings.flatten().to_numpy().astype(np.float64)
    offsets = arrays.offsets(pc.list_value_length(embeddings).to_numpy())
    rows = arrays.segment_ids(offsets)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(values, -exponents[rows])
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(embeddings), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix, np.sqrt(arrays.segment_sums(np.square(values), offsets))


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise vectors and project to `width` dimensions. Projection never increases distance."""
    matrix, norms = _scale_vectors(embeddings, width)
    return (matrix / norms[:, None]).astype(np.float32)


def _build_index(df: DataFrame, quantiser_bc: Broadcast) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Iterator[list]:
        quantiser = quantiser_bc.value
        for chunk in arrays.slice_by_count(len(batch), 1024):
            unit_vectors = _to_unit_vectors(
                batch["embedding"][chunk], quantiser.centroids.shape[1]
            )
            probes, codes, errors = quantiser.encode(unit_vectors)
            yield [*batch[chunk].columns, list(probes), list(map(bytes, codes)), errors]

    vectors = df.select("node", "copies", "embedding")
    input_schema = (
        f"node bigint, copies bigint, embedding {dict(vectors.dtypes)['embedding']}"
    )
    output_schema = f"{input_schema}, probes array<bigint>, codes binary, error double"
    return materialize(map_batches(vectors, encode, output_schema), "index")


def _find_list_cliques(index: DataFrame, settings: IndexSettings) -> DataFrame:
    """Find cliques in inverted lists that have more than `tile_size` members of the same length."""
    min_centre_cosine = math.sqrt((1 + settings.min_cosine) / 2) + _CLIQUE_MARGIN

    def compute_centre(tile: pa.Table) -> np.ndarray:
        embeddings = tile["embedding"].combine_chunks()
        unit_vectors = _to_unit_vectors(embeddings, len(embeddings[0])).astype(
            np.float64
        )
        seeds = unit_vectors[:: math.ceil(len(unit_vectors) / _QUERY_BATCH_SIZE)]
        is_match = seeds @ unit_vectors.T >= settings.min_cosine - _ROUNDING_TOLERANCE
        centre = unit_vectors[is_match[is_match.sum(axis=1).argmax()]].sum(axis=0)
        return centre / np.linalg.norm(centre)

    def is_near_centre(batch: pa.RecordBatch) -> np.ndarray:
        mask = np.zeros(len(batch), bool)
        clique_ids = batch["crowd"].to_numpy()
        for clique_id in np.unique(clique_ids):
            rows = np.flatnonzero(clique_ids == clique_id)
            centre = np.frombuffer(batch["centre"][rows[0]].as_py())
            vectors, norms = _scale_vectors(batch["embedding"].take(rows), len(centre))
            mask[rows] = vectors @ centre >= min_centre_cosine * norms
        return mask

    list_key = F.shiftleft(F.col("probes")[0], 32) + F.size("embedding")
    members = index.select("node", "copies", "embedding", list_key.alias("crowd"))
    tile_counts = members.groupBy("crowd").agg(
        F.ceil(F.count("*") / settings.tile_size).alias("tiles")
    )
    oversized_lists = materialize(tile_counts.filter(F.col("tiles") > 1), "lists")
    if oversized_lists.isEmpty():
        return empty_cliques(index)
    return find_cliques(
        lookup_join(members, oversized_lists, ["crowd"]), compute_centre, is_near_centre
    )


def _deal(index: DataFrame, tile_size: int) -> DataFrame:
    """Partition each list into tiles and replicate rows to their (member tile, query tile) pairs."""
    is_assigned_list = F.col("turn") == 0
    in_clique = F.col("in_crowd")
    probes = index.select(
        "*", F.posexplode("probes").alias("turn", "list")
    ).withColumns(
        {
            "length": F.size("embedding"),
            "in_crowd": is_assigned_list & F.col("crowd").isNotNull(),
        }
    )
    tile_counts = probes.groupBy("length", "list").agg(
        F.ceil(F.count_if(in_clique) / tile_size).alias("crowd_tiles"),
        F.ceil(F.count_if(is_assigned_list & ~in_clique) / tile_size).alias(
            "member_tiles"
        ),
        F.ceil(F.count_if(~in_clique) / tile_size).alias("query_tiles"),
    )
    non_empty_lists = materialize(
        tile_counts.filter("crowd_tiles + member_tiles > 0"), "lists"
    )

    def explode_tiles(role: str, is_member: bool) -> Column:
        num_tiles = F.col(f"{role}_tiles")
        assigned_tile = F.when(
            F.col("is_member") == is_member, F.array(assign_tile(num_tiles))
        )
        return F.explode(assigned_tile.otherwise(tiles_to_compare(num_tiles)))

    roles = F.when(is_assigned_list, F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(False))
    )
    return (
        lookup_join(probes, non_empty_lists, ["length", "list"])
        .withColumn("is_member", F.explode(roles))
        .withColumn("member_tile", explode_tiles("member", True))
        .withColumn("query_tile", explode_tiles("query", False))
        .drop("turn", "crowd", "in_crowd", "crowd_tiles", "member_tiles", "query_tiles")
    )


def _search_tile(table: pa.Table, index: Quantiser, min_cosine: float) -> pa.Table:
    """Find the links between one query tile and one member tile."""
    is_member = table["is_member"].to_numpy()
    nodes = table["node"].to_numpy()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    embeddings = table["embedding"].combine_chunks()
    vectors, norms = _scale_vectors(embeddings, len(embeddings[0]))
    unit_vectors = _to_unit_vectors(embeddings, index.centroids.shape[1])
    probes = pc.list_flatten(table["probes"]).to_numpy().reshape(len(table), -1)
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
    radius = math.sqrt(2 - 2 * min_cosine)
    max_sq_distances = (
        np.square(radius + table["error"].to_numpy()[members, None])
        + _ROUNDING_TOLERANCE
    )

    links = [np.zeros((2, 0), np.int32)]
    for chunk in arrays.slice_by_count(len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[chunk]
        sq_distances = index.squared_distances(
            unit_vectors[query_batch], table["list"][0].as_py(), codes[members]
        )
        in_range = sq_distances <= max_sq_distances
        candidates = members[in_range.any(axis=1)]
        in_range = in_range[in_range.any(axis=1)]
        cosines = (
            vectors[candidates]
            @ vectors[query_batch].T
            / np.outer(norms[candidates], norms[query_batch])
        )
        match_idx, query_idx = np.nonzero(in_range & (cosines >= min_cosine))
        match_idx = candidates[match_idx]
        query_idx = query_batch[query_idx]
        # Deduplicate pairs found in both directions: keep the one whose query is the smaller node.
        is_mutual = (probes[match_idx] == probes[query_idx, :1]).any(axis=1)
        keep_mask = ~is_mutual | (nodes[query_idx] < nodes[match_idx])
        links.append(np.array([match_idx[keep_mask], query_idx[keep_mask]], np.int32))
    return summarise_links(table, *np.hstack(links))
