"""Avoid pairwise comparisons within large groups of near-duplicates.

A similarity join splits a large bucket into tiles and compares them pairwise, so its cost is
quadratic in the bucket size. Such a bucket usually contains a *clique* (the `crowd` column):
classes so close to one centre that they are guaranteed to link to each other. These links are
counted without comparing the pairs. The clique is assigned its own tiles with negative ids, which
are compared with all other tiles but not with each other.

The centre is estimated from one tile. A poor estimate shrinks the clique without changing results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.distributed import map_batches, limit_arrow_batch_size
from landfall.operators.joins import lookup_join
from landfall.workspace import materialize

_MEMBER_COLUMNS = ["node", "copies", "crowd"]


def find_cliques(
    candidates: DataFrame,
    centre_fn: Callable[[pa.Table], np.ndarray],
    is_near_centre: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Materialise `node`, `copies` and `crowd` for candidates near their clique's centre.

    Each class is a candidate for at most one clique (`crowd`), and `tiles` is the tile count of
    that clique's bucket. `is_near_centre` receives rows with an added binary `centre` column.
    """

    def estimate_centre(tile: pa.Table) -> pa.Table:
        centre = centre_fn(tile.sort_by("node"))
        return pa.table({"crowd": tile["crowd"][:1], "centre": [centre.tobytes()]})

    def filter_members(batch: pa.RecordBatch) -> Iterator[list]:
        yield batch.select(_MEMBER_COLUMNS).filter(is_near_centre(batch)).columns

    candidates = materialize(candidates, "candidates")
    first_tiles = candidates.filter(_hash_to_tile(F.col("tiles")) == 0).groupBy("crowd")
    with limit_arrow_batch_size(candidates.sparkSession):
        centres = materialize(
            first_tiles.applyInArrow(estimate_centre, "crowd bigint, centre binary"),
            "centres",
        )
        joined = lookup_join(candidates, centres, ["crowd"])
        members = map_batches(
            joined, filter_members, "node bigint, copies bigint, crowd bigint"
        )
        return materialize(members, "crowds")


def empty_cliques(classes: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the `find_cliques` schema, which the optimiser can prune."""
    return classes.select("node", "copies", F.col("node").alias("crowd")).filter(
        F.lit(False)
    )


def summarize_clique_links(cliques: DataFrame) -> DataFrame:
    """Return `linking.LINK_SUMMARY_SCHEMA` rows, treating each clique as fully connected."""
    stats = cliques.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return lookup_join(cliques, stats, ["crowd"]).select("node", "root", link_count)


def assign_tile(num_tiles: Column) -> Column:
    """Hash `node` to one of `crowd_tiles` negative tiles if `in_crowd`, else one of `num_tiles`."""
    return F.when(
        F.col("in_crowd"), -1 - _hash_to_tile(F.col("crowd_tiles"))
    ).otherwise(_hash_to_tile(num_tiles))


def tiles_to_compare(num_tiles: Column) -> Column:
    """Return the tiles to compare with a node's tile from `assign_tile`, or null if none."""
    first_tile = F.when(F.col("in_crowd"), 0).otherwise(-F.col("crowd_tiles"))
    return F.when(first_tile < num_tiles, F.sequence(first_tile, num_tiles - 1))


def _hash_to_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)
