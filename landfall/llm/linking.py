"""Group similar rows into connected components without materializing the pairs.

Identical rows form one equivalence *class*, and only classes are compared. Instead of an edge list,
each task emits one row per linked class: the number of rows it links to, and the root of its
task-local component. A thousand near-duplicates therefore produce only a thousand rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.graphs import connected_components
from landfall.operators.joins import lookup_join
from landfall.workspace import materialize

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Materialize one row per `digest`, with a unique `node`, a `copies` count and the min `id`.

    All other columns must be functionally dependent on the digest.
    """
    first_values = (
        F.first(name).alias(name) for name in df.columns if name not in ("digest", "id")
    )
    classes = df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
    )
    return materialize(
        classes.withColumn("node", F.monotonically_increasing_id()), "classes"
    )


def summarise_links(classes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate edges, given as unique pairs of row indices, into `LINK_SUMMARY_SCHEMA` rows."""
    nodes = classes["node"].to_numpy()
    copies = classes["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def assign_components(
    classes: DataFrame, summaries: DataFrame, is_linkable: Column
) -> DataFrame:
    """Add `n_links`, a unique `component` label and `component_id` (the component's minimum id).

    Where `is_linkable` is false, a class's duplicates are not grouped and `component_id` is null.
    """
    summaries = materialize(summaries, "links")
    edges = summaries.select(F.col("node").alias("a"), F.col("root").alias("b"))
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    with_components = materialize(
        classes.join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("component", F.when(is_linkable, F.coalesce("component", "node")))
        .withColumn("n_links", F.when(is_linkable, n_links).otherwise(0))
        .drop("links"),
        "components",
    )
    min_ids = (
        with_components.filter(is_linkable)
        .groupBy("component")
        .agg(F.min("id").alias("component_id"))
    )
    return lookup_join(with_components, min_ids, ["component"], "left").drop("id")
