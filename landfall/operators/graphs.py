"""Graph traversals of arbitrary depth, implemented as iterative joins.

Each iteration is written to the shared scratch directory and counts its changes during the write,
so it takes one Spark action. There is no iteration limit: each algorithm runs until it converges.
"""

from itertools import count, cycle

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.operators.joins import lookup_join
from landfall.workspace import new_scratch_path


class _IterationStore:
    """Materialise the iterations of a traversal, alternating between two new scratch directories.

    A checkpoint is unsuitable because it retains the planner's size estimate. Each iteration's
    self-joins square that estimate, until computing it takes longer than the traversal itself.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = cycle(
            [new_scratch_path(spark, "walk"), new_scratch_path(spark, "walk")]
        )

    def save(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Write `df` over the older iteration; return it and the row count matching `condition`."""
        folder = next(self._folders)
        observation = Observation()
        df.observe(observation, F.count_if(condition).alias("rows")).write.parquet(
            folder, "overwrite"
        )
        saved_df = self._spark.read.schema(df.schema).parquet(
            storage.escape_glob(folder)
        )
        return saved_df, observation.get["rows"]


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root by pointer doubling, in log2(depth) iterations.

    `nodes` has one row per `node`, with `parent` and `weight`. A root is a node whose parent is
    null or unknown. The result has `node`, `root`, `depth`, `weight` (summed along the path,
    including both endpoints) and `root_parent`. Nodes that lead into a cycle are excluded.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    # Each path covers the nodes from `node` (inclusive) to `next` (exclusive).
    paths = lookup_join(nodes, parent_lookup, ["parent"], "left").select(
        "node",
        F.when(~is_root, F.col("parent")).alias("next"),
        F.when(is_root, F.struct("node", "parent")).alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        "weight",
    )
    is_active = F.col("next").isNotNull()
    store = _IterationStore(nodes.sparkSession)
    paths, active_count = store.save(paths, is_active)
    while active_count:
        next_segment = F.struct("next", "root", "depth", "weight").alias("onward")
        segment_lookup = paths.select(F.col("node").alias("next"), next_segment)
        extended_paths = lookup_join(
            paths.filter(is_active), segment_lookup, ["next"]
        ).select(
            "node",
            "onward.next",
            "onward.root",
            (F.col("depth") + F.col("onward.depth")).alias("depth"),
            # A cyclic path sums the same weights repeatedly; overflow must not fail the job.
            F.try_add("weight", "onward.weight").alias("weight"),
        )
        previous_count = active_count
        paths, active_count = store.save(
            _bounded_union(extended_paths, paths.filter(~is_active)), is_active
        )
        # While any path can still reach a root, at least one does so in every iteration.
        if active_count == previous_count:
            break
    return paths.filter(~is_active).select(
        "node",
        F.col("root.node").alias("root"),
        "depth",
        "weight",
        F.col("root.parent").alias("root_parent"),
    )


def _bounded_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames and rebalance so the partition count doesn't grow across iterations."""
    return left.unionByName(right).hint("rebalance", "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node in their component, given undirected `edges` (`a`, `b`).

    The result has `node` and `component` for every connected node except each component's smallest.
    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and the iteration count is logarithmic in practice.
    """
    store = _IterationStore(edges.sparkSession)
    edges, changed_count = store.save(_orient_edges(edges).distinct(), F.lit(True))
    while changed_count:
        edges, changed_count = store.save(
            _small_star(_large_star(edges)), F.col("moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = (F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min(edges.low).alias("lower")
    )
    return lookup_join(
        edges.select("high", "low"), min_neighbours, ["low"], "left"
    ).select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min_neighbour = F.col("low") == F.col("lowest")
    updated_edges = lookup_join(edges, min_neighbours, ["high"]).select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Find the nearest `goal` and its distance in `hops` for each node that can reach one.

    `edges` are directed from `node` to `next`; `goals` has the column `node`. Ties resolve to the
    smallest goal. Distances propagate backwards one edge per iteration. Nodes with a single
    outgoing route are bypassed, so a chain of n edges takes log2(n) iterations. Routes that
    cannot be shortest are pruned, and a node leaves the active set once no route depends on it.
    """
    # A route is complete (ends at a `goal`) or open (has a `next`); at most one per node is complete.
    routes = _shortest_routes(
        goals.select(
            "node", F.col("node").alias("goal"), F.lit(0).cast("bigint").alias("hops")
        )
        .unionByName(edges.withColumn("hops", F.lit(1)), allowMissingColumns=True)
        .withColumns({"fresh": F.lit(True), "done": F.lit(False)})
    )
    spark = edges.sparkSession
    is_complete = F.col("goal").isNotNull()
    store = _IterationStore(spark)
    results_path = new_scratch_path(spark, "walk")
    for search_depth in count():
        routes, improved_count = store.save(routes, is_complete & F.col("fresh"))
        final_routes = routes.filter("done" if improved_count else is_complete).select(
            "node", "goal", "hops"
        )
        final_routes.write.parquet(results_path, "append")
        if not improved_count:
            return spark.read.schema(final_routes.schema).parquet(
                storage.escape_glob(results_path)
            )
        routes = _shortest_routes(
            _extend_routes(routes.filter(~F.col("done")), search_depth)
        )


def _shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep the shortest route per `node` and `next`, preferring an existing route on a tie."""
    return (
        routes.filter(~F.col("node").eqNullSafe(F.col("next")))
        .groupBy("node", "next")
        .agg(F.min(F.struct("hops", "goal", "fresh", "done")).alias("best"))
        .select("node", "next", "best.*")
    )


def _summarise_routes(routes: DataFrame, search_depth: int) -> DataFrame:
    """Aggregate routes into one summary row per node.

    `arrival` is the shortest complete route, `exit` is the shortest open route, `exits` counts
    open routes (zero once `arrival` is final), and `awaited` is true if a route leads to the node.
    All paths of up to `search_depth` edges have been explored, so an `arrival` that short is final.
    """
    is_open = F.col("next").isNotNull()
    step = F.struct("hops", "goal", "next")
    referenced_nodes = routes.filter(is_open).select(F.col("next").alias("node"))
    is_final = F.col("arrival.hops") <= search_depth
    return (
        routes.unionByName(referenced_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min(F.when(F.col("goal").isNotNull(), step)).alias("arrival"),
            F.min(F.when(is_open, step)).alias("exit"),
            F.count_if(is_open).alias("exits"),
            F.bool_or(F.col("hops").isNull()).alias("awaited"),
        )
        .withColumn("exits", F.when(is_final, 0).otherwise(F.col("exits")))
    )


def _extend_routes(routes: DataFrame, search_depth: int) -> DataFrame:
    """Keep complete routes and extend by one step each open route that could still be shortest."""
    nodes = _summarise_routes(routes, search_depth)
    is_done = (F.col("exits") == 0) & ~F.col("awaited")
    complete_routes = nodes.dropna(subset=["arrival"]).select(
        "node", "arrival.*", F.lit(False).alias("fresh"), is_done.alias("done")
    )
    best_distances = routes.filter(F.col("goal").isNotNull()).select(
        "node", F.col("hops").alias("best")
    )
    should_prune = (F.col("best") <= search_depth) | (F.col("best") < F.col("hops"))
    open_routes = lookup_join(
        routes.filter(F.col("next").isNotNull()), best_distances, ["node"], "left"
    )
    noop_step = F.struct(F.lit(0).cast("bigint").alias("hops"), "goal", "next")
    next_step = F.when(F.col("exits") == 1, F.col("exit")).when(
        F.col("exits") > 1, noop_step
    )
    next_nodes = nodes.withColumnRenamed("node", "next")
    return complete_routes.unionByName(
        lookup_join(
            open_routes.filter(~should_prune.eqNullSafe(True)), next_nodes, ["next"]
        )
        .select("node", "hops", F.explode(F.array("arrival", next_step)).alias("step"))
        .select(
            "node",
            "step.next",
            F.try_add("hops", "step.hops").alias("hops"),
            "step.goal",
            F.lit(True).alias("fresh"),
            F.lit(False).alias("done"),
        )
        # `hops` is null if the step does not exist or a cyclic route's length has overflowed.
        .filter(F.col("hops").isNotNull())
    )
