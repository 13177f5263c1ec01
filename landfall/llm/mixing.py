"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

The mix consists of fixed-size token blocks. A source's k-th block has the quotient
`target / (2k - 1)`, and the blocks with the highest quotients are selected. Shards are filled in
that order, so every shard gets integer quotas that approximate the target weights. The blocks
themselves are then sampled without replacement from a seeded shuffle of each source.

Only tables with one row per source, or per thousands of blocks, pass through a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.functions.columns import ColumnOrName
from landfall.llm.variants import with_variants
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import aggregate_preceding
from landfall.session import parallelism
from landfall.workspace import materialize

_BLOCKS_PER_RANGE = 4096
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the corpus size, using each token up to `max_epochs` times.

    A block has `block_tokens` tokens. If that is too coarse for the smallest source, the block size
    is reduced until that source has 256 blocks or the mix has about a million.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 1024
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.volume, self.max_epochs, self.block_tokens, self.blocks_per_shard)
            <= 0
        ):
            raise InvalidSettings(
                "the volume, epochs and sizes of a mix must be positive"
            )


class Mix(NamedTuple):
    """`quotas` holds the number of `blocks` per `shard` and `source`, starting at `first_block`.
    Block n is the n-th chunk of `block_tokens` tokens in the shuffled source, repeated per epoch.

    `shares` holds each input `row` with its `size`, its source's `source_size` and `target`, its
    token `offset` in the shuffled source, and its sampled token count `taken`, including repeats.
    """

    quotas: DataFrame
    shares: DataFrame

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        The repeat count is rounded for the document in which a source's last block ends.
        """
        num_repeats = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast(
            "int"
        )
        return self.shares.select(
            "row", F.explode(F.array_repeat(F.lit(0), num_repeats))
        ).select("row.*")

    def pieces(self) -> DataFrame:
        """Return the token range [`start`, `end`) per `shard`, `source`, `block` and `doc_id`."""
        last_block = F.col("first_block") + F.col("blocks") - 1
        blocks = self.quotas.select(
            "shard",
            "source",
            F.explode(F.sequence("first_block", last_block)).alias("block"),
        )
        block_size = F.col("width")
        doc_start = F.col("offset") + F.col("epoch") * F.col("source_size")
        doc_epochs = (
            self.shares.filter(F.col("taken") > 0)
            .withColumn("width", self.quotas.agg(F.max("block_tokens")).scalar())
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) div size")))
            )
            .select("row.doc_id", "row.source", "size", "width", doc_start.alias("at"))
        )
        overlapping_blocks = F.sequence(
            F.expr("at div width"), F.expr("(at + size - 1) div width")
        )
        offset_in_doc = F.col("block") * block_size - F.col("at")
        return lookup_join(
            doc_epochs.withColumn("block", F.explode(overlapping_blocks)),
            blocks,
            ["source", "block"],
        ).select(
            *("shard", "source", "block", "doc_id"),
            F.greatest(offset_in_doc, F.lit(0)).alias("start"),
            F.least(offset_in_doc + block_size, "size").alias("end"),
        )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*map(F.lit, pattern))[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    size: ColumnOrName,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Mix (`doc_id`, `source`) rows of `size` tokens each according to (`source`, `weight`) rows.

    A source's target is capped at `max_epochs` times its size, and the excess is redistributed to
    the others by weight. Null is treated as a regular source. Sources without a positive weight and
    rows of null or zero size are not sampled. Duplicate rows are sampled independently, other
    columns are passed through, and the result is deterministic regardless of input partitioning.
    """
    token_count = F.coalesce(size, F.lit(0)).cast("bigint")
    sized_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", token_count.alias("size")
    )
    bucketed_docs = (
        with_variants(sized_docs, F.to_json("row"))
        .withColumn(
            "draw", F.xxhash64(F.lit(settings.seed), "doc_id", "size", "variant")
        )
        .withColumn("stretch", F.shiftright("draw", 64 - _RANGE_BITS))
    )
    # Bucket each source by hash range (`stretch`) so that no window partition holds all of it.
    bucket_sizes = materialize(
        bucketed_docs.groupBy("source", "stretch").agg(F.sum("size").alias("size")),
        "sizes",
    )
    targets = materialize(_compute_targets(bucket_sizes, weights, settings), "targets")
    block_tokens = targets.agg(F.max("block_tokens")).scalar()
    quotas = materialize(
        apportion_blocks(targets, settings.blocks_per_shard).withColumn(
            "block_tokens", block_tokens
        ),
        "quotas",
    )

    allocated_blocks = quotas.groupBy("source").agg(F.sum("blocks").alias("blocks"))
    allocated_tokens = F.coalesce("blocks", F.lit(0)) * F.col("block_tokens")
    sources = lookup_join(targets, allocated_blocks, ["source"], "left").select(
        "source",
        "source_size",
        "target",
        F.least(allocated_tokens, "cap").alias("granted"),
    )
    bucket_offsets = bucket_sizes.select(
        "source",
        "stretch",
        _preceding_sum("size", ["source"], ["stretch"]).alias("stretch_offset"),
    )
    # A single non-null key lets the join and the window share one shuffle of the documents.
    bucket_key = F.concat_ws(":", "stretch", "source")
    buckets = lookup_join(bucket_offsets, sources, ["source"]).withColumn(
        "place", bucket_key
    )
    offset_in_bucket = _preceding_sum("size", ["place"], ["draw", "tie"])
    shares = (
        bucketed_docs.withColumn("place", bucket_key)
        .join(buckets.drop("source", "stretch"), "place")
        .withColumn("tie", F.xxhash64(F.to_json("row")))
        .withColumn("offset", F.col("stretch_offset") + offset_in_bucket)
        .select(
            "row",
            "size",
            "source_size",
            "target",
            "offset",
            _sampled_tokens().alias("taken"),
        )
    )
    return Mix(quotas, shares)


def _preceding_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _sampled_tokens() -> Column:
    """Count the tokens sampled from a row across all full epochs and the final partial epoch."""
    source_size = F.greatest("source_size", F.lit(1))
    epochs = F.call_function("div", F.col("granted"), source_size)
    remainder = F.col("granted") % source_size
    return epochs * F.col("size") + F.least(
        "size", F.greatest(remainder - F.col("offset"), F.lit(0))
    )


def _compute_targets(
    bucket_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `cap` and `target`, and the mix's `block_tokens` and `total_blocks`."""
    global_window = Window.partitionBy()
    source_sizes = bucket_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup_join(
        source_sizes, source_weights.filter(F.col("weight") > 0), ["source"], "left"
    ).withColumn("cap", F.col("source_size") * settings.max_epochs)
    # Water-filling: sources reach their caps in this order. A row's level is the tokens per unit
    # of weight assuming all preceding sources are capped; the true level is the maximum of these.
    cap_order = [(F.col("cap") / F.col("weight")).asc_nulls_last(), "source"]
    remaining_tokens = F.sum("source_size").over(
        global_window
    ) * settings.volume - _preceding_sum("cap", [], cap_order)
    remaining_weight = F.sum("weight").over(global_window) - _preceding_sum(
        "weight", [], cap_order
    )
    level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_tokens, remaining_weight)
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )

    total_target = F.sum("target").over(global_window)
    min_target = F.min(F.nullif("target", F.lit(0.0))).over(global_window)
    max_block_tokens = F.floor(
        F.greatest(min_target / 256, total_target / (1 << 20), F.lit(1.0))
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(uncapped_target, F.col("cap").cast("double")))
        .withColumn(
            "block_tokens", F.least(max_block_tokens, F.lit(settings.block_tokens))
        )
        .withColumn(
            "total_blocks", F.round(total_target / F.col("block_tokens")).cast("bigint")
        )
    )


def apportion_blocks(targets: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Allocate `total_blocks` to (`source`, `target`) rows by highest quotient; see `Mix.quotas`.

    Ties are broken by source in ascending order, nulls first.
    """
    global_window = Window.partitionBy()
    share = F.col("target") / F.sum("target").over(global_window)
    # Each source loses at most half a block to rounding, which bounds what any other can gain.
    max_block = F.ceil(
        F.col("share") * (F.col("total_blocks") + F.count("*").over(global_window) / 2)
    )
    range_end = F.least(F.col("first") + _BLOCKS_PER_RANGE - 1, "most")
    candidate_ranges = (
        targets.filter(F.col("target") > 0)
        .select("source", "target", "total_blocks", share.alias("share"))
        .withColumns(
            {"most": max_block, "all_targets": F.sum("target").over(global_window)}
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), "most", F.lit(_BLOCKS_PER_RANGE)))
        )
    )
    quotients = (
        materialize(candidate_ranges, "claims")
        .repartition(parallelism(targets.sparkSession), "source", "first")
        .withColumn("block", F.explode(F.sequence("first", range_end)))
        .withColumn("quotient", F.col("target") / (2 * F.col("block") + 1))
    )
    # Estimate the rank from the quotient so that rank ranges can be sorted independently.
    approx_rank = F.col("all_targets") / F.col("quotient") / 2
    ranked = aggregate_preceding(
        quotients.withColumns({"rank": F.lit(1), "turn": -F.col("quotient")}),
        "rank",
        F.sum,
        keys=[],
        order=["turn", "source"],
        block=F.floor(approx_rank / _BLOCKS_PER_RANGE),
    ).fillna({"rank": 0})
    return (
        ranked.filter(F.col("rank") < F.col("total_blocks"))
        .groupBy(F.floor(F.col("rank") / blocks_per_shard).alias("shard"), "source")
        .agg(F.min("block").alias("first_block"), F.count("*").alias("blocks"))
    )
