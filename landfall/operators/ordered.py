"""Skew-resistant operators for order-dependent processing per key.

A window partitioned only by key sends all of a key's rows to one task. These operators avoid that
by using partial aggregation before the shuffle, or by splitting each key into *blocks*, such as
hours. Blocks are processed independently and exchange only one or two summary rows each.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, named
from landfall.functions.times import HOUR_S, time_bucket
from landfall.operators.joins import lookup_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key by `order`, with nulls sorting first."""
    non_key_struct = F.struct(*(named(name) for name in df.columns if name not in keys))
    latest_rows = df.groupBy(*keys).agg(
        F.max_by(non_key_struct, F.struct(*order)).alias("_winner")
    )
    return latest_rows.select(*keys, "_winner.*")


def aggregate_preceding(
    df: DataFrame,
    column: str,
    agg_func: Callable[[str], Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    descending: bool = False,
) -> DataFrame:
    """Replace `column` with its aggregate over the key's preceding rows, or null if there are none.

    `agg_func` must be able to merge its own partial results: `F.sum`, `F.min` or `F.max`.
    `block` must be non-decreasing when rows are sorted by `order`.
    """
    direction = F.desc if descending else F.asc
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_block_window = preceding_frame.partitionBy(*keys).orderBy(direction("_block"))
    within_block_window = preceding_frame.partitionBy(*keys, "_block").orderBy(
        F.desc("_carried"), *map(direction, order)
    )

    block_rows = df.withColumns({"_block": block, "_carried": F.lit(False)})
    # Seed each block with one extra row holding the aggregate of all preceding blocks.
    seed_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(agg_func(column).alias(column))
        .withColumns(
            {column: agg_func(column).over(cross_block_window), "_carried": F.lit(True)}
        )
        .filter(F.col(column).isNotNull())
    )
    return (
        block_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(within_block_window))
        .filter(~F.col("_carried"))
        .drop("_block", "_carried")
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    fact_time: str,
    strictly_before: bool = False,
    block_seconds: int = HOUR_S,
) -> DataFrame:
    """Left join each row to the latest fact for its key at or before the row's time.

    Fact columns are null if there is no match, or if the row's key or time is null. `facts` must
    have one row per key and time. No row is ever joined to more than one fact.
    """
    fact_struct = F.struct(
        fact_time, *(name for name in facts.columns if name not in (*keys, fact_time))
    )
    valid_facts = facts.dropna(subset=[*keys, fact_time]).select(
        *keys,
        F.col(fact_time).alias(row_time),
        F.lit(0).alias("_turn"),
        fact_struct.alias("_fact"),
    )
    lookup_keys = df.select(*keys, row_time).dropna().distinct()
    # On equal timestamps, a lookup sorts after the fact, or before it if `strictly_before` is set.
    timeline = valid_facts.unionByName(
        lookup_keys.withColumn("_turn", F.lit(-1 if strictly_before else 1)),
        allowMissingColumns=True,
    )
    matches = aggregate_preceding(
        timeline,
        "_fact",
        F.max,
        keys=keys,
        order=[row_time, "_turn"],
        block=time_bucket(row_time, block_seconds),
    ).filter(F.col("_turn") != 0)
    return lookup_join(
        df, matches.select(*keys, row_time, "_fact.*"), [*keys, row_time], "left"
    )


def value_intervals(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    block_seconds: int = HOUR_S,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_column` (null-safe) into intervals.

    `df` must have one row per key and time. An interval spans `valid_from` up to `valid_to`, which
    is the start of the next interval or null for the last one. `observations` is its row count.
    """
    row_intervals = df.select(
        *keys,
        value_column,
        time_bucket(time_column, block_seconds).alias("_block"),
        F.col(time_column).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(1).alias("observations"),
    )
    block_intervals = _merge_adjacent_intervals(
        row_intervals, [*keys, "_block"], value_column
    )
    # Only a block's first and last intervals can extend into another block. The others are final.
    is_boundary = (F.col("_run") == 1) | F.col("valid_to").isNull()
    columns = [*keys, "valid_from", "valid_to", value_column, "observations"]
    merged_intervals = _merge_adjacent_intervals(
        block_intervals.filter(is_boundary), keys, value_column
    )
    return merged_intervals.select(columns).unionByName(
        block_intervals.filter(~is_boundary).select(columns)
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Close each open interval at the start of the next, merging the two if their values match."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_previous_open = F.lag(F.col("valid_to").isNull(), default=False).over(window)
    extends_previous = is_previous_open & F.lag(value_column).over(window).eqNullSafe(
        F.col(value_column)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        intervals.withColumns({"_starts_run": ~extends_previous, "valid_to": valid_to})
        .withColumn("_run", F.count_if("_starts_run").over(window))
        .groupBy(*keys, "_run", value_column)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
