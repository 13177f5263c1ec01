"""Approximate IP address counts using fixed-size sketches, which avoids shuffling raw addresses.

Theta sketches retain the smallest hashes of a set. They support union and intersection, and their
estimates depend only on the distinct values, not on row order or duplicates.
"""

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import named
from landfall.functions.times import utc_day

# 2**15 hashes: 256 KiB per sketch, exact up to that many values, and a standard error of 0.6%.
_LG_NOMINAL_ENTRIES = 15
# Counters per frequent-items sketch. The count error is at most 0.04% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# Each input task builds a sketch. These are merged into this many buckets before the final merge.
_MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_SALT_BUCKETS)).alias("lane")


def sketch_addresses(df: DataFrame, group_col: str) -> DataFrame:
    """Count `records` with a non-null `ip` and build a theta `sketch` of IPs per `group_col`."""
    return (
        df.dropna(subset=[group_col, "ip"])
        # Hash first because theta sketches ignore empty strings.
        .select(group_col, F.xxhash64("ip").alias("address"), _merge_salt())
        .groupBy(group_col, "lane")
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_agg("address", _LG_NOMINAL_ENTRIES).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("records").alias("records"),
            F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES).alias("sketch"),
        )
    )


def build_daily_sketches(scans_df: DataFrame) -> DataFrame:
    """Build one sketch of scanner IPs per `day`, small enough to retain indefinitely."""
    return sketch_addresses(scans_df.withColumn("day", utc_day("seen_at")), "day")


def estimate_distinct_sources(
    sketches_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct IPs per day and trailing window from `build_daily_sketches` output."""
    is_window_end = F.col("day") == F.col("window_end")
    window_ends = F.sequence(F.col("day"), F.date_add("day", window_days - 1))
    window_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)
    )
    return (
        sketches_df.withColumn("window_end", F.explode(window_ends))
        .groupBy("window_end")
        .agg(
            F.max(F.when(is_window_end, F.col("records"))).alias("records"),
            F.max(F.when(is_window_end, F.theta_sketch_estimate("sketch"))).alias(
                "addresses"
            ),
            window_estimate.alias(f"addresses_{window_days}d"),
        )
        .dropna(subset=["records"])
        .withColumnRenamed("window_end", "day")
    )


def estimate_overlaps(sources: dict[str, DataFrame]) -> DataFrame:
    """Estimate the distinct `ip` counts and intersection size for each pair of sources."""
    names = sorted(sources)
    labelled_dfs = [
        df.select(F.lit(name).alias("source"), "ip") for name, df in sources.items()
    ]
    sketches_df = sketch_addresses(
        reduce(DataFrame.unionByName, labelled_dfs), "source"
    )
    pivoted_df = sketches_df.agg(
        *(
            F.max(F.when(F.col("source") == name, F.col("sketch"))).alias(name)
            for name in names
        )
    )

    def estimate_cardinality(sketch: Column) -> Column:
        return F.zeroifnull(F.theta_sketch_estimate(sketch))

    def estimate_pair_overlap(a: str, b: str) -> Column:
        size_a = estimate_cardinality(named(a))
        size_b = estimate_cardinality(named(b))
        overlap = F.least(
            estimate_cardinality(F.theta_intersection(named(a), named(b))),
            size_a,
            size_b,
        )
        return F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            size_a.alias("size_a"),
            size_b.alias("size_b"),
            overlap.alias("shared"),
        )

    return pivoted_df.select(
        F.inline(
            F.array(*(estimate_pair_overlap(*pair) for pair in combinations(names, 2)))
        )
    )


def find_heavy_hitters(scans_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the IPs that account for at least `min_share` of records, with estimated counts.

    The threshold is lowered by 10% so that estimation error does not cause false negatives.
    """
    threshold = 0.9 * min_share
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias(
        "sketch"
    )
    # At most 1 / threshold addresses can reach the threshold.
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / threshold)})")
    return (
        scans_df.dropna(subset=["ip"])
        .select("ip", _merge_salt())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(ip, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
        # Group by a constant: a global aggregation fails when there are no sketches to combine.
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("records").alias("total_records"))
        .select(F.inline(top_k).alias("ip", "records"), "total_records")
        .filter(F.col("records") >= threshold * F.col("total_records"))
    )
