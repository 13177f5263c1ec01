"""Test the block-wise operators against plain Python reference implementations."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from landfall.operators.joins import lookup_join
from landfall.operators.ordered import (
    as_of_join,
    aggregate_preceding,
    latest_per_key,
    value_intervals,
)
from tests.helpers import row_multiset, get_physical_plan, session_settings, utc

KEYS = ["hot", "hot", "hot", "cold", "rare"]
TIMES = [utc("1969-12-31T20:00") + timedelta(minutes=20 * step) for step in range(40)]


def make_time_series(seed, values, size):
    """Generate a random time series with at most one value per (key, time) pair."""
    rng = Random(seed)
    return {
        (rng.choice(KEYS), rng.choice(TIMES)): rng.choice(values) for _ in range(size)
    }


def test_latest_per_key_returns_entire_row(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "first"),
        ("a", 1, 2, None),
        ("b", None, 1, "x"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, line int, text string")
    assert row_multiset(latest_per_key(df, ["key"], ["time", "line"])) == row_multiset(
        rows[2:]
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_aggregate_preceding_is_independent_of_block_width(
    spark, block_width, descending
):
    rng = Random(1)
    rows = [(rng.choice(KEYS), n, rng.choice([None, None, 1, 5])) for n in range(60)]

    def sum_preceding(key, position):
        preceding = range(position + 1, len(rows)) if descending else range(position)
        values = [
            value
            for row_key, n, value in rows
            if row_key == key and value and n in preceding
        ]
        return sum(values) if values else None

    aggregated_df = aggregate_preceding(
        spark.createDataFrame(rows, "key string, n int, value bigint"),
        "value",
        F.sum,
        keys=["key"],
        order=["n"],
        block=F.floor(F.col("n") / block_width),
        descending=descending,
    )
    assert row_multiset(aggregated_df) == row_multiset(
        (key, n, sum_preceding(key, n)) for key, n, _ in rows
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_latest_fact(spark, strictly_before):
    facts = make_time_series(1, [1, 2, None], 25) | {
        (None, TIMES[0]): 7,
        ("hot", None): 7,
    }
    rows = [
        *make_time_series(2, [None], 80),
        (None, TIMES[-1]),
        ("hot", None),
        ("new", TIMES[-1]),
    ] * 2

    def get_latest_fact(key, time):
        candidates = [
            (fact_time, value)
            for (fact_key, fact_time), value in facts.items()
            if key
            and time
            and fact_time
            and fact_key == key
            and (fact_time, strictly_before) <= (time, False)
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, time timestamp"),
        spark.createDataFrame(
            [(*key_time, value) for key_time, value in facts.items()],
            "key string, at timestamp, v int",
        ),
        ["key"],
        row_time="time",
        fact_time="at",
        strictly_before=strictly_before,
    )
    assert row_multiset(joined_df) == row_multiset(
        (*row, *get_latest_fact(*row)) for row in rows
    )


@pytest.mark.parametrize("block_s", [60, 3600, 3 * 3600, 10**9])
def test_value_intervals_are_merged_across_blocks(spark, block_s):
    observations = make_time_series(3, ["a", "a", "a", "b", None], 150)
    expected = []
    for key in set(KEYS):
        history = sorted(
            (time, value)
            for (row_key, time), value in observations.items()
            if row_key == key
        )
        runs = [list(run) for _, run in groupby(history, key=lambda entry: entry[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, end_times)
        ]

    rows = [(*key_time, value) for key_time, value in observations.items()]
    df = spark.createDataFrame(rows, "key string, time timestamp, value string")
    assert row_multiset(
        value_intervals(df, ["key"], "time", "value", block_s)
    ) == row_multiset(expected)


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    lookup_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        summary_df = joined_df.agg(F.count("*"), F.max("payload"), F.max("count"))
        assert summary_df.collect()[0][0] == 90_000
        return "skew=true" in get_physical_plan(summary_df)

    with session_settings(spark, skew_join_settings):
        assert uses_skew_join(lookup_join(df, lookup_df, ["key"]))
        assert not uses_skew_join(df.join(lookup_df, "key"))
