"""Compare estimates with exact results, on sample data and on sets that exceed sketch capacity."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from landfall.intel import estimates, expected, jobs
from landfall.monitoring.expected import SORTED_DELIVERY_DELAYS
from landfall.monitoring.jobs import approx_delivery_delay
from tests.helpers import row_multiset, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_data):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_data


def test_delay_quantile_rank_error_is_within_one_percent(spark, data_dir):
    delays_by_feed = dict(run_sql(data_dir, SORTED_DELIVERY_DELAYS).fetchall())
    rows = approx_delivery_delay(spark, data_dir).collect()
    assert sorted(row.feed for row in rows) == sorted(delays_by_feed)
    for feed, file_count, *quantiles, max_delay in rows:
        delays = delays_by_feed[feed]
        assert (file_count, max_delay) == (len(delays), delays[-1])
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((q - 0.01) * file_count)
            max_rank = math.ceil((q + 0.01) * file_count)
            assert estimate in delays[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_sources_is_within_tolerance(spark, data_dir):
    exact_rows = sorted(run_sql(data_dir, expected.EXACT_DISTINCT_SOURCES).fetchall())
    rows = sorted(jobs.approx_distinct_sources(spark, data_dir).collect())
    for row, exact_row in zip(rows, exact_rows, strict=True):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_heavy_sources_finds_all_heavy_hitters(spark, data_dir):
    counts = dict(run_sql(data_dir, expected.EXACT_SOURCE_COUNTS).fetchall())
    total = sum(counts.values())
    rows = jobs.approx_heavy_sources(spark, data_dir).collect()
    assert {row.ip for row in rows} >= {
        ip for ip, n in counts.items() if n >= 0.005 * total
    }
    for ip, records, total_records in rows:
        assert counts[ip] >= 0.004 * total and total_records == total
        assert records == pytest.approx(counts[ip], abs=0.001 * total)


def test_approx_feed_overlap_is_within_tolerance(spark, data_dir):
    feed_rows = run_sql(data_dir, expected.ADDRESSES_PER_FEED).fetchall()
    ips_by_feed = {feed: set(ips) for feed, ips in feed_rows}
    rows = sorted(jobs.approx_feed_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(ips_by_feed), 2))
    for row in rows:
        a = ips_by_feed[row.source_a]
        b = ips_by_feed[row.source_b]
        assert (row.size_a, row.size_b) == pytest.approx((len(a), len(b)), rel=0.03)
        assert row.shared == pytest.approx(len(a & b), abs=0.03 * len(a | b))


def make_addresses(spark, start, end):
    return spark.range(start, end).select(F.col("id").cast("string").alias("ip"))


def test_large_set_overlap_estimates_ignore_duplicates(spark):
    a, b, empty = (
        make_addresses(spark, *bounds)
        for bounds in [(0, 400_000), (300_000, 500_000), (0, 0)]
    )
    baseline_df = estimates.estimate_overlaps({"a": a, "b": b, "none": empty})
    with_duplicates_df = estimates.estimate_overlaps(
        {"a": a.union(a).repartition(3), "b": b, "none": empty}
    )
    assert row_multiset(baseline_df) == row_multiset(with_duplicates_df)

    ab_overlap, empty_overlap, _ = sorted(baseline_df.collect())
    assert ab_overlap[2:] == pytest.approx((400_000, 200_000, 100_000), rel=0.03)
    assert empty_overlap[3:] == (0, 0)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ip = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 120 == 1, "warm")
    scans_df = spark.range(600_000).select(
        ip.otherwise(F.col("id").cast("string")).alias("ip")
    )
    heavy_hitters = {
        row.ip: row.records for row in estimates.find_heavy_hitters(scans_df).collect()
    }
    assert heavy_hitters == pytest.approx({"hot": 200_000, "warm": 5_000}, abs=600)
    assert estimates.find_heavy_hitters(scans_df.filter("ip = 'nobody'")).isEmpty()
