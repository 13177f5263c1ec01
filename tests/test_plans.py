"""Test physical plan properties that affect performance at scale but do not show up in results."""

import re
from datetime import date

import pytest

from landfall import FEED_RULES
from landfall.intel import jobs as intel
from landfall.monitoring import jobs as monitoring
from landfall.operators.stamping import stamp
from landfall.sources import jobs as selection
from landfall.sources.readers import read_feed
from landfall.sources.selection import select_files
from landfall.sources.walk import walk_files
from tests.helpers import get_physical_plan


def get_scanned_fields(df):
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


@pytest.mark.parametrize("table_name", FEED_RULES)
def test_batch_uses_single_scan_without_shuffle_or_python_udfs(
    spark, landing, table_name
):
    landing.put_lines(
        "feed/2024/11/23/a.json", {"event": {"id": 1}, "raw_data": {"ports": [22]}}
    )
    df = read_feed(spark, landing.feed(), select_files(spark, landing.feed(), "2024"))
    plan = get_physical_plan(
        FEED_RULES[table_name](stamp(df, "day", date(2024, 12, 7)))
    )
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Python", plan)


def test_file_listing_does_not_scan_files(spark, landing):
    landing.put("feed/a.json", "{}")
    assert "Scan" not in get_physical_plan(walk_files(spark, landing.root))


def test_period_filter_is_pushed_down_to_stored_listing(spark, awkward_data):
    plan = get_physical_plan(selection.select_period(spark, awkward_data))
    assert "StringStartsWith(file_path,scanner/2024/11/23/)" in plan


@pytest.mark.parametrize(
    ("job", "unneeded"),
    [
        (intel.event_current_indicators, {"file_path", "info", "org", "tag"}),
        (intel.indicator_sightings, {"file_path", "info", "raw_data", "sensor"}),
        (intel.hits_with_reputation, {"file_path", "hostname", "raw_data"}),
        (monitoring.feed_column_profile, {"cve", "ports", "tags"}),
        (monitoring.overwritten_periods, {"batch_columns", "table_columns"}),
    ],
)
def test_reports_prune_unused_fields(spark, awkward_data, job, unneeded):
    scanned_fields = get_scanned_fields(job(spark, awkward_data))
    assert scanned_fields and scanned_fields.isdisjoint(unneeded)
