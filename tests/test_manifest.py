import os
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall import InvalidSettings
from landfall.sources import selection as selecting
from landfall.sources.manifest import source_file
from landfall.sources.readers import read_feed
from landfall.sources.selection import select_files, select_periods
from landfall.sources.walk import walk_files
from tests.helpers import LocalLandingArea, row_multiset, sorted_values, utc

FILE_TREE = {
    1: "feed/2024/11/22/a.json",
    2: "feed/2024/11/23/b.json",
    3: "feed/2024/11/23/c.ndjson",
    4: "feed/2024/11/23/d.json.gz",
    5: "feed/2024/11/24/04/e.json",
    6: "feed/2024/11/24/5/f.json",
    7: "feed/eu/2024/11/25/g.json",
    8: "feed/2024/13/40/h.json",
    9: "feed/notes.json",
    10: "feed_other/2024/11/23/i.json",
    11: "feed/2024/11/23/j.JSON",
    12: "feed/2024/11/23/_k.json",
    13: "feed/2024/11/23/_l=1.json",
    14: "feed/2024/11/23/json/m.json",
    15: "feed/2024/11/24/5/region=eu/n.json",
    16: "feed/2024/11/22/sent again/2024/11/26/json",
    17: "feed/2024/11/23/_retry/.again/o.json",
    18: "feed/_replay/2024/11/25/p.json",
    19: "feed/2024/11/23/_part=1/q.json",
}
HOURS_STRATEGY = st.integers(0, 4 * 24)


@pytest.fixture
def tree(landing):
    for file_id, path in FILE_TREE.items():
        landing.put_lines(path, {"number": file_id})
    landing.put("feed/2024/11/23/empty.json", "")
    landing.put("feed/2024/note of 12:00.txt", "no feed file")
    return landing


def taken(spark, feed, selection):
    file_ids = (
        sorted_values(read_feed(spark, feed, selection), "number")
        if selection.files
        else []
    )
    assert selection.files == len(file_ids)
    return file_ids


@pytest.mark.parametrize(
    ("period", "catchup", "file_type", "numbers"),
    [
        ("2024/11/23", False, "json", [2, 3, 14, 17, 19]),
        ("2024/11/23", False, "json.gz", [4]),
        ("2024/11/24", False, "json", [5, 6, 15]),
        ("2024", False, "json", [1, 2, 3, 5, 6, 8, 14, 15, 16, 17, 19]),
        ("2024/11/2", False, "json", []),
        ("2024/11/2*", False, "json", []),
        ("notes.json", False, "json", []),
        ("2024/11/23", True, "json", [2, 3, 5, 6, 7, 16, 18]),
        ("2024/11/24/05", True, "json", [6, 7, 16, 18]),
        ("2025/1/1", True, "json", []),
    ],
)
def test_load_reads_exactly_the_matching_files(
    spark, tree, period, catchup, file_type, numbers
):
    feed = tree.feed(file_type)
    assert taken(spark, feed, select_files(spark, feed, period, catchup)) == numbers


def test_overlapping_periods_select_each_file_once(spark, tree):
    feed = tree.feed()
    selection = select_periods(
        spark, feed, ["2024/11/24", "2024/11/24/04", "2024/11/24", "1999"]
    )
    assert taken(spark, feed, selection) == [5, 6, 15]


def test_directory_with_many_files_is_passed_to_reader_as_one_path(spark, landing):
    for file_id in range(40):
        landing.put_lines(f"feed/2024/11/23/{file_id}.json.gz", {"number": file_id})
    undated_file = landing.put("feed/2024/11/23/ü 100% [x]+/undated.json.gz", "")
    undated_file.write_text(
        "Made up for the test: no gzip, so opening it would fail the load."
    )

    feed = landing.feed("json.gz")
    selection = select_files(spark, feed, "2024/11/01", catchup=True)
    assert len(selection.locations) == 1
    assert taken(spark, feed, selection) == list(range(40))


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.sets(HOURS_STRATEGY, min_size=1, max_size=8), HOURS_STRATEGY)
def test_catchup_equals_union_of_individual_periods(
    spark, tmp_path_factory, hours, start
):
    def format_period(hour):
        return f"{utc('2024-12-30') + timedelta(hours=hour):%Y/%m/%d/%H}"

    landing = LocalLandingArea(tmp_path_factory.mktemp("landing"))
    for hour in hours:
        landing.put_lines(f"feed/{format_period(hour)}/a.json", {"number": hour})
    feed = landing.feed(schema="number int")
    expected = sorted(n for n in hours if n >= start)
    assert (
        taken(
            spark, feed, select_files(spark, feed, format_period(start), catchup=True)
        )
        == expected
    )
    assert (
        taken(
            spark, feed, select_periods(spark, feed, list(map(format_period, expected)))
        )
        == expected
    )


def test_selection_is_unchanged_without_prelisting_top_directories(
    spark, tree, monkeypatch
):
    expected = select_files(spark, tree.feed(), "2024/11/23", catchup=True)
    monkeypatch.setattr("landfall.sources.walk._FOLDERS_KNOWN_BEFOREHAND", 0)
    assert select_files(spark, tree.feed(), "2024/11/23", catchup=True) == expected


@pytest.mark.parametrize("days", [30, 3 * 365])
def test_catchup_does_not_collect_directories_before_start(
    spark, landing, monkeypatch, days
):
    for days_ago in range(days):
        landing.put(
            f"feed/{utc('2024-11-30') - timedelta(days_ago):%Y/%m/%d}/a.json", "{}"
        )
    collected_rows = []
    original_summarise = selecting._summarise

    def summarise_spy(*args):
        collected_rows.extend(original_summarise(*args))
        return collected_rows

    monkeypatch.setattr(selecting, "_summarise", summarise_spy)
    assert select_files(spark, landing.feed(), "2024/11/30", catchup=True).files == 1
    assert [row.directory for row in collected_rows] == ["feed/2024/11/30"]


def test_catchup_rejects_incomplete_start_date(spark, tree):
    with pytest.raises(InvalidSettings):
        select_files(spark, tree.feed(), "2024/11", catchup=True)


def test_missing_or_unpartitioned_feed_selects_no_files(spark, landing):
    assert walk_files(spark, landing.root).isEmpty()
    assert not select_files(spark, landing.feed(), "2024/11/23", catchup=True).files
    landing.put_lines("feed/notes.json", {})
    assert not select_files(spark, landing.feed(), "2024/11/23", catchup=True).files


def test_listing_and_reading_preserve_special_characters_in_paths(spark, tmp_path):
    landing = LocalLandingArea(tmp_path / "drop [zone] 100%")
    names = ["a (copy)", "b [1]", "c+{d}", "e%20f", "ü, 🛰"]
    paths = [f"feed/{{eu}}/2024/11/23/{name}.json" for name in names]
    for path in paths:
        landing.put_lines(path, {"path": path})
    assert sorted_values(walk_files(spark, landing.root), "file_path") == paths

    feed = landing.feed()
    df = read_feed(spark, feed, select_files(spark, feed, "2024/11/23", catchup=True))
    assert row_multiset(
        df.select("path", source_file(df, landing.root))
    ) == row_multiset(zip(paths, paths))


def test_walk_files_lists_all_files_recursively(any_session, tmp_path):
    landing = LocalLandingArea(tmp_path / "drop [zone] 100%20")
    assert walk_files(any_session, landing.root).isEmpty()
    paths = [*FILE_TREE.values(), "top", "f/_tmp/.ü+{b}%20", "f/1/2/3/4/5/6/7/deep"]
    files = {path: landing.put(path, "x" * size) for size, path in enumerate(paths)}
    modified_at = utc("2024-11-23T05:00")
    for file in files.values():
        os.utime(file, (0, modified_at.timestamp()))
    expected = [
        (path, file.stat().st_size, modified_at) for path, file in files.items()
    ]
    assert row_multiset(walk_files(any_session, landing.root)) == row_multiset(expected)
