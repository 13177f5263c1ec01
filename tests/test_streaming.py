import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from landfall import InvalidSettings, follow_feed
from landfall.datasets import SCHEMAS
from landfall.sources.readers import stream_feed
from landfall.streaming import views
from landfall.streaming.ingest import load_distinct
from tests.helpers import (
    LocalLandingArea,
    row_multiset,
    sorted_values,
    list_table_files,
    utc,
)

SAT, SUN = date(2024, 12, 7), date(2024, 12, 8)


@pytest.fixture
def table(warehouse):
    return warehouse.table("t", "part")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def arrivals(spark, landing):
    """Return a generator function that writes batches of records to the landing area.

    It yields a new streaming DataFrame after each batch to simulate a restart.
    """

    def generate_streams(dataset, *batches):
        for index, records in enumerate(batches):
            landing.put_lines(f"feed/{index}.json", *records)
            yield stream_feed(spark, landing.feed(schema=SCHEMAS[dataset]))

    return generate_streams


def test_files_are_loaded_exactly_once_including_late_arrivals(
    landing, table, checkpoint
):
    feed = landing.feed(schema="id int")
    follow_feed(feed, table, checkpoint)
    assert not table.exists()

    landing.put_lines("feed/2024/11/23/a [1].json", {"id": 1}, {"id": 1})
    for ignored_name in ("b.jsonl", "_part=1.json"):
        landing.put_lines(f"feed/2024/11/23/{ignored_name}", {"id": 9})
    follow_feed(feed, table, checkpoint, loaded_at=SAT)
    late_file = landing.put_lines("feed/2020/01/01/_retry/late.json", {"id": 2})
    os.utime(late_file, (0, utc("2020-01-01").timestamp()))
    follow_feed(feed, table, checkpoint, loaded_at=SUN)
    files_before_rerun = list_table_files(table)
    follow_feed(feed, table, checkpoint)

    assert row_multiset(table.read()) == row_multiset(
        [(1, None, SAT), (1, None, SAT), (2, None, SUN)]
    )
    assert list_table_files(table) == files_before_rerun


@pytest.mark.parametrize(
    ("file_type", "settings", "content"),
    [
        ("csv.gz", {}, "id\n1\n2\n"),
        ("json", {"strict": True}, '{"id": 1}\n{"id": 2}\n'),
        ("stix", {"multiline": True, "strict": True}, '[{"id": 1},\n{"id": 2}]'),
        ("stix.gz", {"multiline": True, "strict": True}, '[{"id": 1},\n{"id": 2}]'),
        ("xml", {"row_tag": "i"}, "<r><i><id>1</id></i><i><id>2</id></i></r>"),
    ],
)
def test_streaming_supports_all_text_formats(
    tmp_path, table, checkpoint, file_type, settings, content
):
    landing = LocalLandingArea(tmp_path / "drop [zone]")
    landing.put(f"feed/2024/11/23/a+{{b}}.{file_type}", content)
    landing.put(f"feed/2024/11/23/empty.{file_type}", "")
    follow_feed(landing.feed(file_type, schema="id int", **settings), table, checkpoint)
    assert sorted_values(table.read(), "id") == [1, 2]


def test_streaming_requires_declared_schema(spark, landing):
    with pytest.raises(InvalidSettings):
        stream_feed(spark, landing.feed())


@pytest.mark.parametrize("fatal_batch", [0, 2])
def test_crash_after_write_does_not_duplicate_records(
    monkeypatch, landing, table, checkpoint, fatal_batch
):
    for index in range(3):
        landing.put_lines(f"feed/{index}.json", {"id": index})
    feed = landing.feed(schema="id int")

    def write_then_fail(batch, mode, origin, write=table.write):
        result = write(batch, mode, origin)
        if origin.position.batch_id == fatal_batch:
            raise RuntimeError("a crash made up for the test")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(table, "write", write_then_fail)
        follow_feed(feed, table, checkpoint, batch_bytes=1)
    assert len(follow_feed(feed, table, checkpoint, batch_bytes=1)) == 2 - fatal_batch

    assert sorted_values(table.read(), "id") == [0, 1, 2]
    assert sorted_values(table.history(), "added_records") == [1, 1, 1]


def test_new_checkpoint_is_not_treated_as_replay(landing, table, checkpoint):
    landing.put_lines("feed/a.json", {"id": 1})
    for attempt in ("first", "second"):
        follow_feed(landing.feed(schema="id int"), table, f"{checkpoint}/{attempt}")
    assert sorted_values(table.read(), "id") == [1, 1]


def test_schema_can_evolve_on_restart(landing, table, checkpoint):
    record = {"r": {"a": 1, "b": 2}, "c": 3}
    landing.put_lines("feed/a.json", record)
    follow_feed(
        landing.feed(schema="r struct<a:int>"), table, checkpoint, loaded_at=SAT
    )
    initial_files = list_table_files(table)
    landing.put_lines("feed/b.json", record)
    evolved_feed = landing.feed(schema="r struct<a:int, b:int>, c int")
    follow_feed(evolved_feed, table, checkpoint, loaded_at=SUN)

    assert row_multiset(table.read()) == row_multiset(
        [((1, None), None, None, SAT), ((1, 2), None, 3, SUN)]
    )
    assert initial_files.items() <= list_table_files(table).items()


def test_load_distinct_deduplicates_across_restarts(arrivals, table, checkpoint):
    old_hit = {"hit_id": 1, "hit_at": "2001-01-01"}
    undated_hit = {"hit_id": 2}
    recent_hit = {"hit_id": 1, "hit_at": "2024-12-07"}
    batches = [
        [old_hit, undated_hit, undated_hit],
        [recent_hit],
        [old_hit, undated_hit],
    ]
    for hits_df in arrivals("sinkhole_hits", *batches):
        load_distinct(hits_df, table, checkpoint, "hit_at")
    assert row_multiset(table.read().select("hit_id", "part")) == row_multiset(
        [(1, date(2001, 1, 1)), (1, SAT), (2, None)]
    )


def test_late_record_does_not_overwrite_newer_classification(
    arrivals, table, checkpoint
):
    def make_scan(day, classification, packets=None, ip="a"):
        return {
            "ip": ip,
            "seen_at": f"2024-12-0{day}",
            "classification": classification,
            "packets": packets,
        }

    first_batch = [
        make_scan(3, "malicious", 5),
        make_scan(4, None),
        make_scan(1, None, ip="b"),
        {"ip": "undated"},
    ]
    for scans_df in arrivals(
        "scan_records",
        first_batch,
        [make_scan(1, "ancient", 2), make_scan(3, "benign")],
    ):
        views.track_scanners(scans_df, table, checkpoint)
    assert row_multiset(views.read_scanner_state(table)) == row_multiset(
        [
            ("a", utc("2024-12-01"), utc("2024-12-04"), 4, 7, "benign"),
            ("b", utc("2024-12-01"), utc("2024-12-01"), 1, 0, None),
        ]
    )


def test_state_is_appended_per_batch_and_compacted_after_doubling(
    monkeypatch, arrivals, table, checkpoint
):
    monkeypatch.setattr("landfall.tables.merge._LEAST_APPENDS_PER_FOLD", 1)
    batches = (
        [{"ip": ip, "seen_at": "2024-12-01"} for ip in ips]
        for ips in ("abc", "aa", "ab")
    )
    for scans_df in arrivals("scan_records", *batches):
        views.track_scanners(scans_df, table, checkpoint)
    assert row_multiset(
        table.history().select("sequence", "operation", "added_records")
    ) == row_multiset(
        [(1, "create", 3), (2, "append", 1), (3, "append", 2), (4, "overwrite", 3)]
    )
    assert sorted_values(views.read_scanner_state(table), "records") == [1, 2, 4]


def test_late_hits_update_past_hourly_aggregates(arrivals, table, checkpoint):
    first_batch = [
        {"hit_at": "2024-12-07T09:59:59"},
        {"hit_at": "2024-12-08T00:00:00"},
        {},
    ]
    late_batch = [{"hit_at": "2024-12-07T09:00:00", "family": "unknown", "bytes_in": 4}]
    for hits_df in arrivals("sinkhole_hits", first_batch, late_batch):
        views.track_hourly_activity(hits_df, table, checkpoint)
    assert row_multiset(table.read()) == row_multiset(
        [
            (utc("2024-12-07T09:00"), "unknown", 2, 4, utc("2024-12-07T09:59:59"), SAT),
            (utc("2024-12-08"), "unknown", 1, 0, utc("2024-12-08"), SUN),
        ]
    )


def test_alerts_are_raised_once_per_source_ip_domain_and_day(
    spark, arrivals, table, checkpoint
):
    def make_hit(hostname, hour):
        return {
            "src_ip": "a",
            "hostname": hostname,
            "hit_at": f"2024-12-07T0{hour}:00:00",
        }

    watchlist_df = spark.createDataFrame([("bad.test", 2)], ["domain", "reports"])
    batches = [
        [make_hit("fine.test", 1)],
        [make_hit("bad.test", 5)],
        [make_hit(" BAD.test", 3)],
    ]
    for hits_df in arrivals("sinkhole_hits", *batches):
        views.raise_alerts(hits_df, watchlist_df, table, checkpoint)
    assert row_multiset(table.read()) == row_multiset(
        [("a", "bad.test", 2, utc("2024-12-07T03:00"), 2, SAT)]
    )


def test_late_file_does_not_regress_feed_freshness(arrivals, table, checkpoint):
    def make_file_record(path, day):
        return {"file_path": path, "size_bytes": 1, "modified_at": f"2024-12-0{day}"}

    first_batch = [
        make_file_record("a/2024/12/01/x", 2),
        make_file_record("b/2024/12/02/06/x", 2),
        make_file_record("c/x", 2),
    ]
    late_batch = [
        make_file_record("a/2024/11/01/x", 5),
        make_file_record("a/2024/12/09/_SUCCESS", 9),
    ]
    for files_df in arrivals("landing_files", first_batch, late_batch):
        views.track_arrivals(files_df, table, checkpoint)
    assert row_multiset(views.read_feed_freshness(table)) == row_multiset(
        [
            ("a", 2, 2, utc("2024-12-05"), utc("2024-12-01"), 30),
            ("b", 1, 1, utc("2024-12-02"), utc("2024-12-02T06:00"), 0),
            ("c", 1, 1, utc("2024-12-02"), None, None),
        ]
    )
