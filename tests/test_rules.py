from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from landfall import FEED_RULES, InvalidSettings, SchemaConflict, ingest
from landfall.datasets import read_dataset
from landfall.intel.sharing import mask_sources
from landfall.operators import reshape, rules
from landfall.operators.jobs import apply_feed_rule
from landfall.operators.stamping import get_grain, load_stamp, stamp
from landfall.schemas import as_struct
from tests.helpers import row_multiset, sorted_values, utc

LOAD_DAY = date(2024, 12, 7)


def loaded(landing, warehouse, table_name, *records):
    landing.put_lines("feed/2024/11/23/a.json", *records)
    table = warehouse.table(table_name, "loaded_on")
    ingest(landing.feed(), table, "2024/11/23", loaded_at=LOAD_DAY)
    assert table.read().count() == len(records)
    return table.read()


def test_load_stamp_truncates_to_utc_day_or_hour():
    loaded_at = datetime(
        2024, 12, 8, 1, 41, 27, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert load_stamp(get_grain("yyyy/MM/dd"), loaded_at) == LOAD_DAY
    assert load_stamp(get_grain("yyyy/MM/dd HH:mm:ss"), loaded_at) == utc(
        "2024-12-07T20:00"
    )
    with pytest.raises(InvalidSettings):
        get_grain("yyyy/MM")


def test_stamp_replaces_existing_column_case_insensitively(spark):
    batch_df = spark.createDataFrame([("x", 1)], "Seen string, `a.b` int")
    stamped_df = stamp(batch_df, "seen", LOAD_DAY)
    assert (stamped_df.columns, row_multiset(stamped_df)) == (
        ["a.b", "seen"],
        row_multiset([(1, LOAD_DAY)]),
    )


def test_envelope_fields_are_cast_to_strings_except_date_and_timestamps(
    any_session, landing, warehouse
):
    full_event = {
        "id": 7,
        "published": True,
        "date": "2024-01-01T23:00:00-05:00",
        "timestamp": "86400",
        "publish_timestamp": "0",
        "Org": {"unit": None, "name": "acme"},
        "Tag.list": [{"name": "red"}],
    }
    sparse_event = {
        "id": 8,
        "publish_timestamp": "x",
        "Tag.list": [],
        "loaded_on": "never",
    }
    df = loaded(
        landing,
        warehouse,
        "intel",
        {"Event": full_event, "extra": 1},
        {"Event": sparse_event},
        {},
    )

    assert df.schema == as_struct(
        """Org string, `Tag.list` string, date date, id string, publish_timestamp timestamp,
        published string, timestamp timestamp, loaded_on date"""
    )
    json_strings = ('{"name":"acme"}', '[{"name":"red"}]')
    assert row_multiset(df) == row_multiset(
        [
            (
                *json_strings,
                date(2024, 1, 1),
                "7",
                utc("1970-01-01"),
                "true",
                utc("1970-01-02"),
                LOAD_DAY,
            ),
            (None, "[]", None, "8", None, None, None, LOAD_DAY),
            (*[None] * 7, LOAD_DAY),
        ]
    )


def test_accepts_null_envelopes_but_rejects_string_envelopes(landing, warehouse):
    assert sorted_values(
        loaded(landing, warehouse, "intel", {"event": None}), "date"
    ) == [None]
    with pytest.raises(SparkRuntimeException, match="should hold an object"):
        loaded(
            landing, warehouse, "partner", {"event": {"id": 1}}, {"event": "withdrawn"}
        )
    assert not warehouse.table("partner").exists()


def test_rejects_batch_without_envelope_column(landing, warehouse):
    with pytest.raises(SchemaConflict, match="event is required"):
        loaded(landing, warehouse, "intel", {"report": {"uuid": "u"}})
    assert not warehouse.table("intel").exists()


def test_scalars_to_string_formats_timestamps_in_utc(any_session):
    batch_df = any_session.createDataFrame(
        [(utc("2024-11-03T04:30:00.5"), 1)], "t timestamp, n int"
    )
    assert row_multiset(
        reshape.scalars_to_string(batch_df, keep=["n"])
    ) == row_multiset([("2024-11-03 04:30:00.5", 1)])


def test_nested_field_rename_preserves_position_type_and_null_parents(
    landing, warehouse
):
    raw_data = {"ports": [22], "temporal_data": {"peak": 3}, "web": {"path": "/"}}
    df = loaded(
        landing, warehouse, "scanner", {"raw_data": raw_data}, {"raw_data": None}
    )
    assert df.schema["raw_data"].dataType.names == ["ports", "temporal_data_str", "web"]
    assert sorted_values(df, "raw_data") == [((22,), (3,), ("/",)), None]


@pytest.mark.parametrize(
    "schema", ["raw_data struct<ports:int>", "raw_data string", "ip string"]
)
def test_rename_is_noop_when_field_is_missing(spark, schema):
    batch_df = spark.createDataFrame([], schema)
    assert rules.rename_temporal_data(batch_df) is batch_df


def test_parse_scan_time_accepts_strings_and_timestamps(any_session):
    scan_time = utc("2024-01-01T03:00")
    string_df = any_session.createDataFrame(
        [("2024-01-01T05:00:00+02:00",), ("bad",)], ["scan_time"]
    )
    assert sorted_values(rules.parse_scan_time(string_df), "scan_time") == [
        scan_time,
        None,
    ]
    timestamp_df = any_session.createDataFrame([(scan_time,)], ["scan_time"])
    assert sorted_values(rules.parse_scan_time(timestamp_df), "scan_time") == [
        scan_time
    ]


def test_tag_serialization_is_independent_of_other_rows(landing, warehouse):
    tag_lists = [[{"a": 1}], [{"b": 1.5, "a": None}], [], None]
    df = loaded(landing, warehouse, "vulns", *({"cveTags": tags} for tags in tag_lists))
    assert sorted_values(df, "cveTags") == [
        (),
        ('{"a":1}',),
        ('{"b":1.5,"a":null}',),
        None,
    ]


@pytest.mark.parametrize(
    ("value", "data_type", "tags"),
    [
        ('["a","b"]', "string", ("a", "b")),
        ("x", "string", None),
        (["disputed"], "array<string>", ("disputed",)),
        ([(["d"],)], "array<struct<tags:array<string>>>", ('{"tags":["d"]}',)),
        (5, "int", None),
    ],
)
def test_tags_of_any_type_are_normalized_to_string_array(spark, value, data_type, tags):
    normalized_df = rules.pin_tag_list(
        spark.createDataFrame([(value,)], f"cveTags {data_type}")
    )
    assert (normalized_df.dtypes, sorted_values(normalized_df, "cveTags")) == (
        [("cveTags", "array<string>")],
        [tags],
    )


@pytest.mark.parametrize(
    ("dataset", "table_name"),
    [
        *(("event_envelopes", name) for name in FEED_RULES),
        *(("scan_records", name) for name in ("scanner", "services", "vulns")),
    ],
)
def test_feed_rules_preserve_row_count(spark, awkward_data, dataset, table_name):
    cleaned_df = apply_feed_rule(spark, awkward_data, dataset, table_name)
    assert (
        len(cleaned_df.collect()) == read_dataset(spark, awkward_data, dataset).count()
    )


def test_batch_is_unchanged_when_table_has_no_rule(spark):
    batch_df = spark.range(1)
    assert rules.get_rule("anything", FEED_RULES)(batch_df) is batch_df


@pytest.mark.parametrize("stamp_value", [LOAD_DAY, utc("2024-12-07T01:00")])
def test_mask_sources_nulls_source_ip_and_computes_age_in_utc_days(
    any_session, stamp_value
):
    hits = [("192.0.2.1", utc("2024-12-05T23:59")), (None, None)]
    batch_df = any_session.createDataFrame(hits, "src_ip string, hit_at timestamp")
    masked_df = mask_sources(stamp(batch_df, "loaded", stamp_value))
    assert row_multiset(masked_df.select("src_ip", "age_days")) == row_multiset(
        [(None, 2), (None, None)]
    )
