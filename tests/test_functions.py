import ipaddress
from datetime import date

import pytest
from pyspark.sql import functions as F

from landfall import InvalidSettings
from landfall.functions import json_text, network, paths, text, times
from tests.helpers import plain, utc


def assert_maps(spark, function, cases, input_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
    results = df.select("value", function(F.col("value"))).collect()
    assert dict(map(plain, results)) == {
        value: plain(expected) for value, expected in cases.items()
    }


def test_parse_instant_applies_offsets_and_defaults_to_utc(any_session):
    valid = {
        "2024-01-01": utc("2024-01-01"),
        " 2024-01-01 05:00:00 ": utc("2024-01-01T05:00"),
        "2024-01-01T05:00:00.123456Z": utc("2024-01-01T05:00:00.123456"),
        "2024-01-01T05:00:00+02:00": utc("2024-01-01T03:00"),
        "2024-11-03 01:30:00-03:30": utc("2024-11-03T05:00"),
    }
    out_of_range = ["2024-02-30", "2024-01-01 24:00:00"]
    invalid = [*out_of_range, "01/02/2024", "2024-01-01\n", "now", "", None]
    assert_maps(any_session, times.parse_instant, valid | dict.fromkeys(invalid))


def test_parse_day_ignores_utc_offset(any_session):
    cases = {
        "2024-01-01T23:30:00-05:00": date(2024, 1, 1),
        "2024-02-29 ": date(2024, 2, 29),
        "2024-01-01T99:00:00": None,
        "2024-13-40": None,
    }
    assert_maps(any_session, times.parse_day, cases)


def test_parse_epoch_truncates_fractions_and_rejects_milliseconds(any_session):
    valid = {
        "0": utc("1970-01-01"),
        " +1704067200.9 ": utc("2024-01-01"),
        "-1.9": utc("1969-12-31T23:59:59"),
    }
    invalid = ["1704067200000", "1e9", "x", "", None]
    assert_maps(any_session, times.parse_epoch, valid | dict.fromkeys(invalid))


def test_day_and_hour_truncation_uses_utc(any_session):
    timestamps = [utc("2024-01-01T00:59:59.999999"), utc("1969-12-31T23:59:59.5")]
    days = {ts: ts.date() for ts in timestamps}
    hours = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    assert_maps(any_session, times.utc_day, days, "timestamp")
    assert_maps(any_session, times.utc_hour, hours, "timestamp")


def test_seconds_between_rounds_down(spark):
    start = F.lit(utc("2024-01-01T00:00:01"))
    cases = {utc("2024-01-01T00:00:02.9"): 1, utc("2024-01-01T00:00:00.9"): -1}
    assert_maps(
        spark, lambda end: times.seconds_between(start, end), cases, "timestamp"
    )


def test_file_period_is_parsed_from_directory_suffix(any_session):
    valid = {
        "feed/2024/11/23/a.json": utc("2024-11-23"),
        "feed/2024/1/2/3/a.json": utc("2024-01-02T03:00"),
        "feed/eu/2023/2024/11/23/05/a.json": utc("2024-11-23T05:00"),
        "2024/11/23/a.json": utc("2024-11-23"),
    }
    out_of_range = ["2024/11/31", "2024/11/23/24"]
    folders = [*out_of_range, "2024/11/23/x", "x2024/11/23", "2024/11", "2024/١١/23"]
    invalid = [f"feed/{folder}/a.json" for folder in folders] + [
        "feed/2024/11/23",
        "a.json",
    ]
    assert_maps(any_session, paths.file_period, valid | dict.fromkeys(invalid))


def test_paths_split_into_feed_directory_and_ancestors(spark):
    def split_path(path):
        directory = paths.extract_directory(path)
        return F.struct(
            paths.extract_feed(path), directory, paths.ancestor_paths(directory, skip=1)
        )

    assert_maps(
        spark, split_path, {"a/b/c/d": ("a", "a/b/c", ["b", "b/c"]), "d": ("d", "", [])}
    )


@pytest.mark.parametrize(
    "period", ["2024/11", "2024/11/31", "2024/11/23/24", "2024/11/23/", ""]
)
def test_require_period_rejects_invalid_periods(period):
    with pytest.raises(InvalidSettings):
        paths.require_period(period)


def test_is_json_object_requires_single_complete_object(spark):
    # The malformed lines are synthetic test data.
    valid = '{"a": {"b": [1, "}"]}, "c": true}'
    truncated = [valid[:end] for end in range(len(valid))]
    invalid = [
        f"{valid} x",
        valid * 2,
        f"{valid}}}",
        f"[{valid}]",
        "{'a': 1}",
        "null",
        "1",
        None,
    ]
    objects = [valid, f" {valid}\t", "{}"]
    cases = dict.fromkeys(objects, True) | dict.fromkeys(truncated + invalid, False)
    assert_maps(spark, json_text.is_json_object, cases)


def test_string_list_preserves_strings_and_serializes_other_values(any_session):
    valid = {
        '["a", null]': ["a", None],
        "[]": [],
        '[1.5, true, {"z": ["é"], "a": null}]': ["1.5", "true", '{"z":["é"],"a":null}'],
    }
    invalid = ['["a"] x', '["a"', '{"a": 1}', '"[]"', "x", "", None]
    assert_maps(any_session, json_text.string_list, valid | dict.fromkeys(invalid))


def test_match_key_lowercases_ascii_letters_only(spark):
    assert_maps(spark, text.match_key, {" ÉXAMPLE.Test ": "Éxample.test", "\ta": "\ta"})


def test_ipv4_number_parses_only_valid_addresses(any_session):
    addresses = ["0.0.0.0", "192.0.2.1", "255.255.255.255"]
    valid = {ip: int(ipaddress.ip_address(ip)) for ip in addresses}
    invalid = ["192.0.2.01", "192.0.2.256", " 192.0.2.1", "192.0.2", "::1", "", None]
    assert_maps(any_session, network.ipv4_number, valid | dict.fromkeys(invalid))


def test_network_address_matches_standard_library(spark):
    address = network.ipv4_number(F.lit("203.0.113.201"))
    cases = {
        prefix_len: str(
            ipaddress.ip_network(
                f"203.0.113.201/{prefix_len}", strict=False
            ).network_address
        )
        for prefix_len in range(33)
    }
    assert_maps(
        spark,
        lambda n: network.int_to_ipv4(network.network_address(address, n)),
        cases,
        "int",
    )
