"""Test the ingestion workflows. The malformed lines and files are synthetic."""

from datetime import date
from itertools import islice

import pytest
from pyspark.sql import functions as F

from landfall import (
    InvalidSettings,
    LoadSettings,
    SchemaConflict,
    backfill,
    ingest,
    run_load,
)
from landfall.datasets import SCHEMAS
from landfall.intel.vulnerabilities import REVISION_RECORD_SCHEMA, revision_checks
from landfall.plans.backfill import repair_late_days
from landfall.plans.configured import ingest_configured
from landfall.plans.onboarding import onboard_feeds
from landfall.plans.quarantine import ingest_with_quarantine
from landfall.sources import balance
from tests.helpers import (
    row_multiset,
    sorted_values,
    count_listed_files,
    session_settings,
    list_table_files,
    utc,
)

LOAD_TIME = utc("2024-12-07T09:41:27")
LOAD_DAY = LOAD_TIME.date()


def november(day):
    return date(2024, 11, day)


@pytest.fixture
def table(warehouse):
    return warehouse.table("t", "stamp")


@pytest.fixture
def three_days(landing):
    landing.put_lines("feed/2024/11/20/a.json", {"id": 1}, {"id": 1})
    landing.put_lines("feed/2024/11/21/05/a.json", {"id": 2})
    landing.put_lines("feed/2024/11/21/b [1].json", {"id": 3})
    landing.put_lines("feed/2024/11/23/a.json", {"id": 4})
    return landing.feed()


def test_catchup_writes_one_commit_with_one_load_timestamp(three_days, table):
    report = ingest(
        three_days, table, "2024/11/21", catchup=True, grain="hour", loaded_at=LOAD_TIME
    )
    assert (report.status, report.operation) == ("loaded", "create")
    assert (report.directories, report.files, report.records) == (3, 3, 3)
    assert report.elapsed_s > 0
    assert row_multiset(table.read()) == row_multiset(
        (record_id, utc("2024-12-07T09:00")) for record_id in (2, 3, 4)
    )
    history_df = table.history().select("period_text", "files", "added_records")
    assert row_multiset(history_df) == row_multiset([("2024/11/21", 3, 3)])


def test_large_file_among_small_files_is_split_across_tasks(spark, landing, table):
    for record_id in range(100):
        landing.put_lines(f"feed/2024/11/20/{record_id}.json", {"id": record_id})
    landing.put_lines("feed/2024/11/20/large.json", *[{"text": "x" * 1000}] * 8000)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert ingest(landing.feed(), table, "2024/11/20").records == 8100
    assert (
        max(sorted_values(table.read().groupBy("_metadata.file_name").count(), "count"))
        < 3000
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_append_is_not_idempotent_and_overwrite_replaces_load_partition(
    three_days, table
):
    for _ in range(2):
        assert (
            ingest(three_days, table, "2024/11/20", loaded_at=november(21)).records == 2
        )
    for period in ("2024/11/21", "2024/11/23"):
        ingest(three_days, table, period, mode="overwrite", loaded_at=november(24))
    assert sorted_values(table.read(), "id") == [1, 1, 1, 1, 4]


def test_run_without_files_is_skipped_and_writes_nothing(three_days, table):
    assert ingest(three_days, table, "2024/11/22", mode="overwrite").status == "skipped"
    assert not table.exists() and not list_table_files(table)


@pytest.mark.parametrize(
    "settings", [{"mode": "merge"}, {"grain": "month"}, {"catchup": True}]
)
def test_invalid_settings_are_rejected_even_without_files(landing, table, settings):
    with pytest.raises(InvalidSettings):
        ingest(landing.feed(), table, "2024/11", **settings)


@pytest.mark.parametrize(
    ("file_type", "settings", "content", "records"),
    [
        ("json", {}, "{bad\n", 1),
        ("json", {}, "{}\n", 1),
        ("json", {"strict": True}, "{bad\n", 1),
        ("json", {"multiline": True}, "<html>busy</html>", 1),
        ("json", {"multiline": True}, "[]", 0),
        ("json", {"multiline": True, "strict": True}, "<html>busy</html>", 1),
        ("json", {"multiline": True, "strict": True}, "[{}, {}]", 2),
        ("csv", {}, "\n", 0),
        ("xml", {"row_tag": "i"}, "<r></r>", 0),
    ],
)
def test_ingests_files_without_fields(
    landing, table, file_type, settings, content, records
):
    landing.put(f"feed/2024/11/20/a.{file_type}", content)
    assert ingest(landing.feed(file_type, **settings), table, "2024").records == records
    assert table.read().count() == records


def test_dry_run_reports_schema_changes_and_writes_nothing(landing, table):
    landing.put_lines("feed/2024/11/20/a.json", {"score": 0.5, "r": {"a": 1}})
    landing.put_lines(
        "feed/2024/11/21/a.json", {"score": 7, "r": {"b": "x"}, "new": True}
    )
    landing.put_lines("feed/2024/11/22/a.json", {"r": "text"})
    ingest(landing.feed(), table, "2024/11/20")
    files_before = list_table_files(table)

    report = ingest(landing.feed(), table, "2024/11/21", dry_run=True)
    assert (report.status, report.files, report.records) == ("ready", 1, 0)
    assert report.schema_changes == [
        (("new",), None, "boolean"),
        (("r", "b"), None, "string"),
        (("score",), "double", "bigint"),
    ]
    with pytest.raises(
        SchemaConflict, match="r is struct<a:bigint> in the table and string"
    ):
        ingest(landing.feed(), table, "2024/11/22", dry_run=True)
    assert list_table_files(table) == files_before


def test_widening_integers_to_fractional_type_keeps_existing_rows_readable(
    landing, table
):
    for day, value in [(20, 2**62 + 1), (21, 7.5), (22, 3)]:
        landing.put_lines(
            f"feed/2024/11/{day}/a.json", {"n": value, "l": [{"n": value}]}
        )
        assert ingest(landing.feed(), table, f"2024/11/{day}").status == "loaded"
    assert sorted_values(table.read().filter("n > 5"), "n") == [7.5, 2**62 + 1]
    assert sorted_values(table.read(), "l.n") == [(3,), (7.5,), (2**62 + 1,)]


def test_all_null_columns_are_coerced_to_table_types(landing, table):
    landing.put_lines(
        "feed/2024/11/20/a.json", {"n": 1, "r": {"a": 1}, "s": {"l": [{"b": 1}]}}
    )
    landing.put_lines("feed/2024/11/21/a.json", {"n": None, "r": None, "s": {"l": []}})
    ingest(landing.feed(), table, "2024/11/20")
    with pytest.raises(SchemaConflict):
        ingest(landing.feed(), table, "2024/11/21", nulls_fit_any_type=False)
    ingest(landing.feed(), table, "2024/11/21")
    assert row_multiset(table.read().drop("stamp")) == row_multiset(
        [(1, (1,), ([(1,)],)), (None, None, ([],))]
    )


def test_strict_mode_preserves_empty_objects(landing, table):
    landing.put_lines("feed/2024/11/20/a.json", {"r": {"a": 1}, "text": "a: {}"})
    landing.put_lines("feed/2024/11/21/a.json", {"r": {}, "note": {}})
    feed = landing.feed(strict=True)
    ingest(feed, table, "2024/11/20")
    with pytest.raises(SchemaConflict, match="note is absent"):
        ingest(feed, table, "2024/11/21", mode="overwrite")
    ingest(feed, table, "2024/11/21")
    assert row_multiset(table.read().select("r", "text", "note")) == row_multiset(
        [((1,), "a: {}", None), ((None,), None, (None,))]
    )


def test_backfill_merges_days_with_different_csv_headers(landing, table):
    landing.put("feed/2024/11/20/a.csv", "a\n1\n")
    landing.put("feed/2024/11/21/a.csv", "b,a\n2,3\n")
    list(backfill(landing.feed("csv"), table, november(20), november(21)))
    assert row_multiset(table.read()) == row_multiset(
        [("1", None, november(20)), ("3", "2", november(21))]
    )


def test_run_load_uses_preset_for_known_feed(landing, warehouse):
    for day, score in [(20, 7), (21, 7.5)]:
        landing.put_lines(
            f"vulns/2024/11/{day}/a.json", {"metrics": {"baseScore": score}}
        )
        run_load(
            LoadSettings("t", "vulns", "json"),
            landing.root,
            warehouse,
            f"2024/11/{day}",
        )
    assert sorted_values(warehouse.table("t").read(), "metrics.baseScore") == [7.0, 7.5]


def test_rule_receives_partition_column_and_must_return_dataframe(three_days, table):
    with pytest.raises(TypeError, match="must return a DataFrame"):
        ingest(three_days, table, "2024", rules={"t": lambda df: None})
    assert not list_table_files(table)

    rules = {"t": lambda df: df.withColumn("id", F.dayofmonth("stamp"))}
    ingest(three_days, table, "2024/11/23", loaded_at=LOAD_TIME, rules=rules)
    assert row_multiset(table.read()) == row_multiset([(7, LOAD_DAY)])


@pytest.mark.parametrize("strict", [False, True])
def test_resumed_backfill_matches_uninterrupted_backfill(
    three_days, landing, table, strict
):
    feed = landing.feed(strict=strict)
    initial_reports = list(
        islice(backfill(feed, table, november(20), november(23), days_per_commit=2), 2)
    )
    assert initial_reports == [
        (november(20), "loaded", 1, 2),
        (november(21), "loaded", 2, 2),
    ]
    assert sorted_values(table.read(), "id") == [1, 1, 2, 3]

    resumed_reports = backfill(feed, table, november(21), november(23))
    assert [report.status for report in resumed_reports] == [
        "loaded",
        "skipped",
        "loaded",
    ]
    expected = [(1, 20), (1, 20), (2, 21), (3, 21), (4, 23)]
    null_raw_text = [None] if strict else []
    assert row_multiset(table.read()) == row_multiset(
        (*null_raw_text, record_id, *null_raw_text, november(day))
        for record_id, day in expected
    )


def test_only_days_with_late_files_are_reloaded(spark, three_days, landing, table):
    list(backfill(three_days, table, november(20), november(23)))
    landing.put_lines("feed/2024/11/21/late.json", {"id": 5})
    landing.put_lines("feed/2024/11/22/late.json", {"id": 6})
    listing_df = spark.createDataFrame(
        [
            ("feed/2024/11/20/a.json", utc("2024-11-21T00:30")),
            ("feed/2024/11/21/late.json", utc("2024-11-22T00:30:00.000001")),
            ("feed/2024/11/22/late.json", utc("2024-11-30")),
            ("feed/2024/11/23/removed since.json", utc("2024-11-30")),
        ],
        ["file_path", "modified_at"],
    )

    def run_repair():
        return repair_late_days(
            three_days, table, listing_df, november(20), november(23)
        )

    assert row_multiset(run_repair()) == row_multiset(
        [
            (november(20), 0, False, 2, 2),
            (november(21), 1, True, 2, 3),
            (november(22), 1, True, 0, 1),
            (november(23), 0, False, 1, 1),
        ]
    )
    assert sorted_values(table.history(), "added_records") == [4, 5]
    run_repair()
    assert sorted_values(table.read(), "id") == [1, 1, 2, 3, 4, 5, 6]


def test_every_line_is_loaded_or_quarantined_with_first_failed_check(
    landing, warehouse, table
):
    reason_by_line = {
        '{"id": "V-2", "lastModified": "2024-11-20"': "not_json",
        '[{"id": "V-2", "lastModified": "2024-11-20"}]': "not_json",
        '{"id": "V-2", "lastModified": "2024-11-20"},"x":1': "not_json",
        '{"id": "", "lastModified": "soon"}': "missing_id",
        "{}": "missing_id",
        ' {"id": "V-2", "lastModified": "2024-11-31"} ': "bad_time",
    }
    path = "feed/2024/11/20/a [1]+.json"
    landing.put(
        path,
        "\n".join(
            ['{"id": "V-1", "lastModified": "2024-11-20"}', "  ", *reason_by_line]
        ),
    )
    feed = landing.feed(schema=REVISION_RECORD_SCHEMA)
    quarantine = warehouse.table("quarantine")

    drop_all_rules = {"t": lambda df: df.filter("id = 'none'")}
    with pytest.raises(RuntimeError, match="unaccounted"):
        ingest_with_quarantine(
            feed, table, quarantine, "2024", revision_checks(), rules=drop_all_rules
        )
    assert not table.exists() and not quarantine.exists()

    report = ingest_with_quarantine(feed, table, quarantine, "2024", revision_checks())
    assert report == (1, 7, 1, 6)
    assert row_multiset(table.read().select("file_path", "id")) == row_multiset(
        [(path, "V-1")]
    )
    quarantined_df = quarantine.read().select("file_path", "raw_line", "reason")
    assert row_multiset(quarantined_df) == row_multiset(
        (path, *failure) for failure in reason_by_line.items()
    )


def test_valid_files_are_not_reread_for_quarantine(
    landing, warehouse, table, monkeypatch
):
    revision = {"id": "V-1", "lastModified": "2024-11-20"}
    valid_file = landing.put_lines("feed/2024/11/20/a.json", revision)
    landing.put_lines("feed/2024/11/20/b.json", {})
    feed = landing.feed(schema=REVISION_RECORD_SCHEMA)
    quarantine = warehouse.table("quarantine")
    original_stage = quarantine.stage

    def delete_valid_file_and_stage(batch_df, origin):
        valid_file.unlink()
        return original_stage(batch_df, origin=origin)

    monkeypatch.setattr(quarantine, "stage", delete_valid_file_and_stage)
    report = ingest_with_quarantine(feed, table, quarantine, "2024", revision_checks())
    assert report == (2, 2, 1, 1)


def test_configured_feed_failures_are_isolated(spark, three_days, warehouse):
    base_config = {
        "feed": "feed",
        "file_type": "json",
        "json_multiline": False,
        "partition_format": "yyyy/MM/dd",
    }
    configs = [
        {**base_config, "table_name": "invalid", "partition_format": "yyyy/MM"},
        {**base_config, "table_name": "skipped", "feed": "retired"},
        {**base_config, "table_name": "failed"},
        {**base_config, "table_name": "loaded", "partition_field": "loaded_on"},
    ]
    outcomes_df = ingest_configured(
        spark.createDataFrame(configs, SCHEMAS["feed_configs"]),
        three_days.landing,
        warehouse,
        "2024/11",
        loaded_at=LOAD_TIME,
        rules={"failed": lambda df: df.select("absent")},
    )
    assert row_multiset(outcomes_df.drop("elapsed_s", "problem")) == row_multiset(
        [
            *(
                (status, status, 0, 0, None, None)
                for status in ("invalid", "skipped", "failed")
            ),
            ("loaded", "loaded", 4, 5, "loaded_on", utc("2024-12-07")),
        ]
    )
    assert spark.table(f"{warehouse.namespace}.loaded").count() == 5


def test_unknown_feeds_are_onboarded_once(landing, warehouse):
    files = {
        "lines/2024/11/20/a.ndjson": '{"a": 1}\n{"a": 2}\n{bad\n',
        "Pretty-Feed/2024/11/20/a.json.gz": '[\n{"a": 1},\n{"a": 2}\n]',
        "items/2024/11/20/a.xml": '<r><head v="1" w="2"/><i a="1"/><i a="2"/></r>',
        "single/2024/11/20/a.xml": '<?xml version="1.0"?><note><a>1</a></note>',
        "sheet/2024/11/20/a.csv": "a\n1\n",
        "(sheet/2024/11/20/a.csv": "a\n1\n2\n",
        "sheet/2024/11/20/a.xlsx": "unsupported",
        "old/2020/01/01/a.csv": "a\n1\n",
    }
    for path, content in files.items():
        landing.put(path, content)

    report_df = onboard_feeds(landing.root, warehouse, "2024/11/01")
    feeds_df = report_df.select(
        "table_name", "json_multiline", "xml_row_tag", "records"
    ).distinct()
    assert row_multiset(feeds_df) == row_multiset(
        [
            ("lines_json", False, None, 3),
            ("pretty_feed_json_gz", True, None, 2),
            ("items_xml", False, "i", 2),
            ("single_xml", False, "note", 1),
            ("sheet_csv", False, None, 1),
            ("sheet_csv_1b234007", False, None, 2),
        ]
    )
    assert sorted_values(report_df.filter("feed = 'items'"), "column_type") == [
        "bigint",
        "date",
    ]
    assert onboard_feeds(landing.root, warehouse, "2024/11/01").isEmpty()


def test_onboarding_detects_format_per_file_and_lists_files_once(
    landing, warehouse, monkeypatch
):
    landing.put_lines("mixed/2024/11/20/lines.json", {"a": 1}, {"a": 2}, {"a": 3})
    landing.put("mixed/2024/11/20/pretty.json", '{\n  "a": 4,\n  "b": [\n    5\n  ]\n}')
    landing.put("broken/2024/11/20/a.parquet", "no Parquet")
    monkeypatch.delattr("landfall.sources.selection.walk_files")

    report_df = onboard_feeds(landing.root, warehouse, "2024/11/01")
    feeds_df = report_df.select(
        "feed", "json_multiline", "records", F.isnull("problem")
    ).distinct()
    assert row_multiset(feeds_df) == row_multiset(
        [("mixed", None, 4, True), ("broken", None, None, False)]
    )
    assert sorted_values(warehouse.table("mixed_json").read(), "a") == [1, 2, 3, 4]


def test_onboarding_compacts_small_files_at_most_once(
    spark, landing, warehouse, monkeypatch
):
    for n in range(20):
        landing.put(f"pretty/2024/11/20/{n}.json", f'{{\n"a": {n}\n}}')
        landing.put(f"mixed/2024/11/20/{n} [a].json", f'{{\n"a": {n}\n}}')
        landing.put_lines(
            f"mixed/2024/11/20/{n} [b].json", {"a": 20 + n}, {"a": 40 + n}
        )
        landing.put(
            f"items/2024/11/20/{n}.xml", f'<r><i a="{n}"/><i a="{20 + n}"/></r>'
        )
    monkeypatch.setattr(balance, "_SWARM_FILES", 20)

    count_before = count_listed_files(spark)
    onboard_feeds(landing.root, warehouse, "2024/11/01")
    # Spark's built-in readers scan 20 JSON Lines files, 20 XML files and a few listing files.
    assert count_listed_files(spark) - count_before < 60
    assert sorted_values(warehouse.table("pretty_json").read(), "a") == list(range(20))
    assert sorted_values(warehouse.table("mixed_json").read(), "a") == list(range(60))
    assert sorted_values(warehouse.table("items_xml").read(), "_a") == list(range(40))
