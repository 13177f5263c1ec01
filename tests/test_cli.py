import json
import subprocess
import sys
from pathlib import Path

import pytest

import landfall
from landfall.cli import EXIT_FAILED, EXIT_REJECTED, main
from tests.helpers import sorted_values


@pytest.fixture
def places(landing, warehouse):
    landing.put_lines("feed/2024/11/22/a.json", {"id": 1})
    landing.put_lines("feed/2024/11/23/a.json", {"id": 2}, {"id": 3})
    roots = ["--landing", landing.root, "--warehouse", warehouse.root]
    return [*roots, "--namespace", warehouse.namespace]


@pytest.fixture
def feed_options(places):
    return [*places, "--feed", "feed", "--file-type", "json", "--table", "t"]


def read_stdout_field(capsys, field):
    return [json.loads(line)[field] for line in capsys.readouterr().out.splitlines()]


def test_another_process_finds_the_same_table(
    warehouse, feed_options, tmp_path, monkeypatch
):
    assert main(["load", *feed_options, "--period", "2024/11/22"]) == 0

    monkeypatch.setenv("PYTHONPATH", str(Path(landfall.__file__).parents[1]))
    command = [
        sys.executable,
        "-m",
        "landfall",
        "load",
        *feed_options,
        "--period",
        "2024/11/23",
    ]
    process = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=300
    )
    report = json.loads(process.stdout)

    assert (report["operation"], report["records"]) == ("append", 2)
    assert sorted_values(warehouse.table("t").read(), "id") == [1, 2, 3]


def test_exit_codes_tell_skipped_and_refused_loads_apart(feed_options, capsys):
    assert (
        main(["load", *feed_options, "--period", "1999", "--skip-exit-code", "99"])
        == 99
    )
    assert read_stdout_field(capsys, "status") == ["skipped"]
    assert (
        main(["load", *feed_options, "--period", "1999", "--catchup"]) == EXIT_REJECTED
    )


def test_verbose_loads_log_their_files(feed_options, caplog):
    main(["--verbose", "load", *feed_options, "--period", "2024"])
    assert "feed/2024/11/23/a.json" in caplog.text


def doubled(batch):
    return batch.withColumn("id", batch["id"] * 2)


def test_a_rule_is_named_by_module_and_function(warehouse, feed_options):
    command = ["load", *feed_options, "--period", "2024", "--rule", "t"]
    assert main([*command, f"{__name__}:absent"]) == EXIT_REJECTED
    assert main([*command, f"{__name__}:doubled"]) == 0
    assert sorted_values(warehouse.table("t").read(), "id") == [2, 4, 6]


def test_a_dry_run_leaves_no_trace(warehouse, feed_options, capsys):
    main(["load", *feed_options, "--period", "2024", "--dry-run"])
    assert read_stdout_field(capsys, "status") == ["ready"]
    assert not Path(warehouse.root).exists()


def test_a_double_load_is_found_and_tidied_up(
    spark, places, feed_options, tmp_path, capsys
):
    for _ in range(2):
        main(
            [
                "load",
                *feed_options,
                "--period",
                "2024/11/23",
                "--loaded-at",
                "2024-12-07",
            ]
        )
    logs = str(tmp_path / "logs")
    repeats = str(tmp_path / "repeats")
    main(["export", *places, "--data", logs])
    main(["report", "repeated_loads", "--data", logs, "--output", repeats])
    assert sorted_values(spark.read.parquet(repeats), "surplus_records") == [2]

    capsys.readouterr()
    table_options = [*places[2:], "--table", "t"]
    main(["compact", *table_options])
    assert read_stdout_field(capsys, "files_after") == [1]
    main(["dedupe", *table_options])
    assert read_stdout_field(capsys, "rows_after") == [2]


def test_backfill_and_follow(warehouse, feed_options, tmp_path, capsys):
    main(
        [
            "backfill",
            *feed_options,
            "--first-day",
            "2024-11-21",
            "--last-day",
            "2024-11-22",
        ]
    )
    assert read_stdout_field(capsys, "records") == [0, 1]
    checkpoint = str(tmp_path / "progress")
    main(["follow", *feed_options, "--schema", "id int", "--checkpoint", checkpoint])
    assert sorted_values(warehouse.table("t").read(), "id") == [1, 1, 2, 3]


def test_load_all_fails_if_any_feed_is_invalid(landing, places, capsys):
    usual = {"feed": "feed", "partition_format": "yyyy/MM/dd"}
    settings = landing.put_lines(
        "settings.json",
        {**usual, "table_name": "a", "file_type": "json"},
        {**usual, "table_name": "b", "file_type": "xlsx"},
    )
    command = ["load-all", *places, "--settings", str(settings), "--period", "2024"]
    assert main(command) == EXIT_FAILED
    assert read_stdout_field(capsys, "status") == ["loaded", "invalid"]


def test_onboard_lists_the_columns_it_found(places, capsys):
    main(["onboard", *places, "--start", "2024/11/01"])
    assert read_stdout_field(capsys, "column_name") == ["id", "timeperiod_loaded_by"]


def test_a_report_can_be_written_out(spark, awkward_data, tmp_path):
    main(
        [
            "report",
            "latest_snapshot",
            "--data",
            awkward_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
