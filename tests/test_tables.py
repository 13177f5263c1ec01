from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall import (
    ConcurrentCommit,
    ForeignTable,
    InvalidSettings,
    ParquetTable,
    SchemaConflict,
)
from landfall.intel.vulnerabilities import merge_revisions
from landfall.monitoring.commits import get_latest_commits
from landfall.tables.catalog import CatalogEntry
from landfall.tables.maintenance import compact, deduplicate_partitions
from landfall.tables.merge import append_unseen, bucket_field, upsert
from tests.helpers import (
    row_multiset,
    sorted_values,
    session_settings,
    list_table_files,
    utc,
)

MON = date(2024, 1, 1)
TUE = date(2024, 1, 2)
WED = date(2024, 1, 3)


@pytest.fixture
def table(warehouse):
    return warehouse.table("t", "day")


@pytest.fixture
def ids(spark):
    def make_batch(day, *values):
        id_col = F.explode(F.lit(list(values)))
        return spark.range(1).select(id_col, F.lit(day)).toDF("id", "day")

    return make_batch


def simulate_restart(table):
    """Drop the catalog entry and return a new table instance to simulate a process restart."""
    table.spark.sql(f"DROP TABLE IF EXISTS {table.identifier}")
    return ParquetTable(table.spark, table.name, table.location, table.partition_field)


def test_write_lifecycle_with_schema_evolution_and_conflicts(spark, table):
    initial_schema = "id int, r struct<a:int>, day date"
    initial_df = spark.createDataFrame([(1, (1,), MON), (2, None, MON)], initial_schema)
    assert table.write(initial_df, "overwrite").operation == "create"
    table.write(initial_df.select("day", "r", "id"))
    monday_files = list_table_files(table)

    evolved_schema = "id bigint, r struct<b:string, a:int>, note string, day date"
    table.write(spark.createDataFrame([(2**40, ("b", 3), "n", TUE)], evolved_schema))
    monday_rows = [(1, (1, None), None, MON), (2, None, None, MON)] * 2
    assert row_multiset(table.read()) == row_multiset(
        [*monday_rows, (2**40, (3, "b"), "n", TUE)]
    )

    overwrite_df = spark.createDataFrame([(5, TUE), (6, TUE)], "ID int, day date")
    assert table.write(overwrite_df, "overwrite").records == 2
    assert row_multiset(table.read()) == row_multiset(
        [*monday_rows, (5, None, None, TUE), (6, None, None, TUE)]
    )
    assert monday_files.items() <= list_table_files(table).items()

    files_before = list_table_files(table)
    schema_before = table.schema()
    for conflicting_schema, mode in [
        ("r string, day date", "append"),
        ("new string, day date", "overwrite"),
    ]:
        with pytest.raises(SchemaConflict):
            table.write(spark.createDataFrame([("x", WED)], conflicting_schema), mode)
    assert (list_table_files(table), table.schema()) == (files_before, schema_before)
    assert row_multiset(
        table.history().select("sequence", "operation", "added_records")
    ) == row_multiset(
        [(1, "create", 2), (2, "append", 2), (3, "append", 1), (4, "overwrite", 2)]
    )


def test_write_casts_nested_bigint_to_double(spark, table):
    table.write(
        spark.createDataFrame([([(1.5,)], MON)], "l array<struct<x:double>>, day date")
    )
    table.write(
        spark.createDataFrame([([(7,)], MON)], "l array<struct<x:bigint>>, day date")
    )
    assert sorted_values(table.read(), "l.x") == [(1.5,), (7.0,)]


def test_spark_sql_reads_table_with_partition_pruning(spark, table, ids):
    table.write(ids(MON, 1))
    commit = table.write(ids(TUE, 2).withColumn("note", F.lit("n")))
    (monday_file,) = [
        path for path in list_table_files(table) if path.match(f"day={MON}/part-*")
    ]
    monday_file.write_text("Made up for the test: no longer Parquet.")
    result_df = spark.sql(
        f"SELECT id, note, _snapshot_id FROM {table.name} WHERE day = '{TUE}'"
    )
    assert row_multiset(result_df) == row_multiset([(2, "n", commit.snapshot_id)])


def test_timestamp_partitions_are_time_zone_independent(any_session, table, ids):
    # Both timestamps map to 01:30 local time in St. John's because DST ends that night.
    hours = [utc("2024-11-03T04:00"), utc("2024-11-03T05:00")]
    for row_id, hour in enumerate([*hours, hours[1]]):
        table.write(ids(hour, row_id), "overwrite")
    assert row_multiset(simulate_restart(table).read()) == row_multiset(
        [(0, hours[0]), (2, hours[1])]
    )


@pytest.mark.parametrize("value", ["it's a/b=c\\ 100% ${x}", None])
def test_overwrite_handles_special_character_and_null_partition_values(
    spark, table, value
):
    for row_id in (1, 2):
        table.write(
            spark.createDataFrame([(row_id, value)], "id int, day string"), "overwrite"
        )
    assert (
        row_multiset(table.read())
        == row_multiset(simulate_restart(table).read())
        == row_multiset([(2, value)])
    )


def test_preserves_special_characters_in_field_names(spark, table):
    # Synthetic field names, modeled on the payloads that scanners inject into request keys.
    names = ["a b", "a.b", "a`b", "'a',b", "select", "${jndi:x}", "é\n"]
    fields = [F.lit(index).alias(name) for index, name in enumerate(names)]
    batch_df = spark.range(1).select(
        *fields, F.struct(*fields).alias("r"), F.lit(MON).alias("day")
    )
    table.write(batch_df)
    assert simulate_restart(table).read().first().asDict(
        True
    ) == batch_df.first().asDict(True)


@pytest.mark.parametrize("name", ["_snapshot_id", "${x}y"])
def test_rejects_catalog_incompatible_schema_before_commit(spark, table, ids, name):
    table.write(ids(MON, 1))
    variable_substitution = session_settings(
        spark, {"spark.sql.variable.substitute": "true"}
    )
    with variable_substitution, pytest.raises(SchemaConflict):
        table.write(ids(MON, 2).withColumn(name, F.lit(0)))
    assert sorted_values(simulate_restart(table).read(), "id") == [1]
    assert [
        entry.name for entry in spark.catalog.listTables(table.name.split(".")[0])
    ] == ["t"]


def test_empty_overwrite_creates_table_and_preserves_existing_rows(table, ids):
    empty_df = ids(MON, 1).limit(0)
    assert table.write(empty_df, "overwrite").records == 0
    assert table.read().isEmpty()
    table.write(ids(MON, 1))
    table.write(empty_df, "overwrite")
    assert sorted_values(table.read(), "id") == [1]


def test_recovers_table_from_location_after_restart(table, ids):
    assert get_latest_commits(table.history()).isEmpty()
    writes = [
        (MON, 1, "append"),
        (TUE, 2, "append"),
        (TUE, 3, "overwrite"),
        (TUE, 4, "append"),
    ]
    commits = [
        simulate_restart(table).write(ids(day, row_id), mode)
        for day, row_id, mode in writes
    ]
    table = simulate_restart(table)
    assert sorted_values(table.read(), "id") == [1, 3, 4]
    assert sorted_values(get_latest_commits(table.history()), "snapshot_id") == [
        commits[-1].snapshot_id
    ]
    assert len(table.unused_folders()) == 1


def test_uncommitted_batches_are_not_visible(table, ids):
    table.stage(ids(MON, 0))
    assert not table.exists()
    table.write(ids(MON, 1))
    table.stage(ids(MON, 2), "overwrite")
    assert sorted_values(simulate_restart(table).read(), "id") == [1]
    table.write(ids(MON, 2))
    assert sorted_values(table.read(), "id") == [1, 2]
    assert (table.history().count(), len(table.unused_folders())) == (2, 2)


def test_write_is_atomic_on_task_failure(spark, table, ids):
    table.write(ids(MON, -1))
    failing_df = spark.range(0, 8, 1, 8).filter(
        F.assert_true(F.col("id") < 7, "made up").isNull()
    )
    with pytest.raises(Exception, match="made up"):
        table.write(failing_df.withColumn("day", F.lit(MON)), "overwrite")
    assert sorted_values(table.read(), "id") == [-1]


@pytest.mark.parametrize("step", ["retire_partitions", "add_partitions", "mark"])
def test_next_read_completes_interrupted_commit(monkeypatch, table, ids, step):
    def simulate_crash(*_args, **_kwargs):
        raise SystemExit

    table.write(ids(MON, 1))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(CatalogEntry, step, simulate_crash)
        table.write(ids(MON, 2), "overwrite")
    assert sorted_values(table.read(), "id") == [2]


def test_catalog_outage_after_commit_does_not_fail_write(monkeypatch, table, ids):
    def simulate_outage(*_args):
        raise ConnectionError("an outage made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(CatalogEntry, "add_partitions", simulate_outage)
        assert table.write(ids(MON, 1)).records == 1
    assert sorted_values(table.read(), "id") == [1]


@pytest.mark.parametrize(
    ("step", "published", "visible"),
    [("add_partitions", False, [1]), ("retire_partitions", True, [2])],
)
def test_failed_overwrite_publish_retries_or_keeps_old_rows_visible(
    spark, monkeypatch, table, ids, step, published, visible
):
    table.write(ids(MON, 1))
    with monkeypatch.context() as patch:
        patch.delattr(CatalogEntry, step)
        assert table.write(ids(MON, 2), "overwrite").published == published
    assert sorted_values(spark.table(table.name), "id") == visible
    assert sorted_values(table.read(), "id") == [2]


def test_register_adds_all_committed_tables_to_catalog(spark, warehouse, ids):
    warehouse.table("a", "day").write(ids(MON, 1))
    warehouse.table("b", "id").write(ids(MON, 2))
    warehouse.table("uncommitted", "day").stage(ids(MON, 3))
    names = [warehouse.full_name(name) for name in "ab"]
    for name in names:
        spark.sql(f"DROP TABLE {name}")
    assert warehouse.register() == names
    assert [sorted_values(spark.table(name), "id") for name in names] == [[1], [2]]


def test_ignores_unrelated_files_in_commit_log(table, ids):
    table.write(ids(MON, 1))
    (commit_file,) = [
        path for path in list_table_files(table) if path.match("commits/*.json")
    ]
    commit_file.with_name("notes.txt").write_text("Made up for the test.")
    commit_file.with_stem(f"{commit_file.stem} (copy)").write_text(
        commit_file.read_text()
    )
    simulate_restart(table).write(ids(MON, 2))
    assert sorted_values(table.history(), "sequence") == [1, 2]
    commit_file.unlink()
    assert simulate_restart(table).open().sequence == 2


def test_rejects_stale_commit_after_concurrent_write(warehouse, table, ids):
    table.write(ids(MON, 1))
    stale_commit = table.stage(ids(MON, 2))
    warehouse.table("t", "day").write(ids(MON, 3))
    with pytest.raises(ConcurrentCommit):
        table.commit(stale_commit)
    assert sorted_values(table.read(), "id") == [1, 3]


def test_rejects_table_name_or_location_already_in_use(spark, table, ids, tmp_path):
    table.write(ids(MON, 1))
    Path(tmp_path, "occupied").mkdir()
    Path(tmp_path, "occupied", "data.csv").write_text("a\n")
    for name, folder in [(table.name, "elsewhere"), (f"{table.name}_2", "occupied")]:
        with pytest.raises(ForeignTable):
            ParquetTable(spark, name, str(tmp_path / folder), "day").write(ids(MON, 2))
    assert sorted_values(table.read(), "id") == [1]


def test_recognises_table_when_spark_redacts_its_path(warehouse, ids):
    for row_id in (1, 2):
        warehouse.table("hourly_tokens", "day").write(ids(MON, row_id))
    assert sorted_values(warehouse.table("hourly_tokens", "day").read(), "id") == [1, 2]


def test_rejects_invalid_write_mode_or_partition_field(warehouse, table, ids):
    table.write(ids(MON, 1))
    with pytest.raises(InvalidSettings, match="write mode"):
        table.write(ids(MON, 1), "merge")
    with pytest.raises(InvalidSettings, match="lacks the partition field"):
        table.write(ids(MON, 1).drop("day"))
    with pytest.raises(InvalidSettings, match="is partitioned by"):
        warehouse.table("t", "id").write(ids(MON, 1))


def test_upsert_rewrites_only_affected_partitions(table, ids):
    def sum_by_key(df):
        return df.groupBy("day", "id").agg(F.sum("n").alias("n"))

    upsert(
        table,
        ids(MON, 1, 1).union(ids(TUE, 1, 2)).withColumn("n", F.lit(1)),
        sum_by_key,
    )
    assert (
        upsert(table, ids(TUE, 2, 3).withColumn("n", F.lit(1)), sum_by_key).records == 3
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, 2, MON), (1, 1, TUE), (2, 2, TUE), (3, 1, TUE)]
    )


def test_merge_rewrites_only_changed_buckets(spark, warehouse):
    def make_revisions(updated_index):
        rows = [
            (f"V-{n}", TUE if n == updated_index else MON, "f", n) for n in range(40)
        ]
        return spark.createDataFrame(
            rows, ["id", "last_modified", "file_path", "line_no"]
        )

    table = warehouse.table("t", bucket_field(8))
    merge_revisions(table, make_revisions(None))
    merge_revisions(table, make_revisions(3))
    assert sorted(map(len, sorted_values(table.history(), "partitions"))) == [1, 8]
    files_before = list_table_files(table)
    assert merge_revisions(table, make_revisions(None)) is None
    assert list_table_files(table) == files_before
    assert sorted_values(table.read(), "last_modified") == [MON] * 39 + [TUE]
    with pytest.raises(InvalidSettings):
        merge_revisions(warehouse.table("t", bucket_field(4)), make_revisions(5))


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_append_unseen_deduplicates_with_nulls_and_widened_types(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("landfall.tables.merge._BROADCAST_SIGNATURES", broadcast_limit)
    initial_rows = [(None, None), ([None], None), ([], MON), ([1, 2], MON)]
    append_unseen(
        table, spark.createDataFrame(initial_rows * 2, "l array<int>, day date")
    )
    all_rows = [*initial_rows, ([2, 1], MON), (None, MON)]
    append_unseen(table, spark.createDataFrame(all_rows, "l array<bigint>, day date"))
    assert row_multiset(table.read()) == row_multiset(all_rows)


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, table):
    base_ts = utc("2024-01-01")
    later_ts = utc("2024-01-01T00:00:00.000001")
    distinct_rows = [
        ("x", None, base_ts),
        (None, "x", base_ts),
        ("x", None, later_ts),
        ("x", "", base_ts),
    ]
    rows = [(*row, MON) for row in distinct_rows] + [
        (*row, TUE) for row in distinct_rows * 2
    ]
    table.write(
        spark.createDataFrame(rows, "a string, b string, t timestamp, day date")
    )

    assert row_multiset(deduplicate_partitions(table)) == row_multiset(
        [(MON, 4, 4, False), (TUE, 8, 4, True)]
    )
    assert sorted_values(table.history(), "partitions")[-1] == (f"day={TUE}",)
    assert sorted_values(deduplicate_partitions(table), "rewritten") == [False, False]
    assert table.history().count() == 2


def test_compaction_rewrites_only_fragmented_partitions(spark, table, ids):
    null_date = F.lit(None).cast("date")
    for row_id in range(3):
        table.write(ids(MON, row_id, row_id).union(ids(null_date, row_id)))
    table.write(ids(TUE, 9))
    rows_before = row_multiset(table.read())

    assert sorted_values(compact(table, file_bytes=100), "rewritten") == [False] * 3
    expected = [(MON, 6, 3, 1, True), (None, 3, 3, 1, True), (TUE, 1, 1, 1, False)]
    assert row_multiset(compact(table)) == row_multiset(expected)
    assert row_multiset(table.read()) == rows_before
    assert sorted_values(compact(table), "rewritten") == [False] * 3
