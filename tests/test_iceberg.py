"""Test the calls made to an Iceberg catalog. The catalog is mocked, so Iceberg is not run."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriterV2

from landfall import SchemaConflict, Warehouse, ingest
from landfall.tables.base import BatchOrigin, StreamPosition
from tests.helpers import row_multiset, utc

SNAPSHOT_SCHEMA = """
    snapshot_id bigint, parent_id bigint, committed_at timestamp, operation string,
    summary map<string,string>
"""


@pytest.fixture
def calls(spark, monkeypatch):
    """Record writer calls. The mock catalog exposes the latest schema and a snapshot per call."""
    writes = []
    snapshots = []
    schemas = []
    summary = {}

    def patch_writer_method(name):
        def mock_write(writer):
            writer._df.write.format("noop").mode("append").save()
            writes.append(name)
            schemas.append(writer._df.schema)
            snapshots.append(
                (len(writes), None, utc(f"2024-01-0{len(writes)}"), name, dict(summary))
            )
            summary.clear()

        monkeypatch.setattr(DataFrameWriterV2, name, mock_write)

    def mock_options(_writer, **options):
        summary.update(
            {k.removeprefix("snapshot-property."): str(v) for k, v in options.items()}
        )

    def mock_table(name):
        if name.endswith(".snapshots"):
            return spark.createDataFrame(snapshots, SNAPSHOT_SCHEMA)
        return spark.createDataFrame([], schemas[-1])

    for name in ("create", "append", "overwritePartitions"):
        patch_writer_method(name)
    monkeypatch.setattr(DataFrameWriterV2, "options", mock_options)
    monkeypatch.setattr(spark, "table", mock_table)
    monkeypatch.setattr(spark.catalog, "tableExists", lambda _name: bool(writes))
    monkeypatch.setattr(spark.catalog, "refreshTable", lambda _name: None)
    return writes


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), "feeds", iceberg_catalog="lake").table(
        "t", "day"
    )


def test_ingest_creates_appends_overwrites_and_rejects_schema_conflicts(
    landing, table, calls
):
    landing.put_lines("feed/2024/11/20/a.json", {"id": 1}, {"id": 2})
    landing.put_lines("feed/2024/11/21/a.json", {"id": "text"})
    reports = [
        ingest(
            landing.feed(), table, "2024/11/20", mode=mode, loaded_at=date(2024, 12, 7)
        )
        for mode in ("overwrite", "append", "overwrite")
    ]
    with pytest.raises(SchemaConflict):
        ingest(landing.feed(), table, "2024/11/21")

    assert calls == ["create", "append", "overwritePartitions"]
    assert [(report.snapshot_id, report.records) for report in reports] == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]
    history_df = table.history().select("table_name", "load_stamp")
    assert row_multiset(history_df) == row_multiset(
        [("lake.feeds.t", utc("2024-12-07"))] * 3
    )


def test_stream_position_is_stored_in_snapshot(spark, table, calls):
    batch_df = spark.createDataFrame([(1, date(2024, 12, 7))], "id int, day date")
    assert not table.has_taken(StreamPosition("a", 0))
    table.write(batch_df, origin=BatchOrigin(position=StreamPosition("a", 0)))
    positions = [StreamPosition("a", 0), StreamPosition("a", 1), StreamPosition("b", 0)]
    assert list(map(table.has_taken, positions)) == [True, False, False]
