"""Helpers for building test inputs and comparing results."""

import gzip
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from landfall import Feed
from landfall.datasets import SCHEMAS
from landfall.tables.base import Table


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def plain(value: object) -> object:
    """Normalise a Spark or DuckDB value to a hashable form that is comparable across engines."""
    match value:
        case datetime():
            return value.astimezone(UTC)
        case dict():
            return tuple(map(plain, value.values()))
        case Row() | list() | tuple():
            return tuple(map(plain, value))
    return value


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def sorted_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, with nulls last."""
    values = [plain(value) for (value,) in df.select(column).collect()]
    return sorted(values, key=lambda value: (value is None, value))


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns and rows match the DuckDB query result, within a float tolerance."""
    expected = run_sql(data_dir, query)
    assert actual_df.columns == list(expected.columns)
    actual_rows = row_multiset(actual_df)
    expected_rows = row_multiset(expected.fetchall())
    extra, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus: {extra[:3]}\nmissing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        approx_values = (
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_listed_files(spark: SparkSession) -> int:
    """Return the cumulative number of files discovered by Spark's file listing."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_table_files(table: Table) -> dict[Path, int]:
    """Map each file under the table's location to its modification time in nanoseconds."""
    paths = Path(table.location.removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


class LocalLandingArea:
    """A landing area on the local filesystem."""

    def __init__(self, root: Path):
        self.root = str(root)

    def put(self, path: str, content: str | bytes) -> Path:
        target = Path(self.root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        data = content.encode() if isinstance(content, str) else content
        target.write_bytes(
            gzip.compress(data) if data and path.endswith(".gz") else data
        )
        return target

    def put_lines(self, path: str, *records: object) -> Path:
        return self.put(path, "".join(f"{json.dumps(record)}\n" for record in records))

    def feed(self, file_type: str = "json", **settings) -> Feed:
        return Feed(self.root, "feed", file_type, **settings)
