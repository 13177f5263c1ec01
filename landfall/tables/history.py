"""Commit log stored alongside a Parquet table, with one small JSON file per commit.

A batch is committed once its commit file exists. The log persists across sessions, so a table
can be registered in a new catalog from its location alone.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import storage
from landfall.errors import ConcurrentCommit

_SEQUENCE_DIGITS = 10
_COMMIT_FILE_GLOB = "[0-9]" * _SEQUENCE_DIGITS + ".json"
_COMMIT_SCHEMA = """
    sequence bigint, snapshot_id bigint, parent_id bigint, committed_at timestamp, operation string,
    run_id bigint, period_text string, load_stamp timestamp, files bigint, added_records bigint,
    elapsed_s double, batch_folder string, partitions array<string>,
    table_columns array<struct<name:string, type:string>>
"""


@dataclass(frozen=True)
class Commit:
    """An entry in the commit log.

    `sequence` numbers a table's commits from 1. `snapshot_id` also increases with each commit, but
    is timestamp-based so that the histories of several tables can be combined.
    `partitions` lists the `field=value` directories written under `batch_folder`.
    `stream_positions` maps every stream that has written to the table to its last committed
    micro-batch ID.
    """

    sequence: int
    snapshot_id: int
    parent_id: int | None
    committed_at: str
    operation: str
    run_id: int | None
    period_text: str | None
    load_stamp: str | None
    files: int | None
    added_records: int
    elapsed_s: float
    batch_folder: str
    partition_field: str
    partitions: list[str]
    table_columns: list[dict[str, str]]
    schema_json: str
    stream_positions: dict[str, int]

    @property
    def schema(self) -> StructType:
        """The table's schema after this commit."""
        return StructType.fromJson(json.loads(self.schema_json))


class History:
    """The commit log of a single table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._last_seen = 0

    def newest(self) -> Commit | None:
        """Return the latest commit, if any. The directory is listed only if it has changed."""
        if not self._has(self._last_seen) or self._has(self._last_seen + 1):
            filename = storage.find_last_match(
                self._spark, self._folder, _COMMIT_FILE_GLOB
            )
            if filename is None:
                return None
            self._last_seen = int(filename[:_SEQUENCE_DIGITS])
        return Commit(
            **json.loads(storage.read_text(self._spark, self._file(self._last_seen)))
        )

    def record(self, commit: Commit, temp_uri: str) -> None:
        """Write a commit atomically. Raise `ConcurrentCommit` if its sequence number is in use."""
        text = json.dumps(asdict(commit))
        if not storage.write_text_atomically(
            self._spark, self._file(commit.sequence), text, temp_uri
        ):
            raise ConcurrentCommit(f"commit {commit.sequence} exists in {self._folder}")

    def read(self) -> DataFrame:
        """Return one row per commit."""
        return storage.read_json(
            self._spark, self._folder, _COMMIT_SCHEMA, _COMMIT_FILE_GLOB
        )

    def live_partitions(self) -> DataFrame:
        """Return `folder`, `snapshot_id` and `batch_folder` for partitions not yet overwritten."""
        partitions_df = self.read().withColumn("folder", F.explode("partitions"))
        overwrite_id = F.when(
            F.col("operation") == "overwrite", F.col("snapshot_id")
        ).otherwise(0)
        return (
            partitions_df.withColumn(
                "since", F.max(overwrite_id).over(Window.partitionBy("folder"))
            )
            .filter(F.col("snapshot_id") >= F.col("since"))
            .select("folder", "snapshot_id", "batch_folder")
        )

    def _has(self, sequence: int) -> bool:
        return sequence > 0 and storage.exists(self._spark, self._file(sequence))

    def _file(self, sequence: int) -> str:
        return f"{self._folder}/{sequence:0{_SEQUENCE_DIGITS}}.json"
