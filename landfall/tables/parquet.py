"""External Parquet tables with no dependencies beyond Spark.

A write has three steps: stage the batch in its own directory, record it in the commit log, and
register its partitions in the catalog. A failure before the second step leaves the table unchanged.
After a failure before the third, the write is completed the next time the table is opened. Files
are never moved, rewritten or deleted, so a reload does not affect running queries.

    <location>/_batches/<batch>/<partition field>=<value>/part-*.parquet
    <location>/_history/commits/<sequence>.json
"""

import logging
import time
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import storage
from landfall.errors import ForeignTable, InvalidSettings
from landfall.schemas import column_list, diff_schemas
from landfall.tables.base import (
    DEFAULT_PARTITION_FIELD,
    BatchOrigin,
    StreamPosition,
    Table,
    WriteResult,
)
from landfall.tables.catalog import SNAPSHOT_COLUMN, CatalogEntry, Partition
from landfall.tables.history import Commit, History

logger = logging.getLogger(__name__)

# Spark's file listing skips both directories, so reading the table location directly cannot mix
# live batches with failed or overwritten ones.
_BATCHES_DIR = "_batches"
_HISTORY_DIR = "_history"


@dataclass(frozen=True)
class StagedBatch:
    """A fully written but uncommitted batch, validated against the `parent` commit."""

    folder: str
    partitions: list[str]
    records: int
    schema: StructType
    mode: str
    parent: Commit | None
    origin: BatchOrigin


class ParquetTable(Table):
    """A table in the session catalog. If two writers race, one fails with `ConcurrentCommit`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_field: str = DEFAULT_PARTITION_FIELD,
    ):
        super().__init__(
            spark, name, storage.qualify_uri(spark, location), partition_field
        )
        self._history = History(spark, f"{self.location}/{_HISTORY_DIR}/commits")
        self._entry = CatalogEntry(spark, name, self.location, partition_field)
        self._entered_snapshot: int | None = None

    @classmethod
    def found_at(cls, spark: SparkSession, name: str, location: str) -> Self | None:
        """Return the table at `location`, if any, using the partition field in its commit log."""
        latest_commit = cls(spark, name, location)._history.newest()
        return (
            cls(spark, name, location, latest_commit.partition_field)
            if latest_commit
            else None
        )

    def schema(self) -> StructType | None:
        latest_commit = self._history.newest()
        return latest_commit.schema if latest_commit else None

    def read(self) -> DataFrame:
        self.open()
        return self.spark.table(self.identifier).drop(SNAPSHOT_COLUMN)

    def history(self) -> DataFrame:
        return self._history.read().select(F.lit(self.name).alias("table_name"), "*")

    def has_taken(self, position: StreamPosition) -> bool:
        latest_commit = self._history.newest()
        stream_positions = latest_commit.stream_positions if latest_commit else {}
        return position.batch_id <= stream_positions.get(position.stream_id, -1)

    def write(
        self, batch: DataFrame, mode: str = "append", origin: BatchOrigin | None = None
    ) -> WriteResult:
        return self.commit(self.stage(batch, mode, origin))

    def open(self) -> Commit | None:
        """Sync the catalog with the commit log and return the latest commit, if any.

        This is sufficient to recover the table, its schema and its partitions after a restart.
        """
        latest_commit = self._history.newest()
        if latest_commit is None:
            self._require_vacant()
        elif latest_commit.partition_field != self.partition_field:
            raise InvalidSettings(
                f"{self.name} is partitioned by {latest_commit.partition_field!r}"
            )
        elif latest_commit.snapshot_id != self._entered_snapshot:
            if latest_commit.snapshot_id != self._entry.snapshot_id():
                self._enter_from_history(latest_commit)
            self.spark.catalog.refreshTable(self.identifier)
            self._entered_snapshot = latest_commit.snapshot_id
        return latest_commit

    def stage(
        self, batch: DataFrame, mode: str = "append", origin: BatchOrigin | None = None
    ) -> StagedBatch:
        """Validate a batch and write its files without a shuffle, counting rows as it writes."""
        origin = origin or BatchOrigin()
        parent = self.open()
        schema = self._schema_after(batch, mode, parent.schema if parent else None)
        if parent is None or schema != parent.schema:
            self._entry.try_out(schema)
        # Casting rebuilds every struct and array, so skip it when the schemas already match.
        aligned_df = (
            batch.to(schema) if any(diff_schemas(schema, batch.schema)) else batch
        )

        folder = uuid.uuid4().hex
        batch_uri = self._batch_location(folder)
        observation = Observation()
        observed_df = aligned_df.observe(
            observation, F.count(F.lit(1)).alias("records")
        )
        observed_df.write.option("timeZone", "UTC").partitionBy(
            self.partition_field
        ).parquet(batch_uri)

        partitions = [
            name
            for name in storage.list_child_names(self.spark, batch_uri)
            if "=" in name
        ]
        return StagedBatch(
            folder, partitions, observation.get["records"], schema, mode, parent, origin
        )

    def commit(self, staged: StagedBatch) -> WriteResult:
        """Record a staged batch in the commit log and publish it to the catalog."""
        parent, origin = staged.parent, staged.origin
        stream_positions = dict(parent.stream_positions) if parent else {}
        if origin.position:
            stream_positions[origin.position.stream_id] = origin.position.batch_id
        commit = Commit(
            sequence=parent.sequence + 1 if parent else 1,
            snapshot_id=max(
                time.time_ns() // 1000, parent.snapshot_id + 1 if parent else 0
            ),
            parent_id=parent.snapshot_id if parent else None,
            committed_at=datetime.now(UTC).isoformat(),
            operation=staged.mode if parent else "create",
            run_id=origin.run_id,
            period_text=origin.period_text,
            load_stamp=origin.stamp_text,
            files=origin.files,
            added_records=staged.records,
            elapsed_s=origin.elapsed_s(),
            batch_folder=staged.folder,
            partition_field=self.partition_field,
            partitions=staged.partitions,
            table_columns=column_list(staged.schema),
            schema_json=staged.schema.json(),
            stream_positions=stream_positions,
        )
        self._history.record(
            commit, f"{self._batch_location(staged.folder)}/_commit.json"
        )
        result_fields = (
            commit.snapshot_id,
            commit.operation,
            staged.records,
            commit.elapsed_s,
        )
        return WriteResult(*result_fields, published=self._publish(commit, parent))

    def unused_folders(self) -> list[str]:
        """Return the orphaned batch directories left by failed or fully overwritten loads.

        A retention job may delete them once no loads or older queries are still running.
        """
        live_df = self._history.live_partitions().select("batch_folder").distinct()
        live_folders = {row.batch_folder for row in live_df.collect()}
        folders = storage.list_child_names(
            self.spark, f"{self.location}/{_BATCHES_DIR}"
        )
        return [
            self._batch_location(folder)
            for folder in folders
            if folder not in live_folders
        ]

    def _publish(self, commit: Commit, parent: Commit | None) -> bool:
        """Apply a commit to the catalog, falling back to a full rebuild. Return True on success."""
        for sync_catalog in (
            partial(self._enter, parent=parent),
            self._enter_from_history,
        ):
            try:
                sync_catalog(commit)
            except Exception:
                # The batch is already committed. Raising could trigger a retry that duplicates it.
                logger.exception("%s: the catalog lags behind the history", self.name)
            else:
                self._entered_snapshot = commit.snapshot_id
                return True
        return False

    def _enter(self, commit: Commit, parent: Commit | None) -> None:
        """Apply a commit incrementally. The catalog entry must be synced to its parent."""
        columns = commit.schema.fields
        if parent is None:
            self._entry.create(commit.schema)
        elif columns[: len(parent.schema)] == parent.schema.fields:
            self._entry.add_columns(columns[len(parent.schema) :])
        else:
            # DDL cannot add a nested field or widen a column of a Parquet table, so rebuild it.
            self._enter_from_history(commit)
            return
        self._entry.add_partitions(
            self._partition(folder, commit.snapshot_id, commit.batch_folder)
            for folder in commit.partitions
        )
        # Drop the overwritten partitions last, so a failure cannot leave a partition empty.
        if commit.operation == "overwrite":
            self._entry.retire_partitions(commit.partitions, before=commit.snapshot_id)
        self._entry.mark(commit.snapshot_id)

    def _enter_from_history(self, latest_commit: Commit) -> None:
        partitions = self._history.live_partitions().collect()
        self._entry.replace(
            latest_commit.schema, (self._partition(*row) for row in partitions)
        )
        self._entry.mark(latest_commit.snapshot_id)

    def _require_vacant(self) -> None:
        if set(storage.list_child_names(self.spark, self.location)) - {
            _BATCHES_DIR,
            _HISTORY_DIR,
        }:
            raise ForeignTable(f"{self.location} holds other data")
        if self._entry.snapshot_id() is not None:
            raise ForeignTable(
                f"{self.name} is in the catalog, but its history is gone"
            )

    def _batch_location(self, batch_folder: str) -> str:
        return f"{self.location}/{_BATCHES_DIR}/{batch_folder}"

    def _partition(self, folder: str, snapshot_id: int, batch_folder: str) -> Partition:
        return Partition(
            folder, snapshot_id, f"{self._batch_location(batch_folder)}/{folder}"
        )
