"""Format-independent table interface used by the loaders."""

import time
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import FieldChange, InvalidSettings
from landfall.functions.columns import quoted
from landfall.functions.times import as_utc
from landfall.schemas import (
    SchemaLike,
    as_struct,
    diff_schemas,
    evolve,
    find_field,
    empty_dataframe,
    to_storage_type,
)

DEFAULT_PARTITION_FIELD = "timeperiod_loaded_by"
WRITE_MODES = ("append", "overwrite")


def validate_write_mode(mode: str) -> None:
    """Raise `InvalidSettings` if the write mode is not supported."""
    if mode not in WRITE_MODES:
        raise InvalidSettings(f"write mode {mode!r} is none of {WRITE_MODES}")


class StreamPosition(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class BatchOrigin:
    """A batch's source metadata and processing start time, used for the table history.

    `stamp` is the load timestamp, set only when the whole batch shares one.
    """

    period_text: str | None = None
    files: int | None = None
    stamp: date | datetime | None = None
    run_id: int | None = None
    position: StreamPosition | None = None
    started: float = field(default_factory=time.monotonic)

    @property
    def stamp_text(self) -> str | None:
        """The load timestamp in ISO 8601 format. A date maps to the start of that day."""
        return as_utc(self.stamp).isoformat() if self.stamp else None

    def elapsed_s(self) -> float:
        """Return the seconds elapsed since processing of the batch started."""
        return time.monotonic() - self.started


class WriteResult(NamedTuple):
    """The result of a write. `records` is the row count of the batch, not of the table.

    If `published` is False, the write is committed but not visible to SQL until the table is
    next opened.
    """

    snapshot_id: int
    operation: str
    records: int
    elapsed_s: float
    published: bool = True


class Table(ABC):
    """A catalog table with its own location and one partition column. It may not exist yet.

    `name` is `table`, `namespace.table` or `catalog.namespace.table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_field: str = DEFAULT_PARTITION_FIELD,
    ):
        self.spark = spark
        self.name = name
        self.location = location.removesuffix("/")
        self.partition_field = partition_field

    @property
    def short_name(self) -> str:
        """The table name without catalog and namespace."""
        return self.name.rpartition(".")[2]

    @property
    def identifier(self) -> str:
        """The table name as a quoted SQL identifier."""
        return ".".join(map(quoted, self.name.split(".")))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.schema() is not None

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the current schema, or None if the table doesn't exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the committed rows."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Return one row per commit, or an empty DataFrame if the table doesn't exist.

        Columns include at least `table_name`, `snapshot_id`, `parent_id`, `committed_at`,
        `operation`, `run_id`, `load_stamp` and `added_records`.
        """

    @abstractmethod
    def has_taken(self, position: StreamPosition) -> bool:
        """Return whether the given micro-batch has already been committed."""

    @abstractmethod
    def write(
        self, batch: DataFrame, mode: str = "append", origin: BatchOrigin | None = None
    ) -> WriteResult:
        """Commit a batch atomically. Either mode creates the table if it doesn't exist.

        `append` adds rows, matching columns by name, and evolves the schema to include new
        fields. `overwrite` replaces only the partitions present in the batch and rejects new
        columns. An incompatible schema raises `SchemaConflict` before anything is written.
        """

    def read_as(self, columns: SchemaLike) -> DataFrame:
        """Read the table with exactly these columns. The result is empty if it doesn't exist.

        Fields that have not yet appeared in any file, including nested ones, are read as null.
        """
        schema = as_struct(columns)
        return (
            self.read().to(schema)
            if self.exists()
            else empty_dataframe(self.spark, schema)
        )

    def check(self, batch: DataFrame, mode: str = "append") -> list[FieldChange]:
        """Validate a batch as `write` would and return its schema differences from the table."""
        current_schema = self.schema()
        self._schema_after(batch, mode, current_schema)
        return (
            []
            if current_schema is None
            else list(diff_schemas(current_schema, batch.schema))
        )

    def _schema_after(
        self, batch: DataFrame, mode: str, current_schema: StructType | None
    ) -> StructType:
        validate_write_mode(mode)
        if not find_field(batch.schema, self.partition_field):
            raise InvalidSettings(
                f"the batch lacks the partition field {self.partition_field!r}"
            )
        if current_schema is None:
            return to_storage_type(batch.schema)
        return evolve(current_schema, batch.schema, add_columns=mode == "append")
