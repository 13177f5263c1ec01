"""Manage a Parquet table's session catalog entry using standard DDL.

The table is external, so dropping a partition or the table itself never deletes data files.
"""

import hashlib
from collections.abc import Collection, Iterable
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from landfall.errors import FieldChange, ForeignTable, SchemaConflict
from landfall.functions.columns import quoted
from landfall.schemas import diff_schemas, find_field
from landfall.session import default_setting

# Second-level partition column identifying the commit that wrote a row. It allows a single
# catalog call to add a batch to a partition that already contains data.
SNAPSHOT_COLUMN = "_snapshot_id"

_LOCATION_PROPERTY = "landfall.location"
_SNAPSHOT_PROPERTY = "landfall.snapshot"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 1000
# Escape `$` because Spark substitutes `${name}` even inside string literals.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


class Partition(NamedTuple):
    """The data one commit wrote for one partition value. `folder` has the form `field=value`."""

    folder: str
    snapshot_id: int
    location: str


def _to_sql_literal(text: str) -> str:
    return f"'{text.translate(_SQL_ESCAPES)}'"


class CatalogEntry:
    """Runs the DDL that makes committed batches queryable by table name."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, partition_field: str
    ):
        self._spark = spark
        self._name = name
        self._name_parts = [quoted(part) for part in name.split(".")]
        self._identifier = ".".join(self._name_parts)
        self._location = location
        # Store a hash of the path, as Spark redacts properties containing e.g. "url" or "token".
        self._location_digest = hashlib.sha256(location.encode()).hexdigest()
        self._partition_field = partition_field

    def snapshot_id(self) -> int | None:
        """Return the snapshot ID the entry is synced to, or None if there is no entry."""
        if not self._spark.catalog.tableExists(self._identifier):
            return None
        properties = dict(self._sql(f"SHOW TBLPROPERTIES {self._identifier}").collect())
        if properties.get(_LOCATION_PROPERTY) != self._location_digest:
            raise ForeignTable(
                f"{self._name} already names a table other than {self._location}"
            )
        return int(properties[_SNAPSHOT_PROPERTY])

    def create(self, schema: StructType) -> None:
        """Register the table with no partitions, creating its namespace if needed."""
        if namespace := ".".join(self._name_parts[:-1]):
            parent_location = _to_sql_literal(self._location.rpartition("/")[0])
            self._sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {parent_location}"
            )
        self._sql(f"""
            CREATE TABLE {self._identifier} ({schema.toDDL()}, {SNAPSHOT_COLUMN} BIGINT)
            USING parquet OPTIONS (timeZone 'UTC')
            PARTITIONED BY ({quoted(self._partition_field)}, {SNAPSHOT_COLUMN})
            LOCATION {_to_sql_literal(self._location)}
            TBLPROPERTIES (
                '{_LOCATION_PROPERTY}' = '{self._location_digest}', '{_SNAPSHOT_PROPERTY}' = '0'
            )
            """)

    def try_out(self, schema: StructType) -> None:
        """Validate that the catalog accepts the schema and stores it unchanged."""
        if reserved := find_field(schema, SNAPSHOT_COLUMN):
            conflict = FieldChange(
                (reserved.name,), "reserved", reserved.dataType.simpleString()
            )
            raise SchemaConflict([conflict])
        staging = self._draft(schema)
        schema_changes = list(
            diff_schemas(self._spark.table(staging._identifier).schema, schema)
        )
        staging._drop()
        if schema_changes:
            raise SchemaConflict(schema_changes)

    def replace(self, schema: StructType, partitions: Iterable[Partition]) -> None:
        """Rebuild the entry as a staging table and swap it in, so it is never seen incomplete."""
        staging = self._draft(schema)
        staging.add_partitions(partitions)
        self._drop()
        staging._alter(f"RENAME TO {'.'.join(self._name_parts[-2:])}")

    def add_columns(self, columns: list[StructField]) -> None:
        """Add top-level columns, which are read as null from existing files."""
        if columns:
            self._alter(f"ADD COLUMNS ({StructType(columns).toDDL()})")

    def add_partitions(self, partitions: Iterable[Partition]) -> None:
        """Register written partitions, making them visible to readers."""
        for chunk in batched(partitions, _PARTITIONS_PER_STATEMENT):
            clauses = (
                f"{self._spec(folder, snapshot_id)} LOCATION {_to_sql_literal(location)}"
                for folder, snapshot_id, location in chunk
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def retire_partitions(self, folders: Collection[str], before: int) -> None:
        """Drop the catalog partitions for `folders` whose snapshot ID is less than `before`."""
        specs = [
            self._spec(folder, snapshot_id)
            for folder in folders
            for snapshot_id in self._writers_of(folder)
            if snapshot_id < before
        ]
        for chunk in batched(specs, _PARTITIONS_PER_STATEMENT):
            self._alter(f"DROP IF EXISTS {', '.join(chunk)}")

    def mark(self, snapshot_id: int) -> None:
        """Record that the entry is synced up to and including this snapshot."""
        self._alter(f"SET TBLPROPERTIES ('{_SNAPSHOT_PROPERTY}' = '{snapshot_id}')")

    def _writers_of(self, folder: str) -> list[int]:
        partitions_df = self._sql(
            f"SHOW PARTITIONS {self._identifier} PARTITION ({self._value(folder)})"
        )
        return [
            int(row.partition.rpartition("=")[2]) for row in partitions_df.collect()
        ]

    def _spec(self, folder: str, snapshot_id: int) -> str:
        return f"PARTITION ({self._value(folder)}, {SNAPSHOT_COLUMN} = {snapshot_id})"

    def _value(self, folder: str) -> str:
        raw_value = folder.partition("=")[2]
        literal = (
            "null"
            if raw_value == _NULL_PARTITION
            else _to_sql_literal(unquote(raw_value))
        )
        return f"{quoted(self._partition_field)} = {literal}"

    def _sql(self, statement: str) -> DataFrame:
        # Field names come from source files, and Spark substitutes `${name}` even inside backticks.
        with default_setting(self._spark, "spark.sql.variable.substitute", False):
            return self._spark.sql(statement)

    def _draft(self, schema: StructType) -> "CatalogEntry":
        """Create a staging entry with the same location and no partitions."""
        name = f"{self._name}__draft"
        staging = CatalogEntry(self._spark, name, self._location, self._partition_field)
        staging._drop()
        staging.create(schema)
        return staging

    def _alter(self, clause: str) -> None:
        self._sql(f"ALTER TABLE {self._identifier} {clause}")

    def _drop(self) -> None:
        if self.snapshot_id() is not None:
            self._sql(f"DROP TABLE {self._identifier}")
