"""Warehouse layout: `[catalog.]namespace.table` is stored at `<root>/<namespace>/<table>`."""

import re
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from landfall import storage
from landfall.errors import InvalidSettings
from landfall.tables.base import DEFAULT_PARTITION_FIELD, Table
from landfall.tables.iceberg import IcebergTable
from landfall.tables.parquet import ParquetTable
from landfall.workspace import get_shared_root

# Names that are valid in Spark's catalog and are not treated as hidden directories.
_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


def _validate_name(name: str | None) -> None:
    if not _NAME_PATTERN.fullmatch(name or ""):
        raise InvalidSettings(
            f"{name!r} is no name for a table or namespace: use {_NAME_PATTERN.pattern}"
        )


@dataclass(frozen=True)
class Warehouse:
    """A namespace of tables, stored as Iceberg if `iceberg_catalog` is set, otherwise Parquet."""

    spark: SparkSession
    root: str
    namespace: str
    iceberg_catalog: str | None = None

    def __post_init__(self) -> None:
        _validate_name(self.namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty namespace in the cluster's shared working directory."""
        return cls(spark, get_shared_root(spark), f"scratch_{uuid.uuid4().hex}")

    @property
    def location(self) -> str:
        """The namespace's directory."""
        return f"{self.root.removesuffix('/')}/{self.namespace}"

    def full_name(self, name: str) -> str:
        """Return the fully qualified name of a table in this namespace."""
        catalog_prefix = f"{self.iceberg_catalog}." if self.iceberg_catalog else ""
        return f"{catalog_prefix}{self.namespace}.{name}"

    def table(self, name: str, partition_field: str = DEFAULT_PARTITION_FIELD) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        _validate_name(name)
        table_cls = IcebergTable if self.iceberg_catalog else ParquetTable
        return table_cls(
            self.spark, self.full_name(name), f"{self.location}/{name}", partition_field
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables that have a directory in this namespace."""
        return list(
            filter(
                _NAME_PATTERN.fullmatch,
                storage.list_child_names(self.spark, self.location),
            )
        )

    def register(self) -> list[str]:
        """Register this namespace's Parquet tables in the catalog and return their qualified names.

        Required once per session if the catalog is not persistent. Iceberg catalogs never need it.
        """
        tables = (
            ParquetTable.found_at(
                self.spark, self.full_name(name), f"{self.location}/{name}"
            )
            for name in self.table_names()
        )
        return [table.name for table in tables if table and table.open()]
