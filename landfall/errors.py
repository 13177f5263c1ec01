"""Exceptions raised when a load is rejected. All of them leave the table unchanged."""

from collections.abc import Iterable
from typing import NamedTuple


class InvalidSettings(ValueError):
    """A load was requested with invalid settings."""


class FieldChange(NamedTuple):
    """A batch field whose type differs from the table's, or a new field if `table_type` is None."""

    path: tuple[str, ...]
    table_type: str | None
    batch_type: str

    def __str__(self) -> str:
        table_type = self.table_type or "absent"
        return f"{'.'.join(self.path)} is {table_type} in the table and {self.batch_type} in the batch"


class SchemaConflict(Exception):
    """The batch schema is incompatible with the table's. Raised before anything is written."""

    def __init__(self, conflicts: Iterable[FieldChange]):
        self.conflicts = sorted(conflicts, key=lambda conflict: conflict.path)
        super().__init__("; ".join(map(str, self.conflicts)))

    @property
    def columns(self) -> list[str]:
        """The sorted names of the conflicting top-level columns."""
        return sorted({conflict.path[0] for conflict in self.conflicts})


class ConcurrentCommit(Exception):
    """Another writer committed to the table first. The load is safe to retry."""


class ForeignTable(Exception):
    """The table name or location is already used by data that this library did not write."""
