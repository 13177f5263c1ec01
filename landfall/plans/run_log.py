"""Audit log of every loader run in a namespace, using the `ingest_runs` schema.

A run is logged before its arguments are validated, and its batch schema before data is written.
The log therefore includes rejected, skipped and killed runs, which table history does not show.
"""

import json
import secrets
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall import storage
from landfall.datasets import SCHEMAS
from landfall.schemas import column_list
from landfall.tables.warehouse import Warehouse

# Limit random IDs to a size that any JSON reader can represent without losing precision.
_RUN_ID_BITS = 53


@dataclass(frozen=True)
class Run:
    """A single loader run. Its commit, if any, has the same `run_id`."""

    warehouse: Warehouse
    run_id: int

    def note_batch(self, schema: StructType) -> None:
        """Log the schema of the batch that the run is about to write."""
        _write_log_entry(self, "batches", {"batch_columns": column_list(schema)})


def start_run(warehouse: Warehouse, **arguments: object) -> Run:
    """Log the start of a run with its raw arguments, keyed by `ingest_runs` column name."""
    run = Run(warehouse, secrets.randbits(_RUN_ID_BITS))
    _write_log_entry(
        run, "calls", {"started_at": datetime.now(UTC).isoformat(), **arguments}
    )
    return run


def read_runs(warehouse: Warehouse) -> DataFrame:
    """Return one row per run. `batch_columns` is null if nothing was read."""
    calls_df, batches_df = (
        storage.read_json(
            warehouse.spark, _folder(warehouse, entry_type), SCHEMAS["ingest_runs"]
        )
        for entry_type in ("calls", "batches")
    )
    columns_df = batches_df.select("run_id", "batch_columns")
    return calls_df.drop("batch_columns").join(columns_df, "run_id", "left")


def _folder(warehouse: Warehouse, entry_type: str) -> str:
    return f"{warehouse.location}/_runs/{entry_type}"


def _write_log_entry(run: Run, entry_type: str, fields: dict[str, object]) -> None:
    folder = _folder(run.warehouse, entry_type)
    text = json.dumps({"run_id": run.run_id, **fields})
    entry_path = f"{folder}/{run.run_id}.json"
    temp_path = f"{folder}/_{run.run_id}.json"
    storage.write_text_atomically(run.warehouse.spark, entry_path, text, temp_path)
