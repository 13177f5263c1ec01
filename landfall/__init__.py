"""Landfall loads raw, date-organised feeds into partitioned tables with Spark."""

from landfall.errors import (
    ConcurrentCommit,
    ForeignTable,
    InvalidSettings,
    SchemaConflict,
)
from landfall.operators.rules import FEED_RULES, Rule
from landfall.plans.backfill import backfill
from landfall.plans.configured import LoadSettings, run_load
from landfall.plans.ingest import LoadReport, ingest
from landfall.sources.feed import Feed
from landfall.streaming.ingest import follow_feed
from landfall.tables.iceberg import IcebergTable
from landfall.tables.parquet import ParquetTable
from landfall.tables.warehouse import Warehouse

__all__ = [
    "FEED_RULES",
    "ConcurrentCommit",
    "Feed",
    "ForeignTable",
    "IcebergTable",
    "InvalidSettings",
    "LoadReport",
    "LoadSettings",
    "ParquetTable",
    "Rule",
    "SchemaConflict",
    "Warehouse",
    "backfill",
    "follow_feed",
    "ingest",
    "run_load",
]
