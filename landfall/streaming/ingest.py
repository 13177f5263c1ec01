"""Incremental loads that track progress with checkpoints instead of loading by period."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from landfall import storage
from landfall.errors import InvalidSettings
from landfall.functions.times import utc_day
from landfall.operators.rules import FEED_RULES, Rules, get_rule
from landfall.operators.stamping import load_stamp, stamp
from landfall.sources.feed import Feed
from landfall.sources.readers import require_schema
from landfall.streaming.arrivals import read_arrivals, stream_arrivals
from landfall.streaming.runner import Write, run_stream_to_table
from landfall.tables.base import BatchOrigin, Table, WriteResult
from landfall.tables.merge import append_unseen


def make_batch_loader(
    table: Table,
    *,
    grain: str = "day",
    loaded_at: date | datetime | None = None,
    rules: Rules = FEED_RULES,
) -> Write:
    """Return a batch writer that adds the run's load stamp, applies the table's rule and appends."""
    stamp_value = load_stamp(grain, loaded_at)
    rule = get_rule(table.short_name, rules)

    def write_batch(batch: DataFrame, origin: BatchOrigin) -> WriteResult:
        cleaned_df = rule(stamp(batch, table.partition_field, stamp_value))
        return table.write(cleaned_df, "append", replace(origin, stamp=stamp_value))

    return write_batch


def follow_feed(
    feed: Feed,
    table: Table,
    checkpoint: str,
    *,
    grain: str = "day",
    loaded_at: date | datetime | None = None,
    rules: Rules = FEED_RULES,
    batch_bytes: int | None = None,
) -> list[WriteResult]:
    """Ingest files that arrived since the last run, including late arrivals in old folders.

    The feed must declare a schema. Fields added in a later run evolve the table schema without
    reprocessing any files. Returns the commits made, or an empty list if there are no new files.
    """
    require_schema(feed)
    load_batch = make_batch_loader(table, grain=grain, loaded_at=loaded_at, rules=rules)
    if storage.exists(table.spark, f"{checkpoint}/offsets"):
        raise InvalidSettings(
            f"{checkpoint} is another stream's; its files would be loaded again"
        )

    def write_batch(files: DataFrame, origin: BatchOrigin) -> WriteResult:
        return load_batch(read_arrivals(files, feed), origin)

    arrivals = stream_arrivals(table.spark, feed, f"{checkpoint}/arrivals", batch_bytes)
    return (
        run_stream_to_table(table, arrivals, write_batch, f"{checkpoint}/progress")
        if arrivals
        else []
    )


def load_distinct(
    records: DataFrame, table: Table, checkpoint: str, event_time_column: str
) -> list[WriteResult]:
    """Deduplicate a stream and append it to `table`, no matter how late duplicates arrive.

    The table is partitioned by the UTC day of `event_time_column`. Duplicates fall in the same
    partition, so each batch is compared only with the partitions it touches.
    """
    dated_df = records.withColumn(table.partition_field, utc_day(event_time_column))
    return run_stream_to_table(
        table, dated_df, partial(append_unseen, table), checkpoint
    )
