"""Summary tables maintained incrementally from a stream.

Each record is first mapped to a partial aggregate. Combining these is commutative and associative,
so results do not depend on arrival order or batch boundaries.

When the key includes time, a batch touches only a few daily partitions, which are rewritten.
Otherwise every batch would rewrite the whole table, so partial aggregates are appended and merged
on read.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import paths
from landfall.functions.text import match_key
from landfall.functions.times import HOUR_S, time_bucket, utc_day, utc_hour
from landfall.operators.joins import lookup_join
from landfall.sources.manifest import data_files
from landfall.streaming.runner import run_stream_to_table
from landfall.tables.base import BatchOrigin, Table, WriteResult
from landfall.tables.merge import Combine, compact_summaries_if_due, upsert
from landfall.workspace import truncate_lineage


def _make_combiner(
    table: Table, keys: list[str], **agg_funcs: Callable[[str], Column]
) -> Combine:
    """Return a function that groups by `keys` and partition, applying each column's aggregate."""
    aggregates = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    return lambda df: df.groupBy(*keys, table.partition_field).agg(*aggregates)


def _upsert_summaries(
    summaries: DataFrame, table: Table, checkpoint: str, combine: Combine
) -> None:
    def write_batch(batch: DataFrame, origin: BatchOrigin) -> WriteResult:
        return upsert(table, batch, combine, origin)

    run_stream_to_table(table, summaries, write_batch, checkpoint)


def _append_summaries(
    summaries: DataFrame, table: Table, checkpoint: str, combine: Combine
) -> None:
    def write_batch(batch: DataFrame, origin: BatchOrigin) -> WriteResult:
        return table.write(combine(batch), "append", origin)

    if run_stream_to_table(
        table,
        summaries.withColumn(table.partition_field, F.lit(0)),
        write_batch,
        checkpoint,
    ):
        compact_summaries_if_due(table, combine)


def _make_scanner_combiner(table: Table) -> Combine:
    return _make_combiner(
        table,
        ["ip"],
        first_seen=F.min,
        last_seen=F.max,
        records=F.sum,
        packets=F.sum,
        label=F.min,
    )


def _make_feed_combiner(table: Table) -> Combine:
    return _make_combiner(
        table,
        ["feed"],
        files=F.sum,
        bytes=F.sum,
        last_landed_at=F.max,
        newest_period=F.max,
    )


def track_scanners(records: DataFrame, table: Table, checkpoint: str) -> None:
    """Maintain aggregated state per scanner IP. Query it with `read_scanner_state`."""
    # The minimum of this struct is the latest classification, with ties broken alphabetically.
    label = F.struct((-F.unix_micros("seen_at")).alias("age"), "classification")
    summaries = records.dropna(subset=["ip", "seen_at"]).select(
        "ip",
        F.col("seen_at").alias("first_seen"),
        F.col("seen_at").alias("last_seen"),
        F.lit(1).alias("records"),
        F.zeroifnull("packets").alias("packets"),
        F.when(F.col("classification").isNotNull(), label).alias("label"),
    )
    _append_summaries(summaries, table, checkpoint, _make_scanner_combiner(table))


def read_scanner_state(table: Table) -> DataFrame:
    """Return each IP's first and last seen times, record and packet counts, and latest label."""
    columns = [
        "ip",
        "first_seen",
        "last_seen",
        "records",
        "packets",
        "label.classification",
    ]
    return _make_scanner_combiner(table)(table.read()).select(columns)


def track_hourly_activity(hits: DataFrame, table: Table, checkpoint: str) -> None:
    """Maintain sinkhole hit counts per malware family and event-time hour, partitioned by day."""
    summaries = hits.dropna(subset=["hit_at"]).select(
        utc_hour("hit_at").alias("hour_start"),
        F.coalesce("family", F.lit("unknown")).alias("family"),
        utc_day("hit_at").alias(table.partition_field),
        F.lit(1).alias("hits"),
        F.zeroifnull("bytes_in").alias("bytes_in"),
        F.col("hit_at").alias("last_hit_at"),
    )
    combine = _make_combiner(
        table, ["hour_start", "family"], hits=F.sum, bytes_in=F.sum, last_hit_at=F.max
    )
    _upsert_summaries(summaries, table, checkpoint, combine)


def raise_alerts(
    hits: DataFrame, watchlist: DataFrame, table: Table, checkpoint: str
) -> None:
    """Keep one alert per machine, watched domain and day; the day is the partition field.

    `watched` has one row per `domain`, with the number of `reports` that list it. It is read
    once per run, and joined to each batch after that has been reduced.
    """
    watchlist = truncate_lineage(watchlist)
    domain_hits = hits.dropna(subset=["src_ip", "hit_at", "hostname"]).select(
        "src_ip",
        match_key("hostname").alias("domain"),
        utc_day("hit_at").alias(table.partition_field),
        F.lit(1).alias("hits"),
        F.col("hit_at").alias("first_hit_at"),
    )
    keys = ["src_ip", "domain"]
    combine_hits = _make_combiner(table, keys, hits=F.sum, first_hit_at=F.min)
    combine_alerts = _make_combiner(
        table, keys, hits=F.sum, first_hit_at=F.min, reports=F.max
    )

    def write_batch(batch: DataFrame, origin: BatchOrigin) -> WriteResult:
        alerts = lookup_join(combine_hits(batch), watchlist, ["domain"])
        return upsert(table, alerts, combine_alerts, origin)

    run_stream_to_table(table, domain_hits, write_batch, checkpoint)


def track_arrivals(arrivals: DataFrame, table: Table, checkpoint: str) -> None:
    """Maintain per-feed delivery metrics from streamed manifest rows. See `read_feed_freshness`."""
    summaries = data_files(arrivals).select(
        paths.extract_feed("file_path").alias("feed"),
        F.lit(1).alias("files"),
        F.col("size_bytes").alias("bytes"),
        F.col("modified_at").alias("last_landed_at"),
        paths.file_period("file_path").alias("newest_period"),
    )
    _append_summaries(summaries, table, checkpoint, _make_feed_combiner(table))


def read_feed_freshness(table: Table) -> DataFrame:
    """Return each feed's delivery metrics and its lag in hours behind the most up-to-date feed."""
    feeds = _make_feed_combiner(table)(table.read()).drop(table.partition_field)
    hour = time_bucket("newest_period", HOUR_S)
    return feeds.withColumn("behind_hours", feeds.agg(F.max(hour)).scalar() - hour)
