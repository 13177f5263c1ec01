"""Merge a batch into a table, reading only the affected partitions.

Rows with the same key must be in the same partition. Derive the partition value from the key with
`key_bucket`, or from a time column that is part of the key.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.functions.columns import ColumnOrName, named
from landfall.operators.joins import lookup_join
from landfall.schemas import evolve
from landfall.session import default_setting
from landfall.tables.base import BatchOrigin, Table, WriteResult
from landfall.workspace import truncate_lineage

type Combine = Callable[[DataFrame], DataFrame]

_BUCKET_FIELD_PATTERN = re.compile(r"bucket_of_([1-9][0-9]*)")
_LEAST_APPENDS_PER_FOLD = 8
_SIGNATURES_PER_PARTITION = 2**18
# Maximum number of signatures to broadcast: 32 MiB at eight bytes each.
_BROADCAST_SIGNATURES = 2**22
# Lets AQE coalesce cached data. Otherwise even a small batch keeps every shuffle partition.
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def bucket_field(num_buckets: int) -> str:
    """Return the partition field name for a table hash-partitioned by key into `num_buckets`.

    Buckets are rewritten in full, so aim for a few hundred megabytes each. The name encodes the
    bucket count, so opening the table with a different count fails.
    """
    return f"bucket_of_{num_buckets}"


def key_bucket(table: Table, key: ColumnOrName) -> Column:
    """The partition of a key in a table that is partitioned by a `bucket_field`."""
    if not (bucket_match := _BUCKET_FIELD_PATTERN.fullmatch(table.partition_field)):
        raise InvalidSettings(f"{table.name} is not partitioned into buckets")
    return F.pmod(F.xxhash64(key), F.lit(int(bucket_match[1]))).cast("int")


def read_partitions(table: Table, values: Collection[object]) -> DataFrame:
    """Read the given partitions of a table. A value of None selects the null partition."""
    partition_col = named(table.partition_field)
    predicate = partition_col.isin([value for value in values if value is not None])
    return table.read().filter(
        predicate | partition_col.isNull() if None in values else predicate
    )


def cluster_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by the partition field to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", named(table.partition_field))


@contextmanager
def _cache_batch(table: Table, batch: DataFrame) -> Iterator[dict[object, int]]:
    """Cache a batch for reuse within the context and yield its row count per partition."""
    with default_setting(batch.sparkSession, _ADAPTIVE_CACHE_SETTING, True):
        batch.persist()
    try:
        yield dict(batch.groupBy(named(table.partition_field)).count().collect())
    finally:
        batch.unpersist()


def upsert(
    table: Table, batch: DataFrame, combine: Combine, origin: BatchOrigin | None = None
) -> WriteResult:
    """Insert new keys and update existing ones in a single commit.

    `combine` reduces rows to one per key and must accept its own output. It is applied first to
    the batch, then to the union of that result and the existing rows.
    """
    updates_df = combine(batch)
    if not table.exists():
        return table.write(cluster_for_write(table, updates_df), "overwrite", origin)
    with _cache_batch(table, updates_df) as partition_counts:
        merged_df = combine(
            read_partitions(table, partition_counts).unionByName(updates_df)
        )
        return table.write(cluster_for_write(table, merged_df), "overwrite", origin)


def upsert_if_changed(
    table: Table, batch: DataFrame, keys: Sequence[str], deduplicate: Combine
) -> WriteResult | None:
    """Upsert only new or changed rows. `deduplicate` must select one of each key's input rows.

    Only partitions with changes are rewritten. Returns None without committing if there are none.
    """
    if not table.exists():
        return upsert(table, batch, deduplicate)
    incoming_df = deduplicate(batch)
    with _cache_batch(table, incoming_df) as partition_counts:
        existing_df = lookup_join(
            read_partitions(table, partition_counts), incoming_df, keys, "left_semi"
        )
        merged_df = deduplicate(existing_df.unionByName(incoming_df))
        updates_df = truncate_lineage(
            lookup_join(merged_df, existing_df, merged_df.columns, "left_anti")
        )
    return None if updates_df.isEmpty() else upsert(table, updates_df, deduplicate)


def compact_summaries_if_due(table: Table, combine: Combine) -> WriteResult | None:
    """Compact a table of appended summaries to one row per key once its row count has doubled.

    This threshold keeps the total rewrite cost proportional to the amount of data appended.
    """
    history_df = table.history()
    last_compacted_at = (
        history_df.filter(F.col("operation") != "append")
        .agg(F.max("committed_at"))
        .scalar()
    )
    recent_appends_df = history_df.filter(F.col("committed_at") > last_compacted_at)
    num_appends, num_added_rows = recent_appends_df.agg(
        F.count("*"), F.sum("added_records")
    ).first()
    if (
        num_appends < _LEAST_APPENDS_PER_FOLD
        or 2 * num_added_rows < table.read().count()
    ):
        return None
    return table.write(combine(table.read()), "overwrite")


def append_unseen(
    table: Table, batch: DataFrame, origin: BatchOrigin | None = None
) -> WriteResult:
    """Append the distinct rows that are not already in the table, using null-safe equality.

    If the batch has few enough signatures to broadcast, existing rows are pre-filtered by signature
    before the anti join. This avoids shuffling entire old partitions for a few late-arriving rows.
    """
    current_schema = table.schema()
    if current_schema is None:
        return table.write(cluster_for_write(table, batch.distinct()), "append", origin)
    schema = evolve(current_schema, batch.schema)
    incoming_df = batch.to(schema).distinct()
    with _cache_batch(table, incoming_df) as partition_counts:
        existing_df = read_partitions(table, partition_counts).to(schema)
        max_signatures = sum(
            min(count, _SIGNATURES_PER_PARTITION) for count in partition_counts.values()
        )
        if max_signatures <= _BROADCAST_SIGNATURES:
            existing_df = _filter_by_signature(table, existing_df, incoming_df)
        new_df = lookup_join(incoming_df, existing_df, schema.names, "left_anti")
        return table.write(cluster_for_write(table, new_df), "append", origin)


def _filter_by_signature(
    table: Table, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the existing rows whose signature (a short hash) matches an incoming row's."""
    short_hash = F.pmod(
        F.xxhash64(*map(named, incoming_df.columns)), F.lit(_SIGNATURES_PER_PARTITION)
    )
    signature = F.xxhash64(named(table.partition_field), short_hash)
    signatures_df = incoming_df.select(signature.alias("_signature")).distinct()
    return existing_df.join(
        F.broadcast(signatures_df), signature == F.col("_signature"), "left_semi"
    )
