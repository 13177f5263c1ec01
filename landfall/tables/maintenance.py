"""Table deduplication and compaction that rewrite only the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import named
from landfall.operators.joins import lookup_join
from landfall.session import parallelism
from landfall.tables.base import Table
from landfall.tables.merge import cluster_for_write, read_partitions
from landfall.tables.parquet import ParquetTable
from landfall.workspace import truncate_lineage

DEFAULT_FILE_BYTES = 128 * 2**20

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def count_partition_rows(table: Table) -> DataFrame:
    """Return the row count (`rows`) per partition. Only file footers need to be read."""
    return (
        table.read()
        .groupBy(named(table.partition_field))
        .agg(F.count("*").alias("rows"))
    )


def _hash_rows(df: DataFrame) -> Column:
    return F.unhex(
        F.md5(F.to_json(F.struct(*map(named, df.columns)), _LOSSLESS_JSON_OPTIONS))
    )


def deduplicate_partitions(table: Table) -> DataFrame:
    """Remove exact duplicate rows within each partition.

    Duplicates are detected by shuffling a 16-byte hash per row, so partitions without duplicates
    are neither fully shuffled nor rewritten. Removal compares full rows, so a hash collision cannot
    lose data. Returns the partition field, `rows_before`, `rows_after` and `rewritten`.
    """
    df = table.read()
    partition_col = named(table.partition_field)
    before_df = truncate_lineage(
        df.groupBy(partition_col, _hash_rows(df))
        .count()
        .groupBy(partition_col)
        .agg(
            F.sum("count").alias("rows_before"),
            (F.max("count") > 1).alias("has_repeats"),
        )
    )
    if partitions_to_dedupe := [
        value
        for (value,) in before_df.filter("has_repeats").select(partition_col).collect()
    ]:
        table.write(
            cluster_for_write(
                table, read_partitions(table, partitions_to_dedupe).distinct()
            ),
            "overwrite",
        )
    return lookup_join(
        before_df, count_partition_rows(table), [table.partition_field]
    ).select(
        partition_col,
        "rows_before",
        F.col("rows").alias("rows_after"),
        (F.col("rows") != F.col("rows_before")).alias("rewritten"),
    )


def get_partition_file_stats(table: ParquetTable) -> DataFrame:
    """Return the row count (`rows`), file count (`files`) and size (`bytes`) per partition."""
    df = table.read()
    partition_col = named(table.partition_field)
    metadata = df.metadataColumn("_metadata")
    return (
        df.groupBy(
            partition_col, metadata["file_path"], metadata["file_size"].alias("bytes")
        )
        .count()
        .groupBy(partition_col)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
    )


def compact(table: ParquetTable, file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
    """Compact partitions that frequent loads have left with at least twice the target file count.

    Returns the partition field, `rows`, `files_before`, `files_after` and `rewritten`.
    """
    join_keys = [table.partition_field]
    partition_col = named(table.partition_field)
    before_df = truncate_lineage(
        get_partition_file_stats(table)
        .withColumn("_needed", F.ceil(F.col("bytes") / file_bytes))
        .select(partition_col, "_needed", F.col("files").alias("files_before"))
        .withColumn("rewritten", F.col("files_before") >= 2 * F.col("_needed"))
    )
    fragmented_df = before_df.filter("rewritten").select(partition_col, "_needed")
    if target_file_counts := dict(fragmented_df.collect()):
        df = read_partitions(table, target_file_counts)
        metadata = df.metadataColumn("_metadata")
        # Salt by file path and row index, not randomly, so task retries repartition identically.
        salted_df = df.withColumn(
            "_place", F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
        num_tasks = max(sum(target_file_counts.values()), parallelism(table.spark))
        # Safe to broadcast: only two values per partition, already collected to the driver above.
        repartitioned_df = lookup_join(
            salted_df, F.broadcast(fragmented_df), join_keys
        ).repartition(num_tasks, partition_col, F.pmod("_place", "_needed"))
        table.write(repartitioned_df.drop("_place", "_needed"), "overwrite")
    after_df = get_partition_file_stats(table).withColumnRenamed("files", "files_after")
    return lookup_join(before_df, after_df, join_keys).select(
        partition_col, "rows", "files_before", "files_after", "rewritten"
    )
