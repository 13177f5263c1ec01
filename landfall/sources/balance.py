"""Heuristics for repartitioning batches with skewed file sizes or many small files.

A load normally uses Spark's input partitions without a shuffle. Two cases justify one: an
unsplittable file much larger than the rest, which would cause a straggler task, and many tiny
files, which would carry the small files problem over to the table.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from landfall.session import default_setting, parallelism
from landfall.sources.feed import Feed
from landfall.sources.selection import Selection

MIB = 2**20

_TYPICAL_GZIP_RATIO = 8
_TASK_BYTES = (4 * MIB, 128 * MIB)
# A file causes a straggler if it exceeds twice the average bytes per task and is slow to read.
_OVERSIZE_FACTOR = 2
_OVERSIZE_BYTES = 32 * MIB
_SWARM_FILES = 1000
# Spark adds this cost to each file's size when packing files into partitions.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = (MIB // 16, 4 * MIB)


def estimate_uncompressed_bytes(feed: Feed, size_bytes: int) -> int:
    """Estimate the uncompressed size of a feed's files from their stored size."""
    return size_bytes * (_TYPICAL_GZIP_RATIO if feed.is_gzipped else 1)


def has_oversized_file(spark: SparkSession, feed: Feed, selection: Selection) -> bool:
    """Return whether an unsplittable file would dominate the load's runtime."""
    avg_bytes_per_task = selection.size_bytes / parallelism(spark)
    return (
        (feed.is_gzipped or feed.has_documents)
        and selection.largest_bytes > _OVERSIZE_FACTOR * avg_bytes_per_task
        and estimate_uncompressed_bytes(feed, selection.largest_bytes) > _OVERSIZE_BYTES
    )


def needs_small_file_compaction(
    spark: SparkSession, feed: Feed, selection: Selection
) -> bool:
    """Return whether a batch has many files and would use at least twice the write tasks needed."""
    write_tasks = min(selection.files, spark.sparkContext.defaultParallelism)
    return selection.files >= _SWARM_FILES and write_tasks >= 2 * target_task_count(
        spark, feed, selection
    )


def has_many_small_files(feed: Feed, selection: Selection) -> bool:
    """Return whether the batch has many files that average at most 1 MiB uncompressed."""
    total_bytes = estimate_uncompressed_bytes(feed, selection.size_bytes)
    return selection.files >= _SWARM_FILES and total_bytes <= selection.files * MIB


def target_task_count(spark: SparkSession, feed: Feed, selection: Selection) -> int:
    """Return the task count for the batch's total size, regardless of its file layout."""
    total_bytes = estimate_uncompressed_bytes(feed, selection.size_bytes)
    return math.ceil(
        total_bytes / _clamp(_TASK_BYTES, total_bytes // parallelism(spark))
    )


def pack_files_by_size(
    spark: SparkSession, selection: Selection
) -> AbstractContextManager:
    """Return a context in which Spark packs input partitions by size rather than file count.

    With the default open cost, the 32 largest of many small files end up in the same partition.
    """
    half_avg_size = selection.size_bytes // (2 * selection.files)
    return default_setting(
        spark, _OPEN_COST_SETTING, _clamp(_OPEN_COST_BYTES, half_avg_size)
    )


def _clamp(bounds: tuple[int, int], value: int) -> int:
    lower, upper = bounds
    return min(max(value, lower), upper)
