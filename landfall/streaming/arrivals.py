"""Incremental file discovery that avoids holding a feed's full history in memory.

Spark's file source lists the entire folder on the driver and tracks every file it has seen. This
module instead lists the feed on the executors and anti-joins it with a ledger table of known
files. New files are appended to the ledger, which serves as the streaming source.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.sources.feed import Feed
from landfall.sources.readers import MAX_FILE_AGE, files_per_micro_batch, read_feed
from landfall.sources.selection import Selection, feed_files, resolve_locations
from landfall.sources.walk import walk_files
from landfall.workspace import materialize

_LEDGER_SCHEMA = "file_path string, size_bytes bigint"


def stream_arrivals(
    spark: SparkSession, feed: Feed, ledger_path: str, batch_bytes: int | None = None
) -> DataFrame | None:
    """Record the feed's new files in the ledger at `ledger_path` and return the ledger as a stream.

    Each micro-batch lists files totaling about `batch_bytes` or, by default, enough files to use
    all cores. Returns None if the feed has not received any files yet.
    """
    location = storage.escape_glob(ledger_path)
    new_files = feed_files(walk_files(spark, feed.landing, [feed.name]), feed).drop(
        "modified_at"
    )
    if storage.exists(spark, ledger_path):
        new_files = new_files.join(
            spark.read.schema(_LEDGER_SCHEMA).parquet(location),
            "file_path",
            "left_anti",
        )
    observation = Observation()
    metrics = (F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    new_files = materialize(new_files.observe(observation, *metrics), "arrivals")
    num_files = observation.get["files"]
    size_bytes = observation.get["bytes"]
    if num_files:
        files_per_batch = (
            batch_bytes * num_files // size_bytes
            if batch_bytes
            else files_per_micro_batch(spark)
        )
        writer = new_files.hint("rebalance").write.option(
            "maxRecordsPerFile", max(files_per_batch, 1)
        )
        writer.parquet(ledger_path, "append")
    elif not storage.exists(spark, ledger_path):
        return None
    reader = spark.readStream.options(maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE)
    return reader.schema(_LEDGER_SCHEMA).parquet(location)


def read_arrivals(arrivals: DataFrame, feed: Feed) -> DataFrame:
    """Read the files listed in one micro-batch of `stream_arrivals`."""
    spark = arrivals.sparkSession
    size_by_path = dict(arrivals.collect())
    selection = Selection(
        locations=resolve_locations(spark, feed, size_by_path),
        folders={feed.name: len(size_by_path)},
        size_bytes=sum(size_by_path.values()),
        largest_bytes=max(size_by_path.values()),
    )
    return read_feed(spark, feed, selection)
