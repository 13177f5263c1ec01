"""Fault-tolerant streaming writes that commit each micro-batch to a table exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.session import default_setting, parallelism
from landfall.sources.readers import LISTING_TASKS_SETTING
from landfall.tables.base import BatchOrigin, StreamPosition, Table, WriteResult

logger = logging.getLogger(__name__)

type Write = Callable[[DataFrame, BatchOrigin], WriteResult]

# Spark stores the query ID in the checkpoint, so it is stable across restarts and unique per checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def run_stream_to_table(
    table: Table, source: DataFrame, write_batch: Write, checkpoint: str
) -> list[WriteResult]:
    """Process all available data, resuming from `checkpoint`, and return the commits made.

    `write_batch` is called for each micro-batch and must make a single commit to `table` with the
    given origin. This stores the stream position atomically with the rows, so a batch that Spark
    replays after a failure is detected and skipped.
    """
    spark = table.spark
    commits = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        position = StreamPosition(
            spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY), batch_id
        )
        if table.has_taken(position):
            logger.info("%s already has batch %d", table.name, batch_id)
            return
        commits.append(write_batch(batch, BatchOrigin(position=position)))
        logger.info("%s took batch %d: %s", table.name, batch_id, commits[-1])

    writer = source.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    with default_setting(spark, LISTING_TASKS_SETTING, parallelism(spark)):
        writer.trigger(availableNow=True).start().awaitTermination()
    return commits
