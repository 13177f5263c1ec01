"""Batch and streaming readers for a feed's files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import storage
from landfall.errors import InvalidSettings
from landfall.schemas import (
    CORRUPT_COLUMN,
    SchemaLike,
    apply_hints,
    as_struct,
    union_with_schema_evolution,
    with_corrupt_column,
)
from landfall.session import default_setting, parallelism
from landfall.sources import balance, documents, formats
from landfall.sources.feed import Feed
from landfall.sources.formats import TEXT_COLUMN
from landfall.sources.inference import infer_schema
from landfall.sources.manifest import source_file
from landfall.sources.selection import Selection
from landfall.sources.texts import read_bodies

# By default, a file stream ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"
# Spark lists explicitly named input files using one task per file by default.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MIN_FILES_PER_MICRO_BATCH = 1000


def read_feed(
    spark: SparkSession,
    feed: Feed,
    selection: Selection,
    hints: SchemaLike | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read the selected files, repartitioning only for oversized or small files (see `balance`).

    If the feed declares no schema, it is inferred and then adjusted by the feed's hints and by
    `hints`, which may be a partial schema. Files with different headers are unioned by column
    name. If set, `path_column` holds each record's source file path in manifest format.
    """

    def read_group(group: Selection) -> DataFrame:
        schema = (
            _declared_schema(feed)
            if feed.schema
            else _inferred_schema(spark, feed, group, hints)
        )
        if feed.strict and feed.multiline and not path_column:
            bodies = read_bodies(spark, feed, group)
            return documents.parse_json_documents_strict(
                bodies, TEXT_COLUMN, schema, feed.options
            )
        df = _scan(spark.read, feed, group, schema)
        if path_column:
            return df.withColumn(path_column, source_file(df, feed.landing))
        return df

    groups = [
        replace(selection, locations=paths, by_header=[paths])
        for paths in selection.by_header
    ]
    with default_setting(spark, LISTING_TASKS_SETTING, parallelism(spark)):
        records = union_with_schema_evolution(
            list(map(read_group, groups if len(groups) > 1 else [selection]))
        )
    oversized = balance.has_oversized_file(spark, feed, selection)
    if oversized or balance.needs_small_file_compaction(spark, feed, selection):
        return records.repartition(balance.target_task_count(spark, feed, selection))
    return records


def require_schema(feed: Feed) -> None:
    """Raise `InvalidSettings` if the feed lacks the declared schema that streaming requires."""
    if not feed.schema:
        raise InvalidSettings("a feed needs a declared schema to be read as a stream")


def files_per_micro_batch(spark: SparkSession) -> int:
    """Return a micro-batch file count large enough to use all cores."""
    return max(_MIN_FILES_PER_MICRO_BATCH, 4 * parallelism(spark))


def stream_feed(
    spark: SparkSession, feed: Feed, batch_bytes: int | None = None
) -> DataFrame:
    """Read all of the feed's files as a streaming DataFrame.

    Each micro-batch reads about `batch_bytes` or, by default, enough files to use all cores.
    Late-arriving files are picked up regardless of folder date or modification time. Spark keeps
    every file name in memory, so prefer `streaming.arrivals` for feeds with a long history.
    """
    require_schema(feed)
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_micro_batch(spark))
    all_files = Selection([storage.escape_glob(feed.root)])
    return _scan(reader, feed, all_files, _declared_schema(feed))


def _declared_schema(feed: Feed) -> StructType:
    return _with_rescue_column(feed, as_struct(feed.schema))


def _inferred_schema(
    spark: SparkSession, feed: Feed, selection: Selection, hints: SchemaLike | None
) -> StructType:
    schema = infer_schema(spark, feed, selection)
    if feed.hints:
        schema = _with_rescue_column(feed, apply_hints(schema, as_struct(feed.hints)))
    return apply_hints(schema, as_struct(hints), partial=True) if hints else schema


def _with_rescue_column(feed: Feed, schema: StructType) -> StructType:
    """Add a column for the raw text of JSON or XML records that violate declared or hinted types."""
    return with_corrupt_column(schema) if feed.format in ("json", "xml") else schema


def _scan(
    reader: formats.Reader, feed: Feed, selection: Selection, schema: StructType
) -> DataFrame:
    if feed.strict and feed.multiline:
        bodies = formats.load_bodies(reader, feed, selection)
        return documents.parse_json_documents_strict(
            bodies, TEXT_COLUMN, schema, feed.options
        )
    if feed.strict:
        lines = formats.load_lines(reader, feed, selection)
        return documents.parse_json_lines_strict(
            lines, TEXT_COLUMN, schema, formats.format_options(feed)
        )
    reader = formats.configure_reader(reader, feed)
    if schema.names == [CORRUPT_COLUMN]:
        # If every file is malformed, only the corrupt record column exists. Spark cannot query it alone.
        padded_reader = reader.schema(f"{CORRUPT_COLUMN} string, _absent string")
        return (
            formats.load(padded_reader, feed, selection)
            .filter(F.isnull("_absent"))
            .drop("_absent")
        )
    return formats.load(reader.schema(schema), feed, selection)
