"""Read the raw text of a batch, scaling to any number of files.

Spark's readers first collect the status of every input file in a single process. With many small
files, this metadata overhead is significant relative to the data size and recurs on every scan.
Such files are instead opened directly in tasks, using paths from the manifest. Both approaches
return the same text.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.functions.text import has_content
from landfall.sources import balance, formats
from landfall.sources.balance import MIB
from landfall.sources.feed import Feed
from landfall.sources.formats import TEXT_COLUMN
from landfall.sources.manifest import source_file
from landfall.sources.selection import Selection
from landfall.sources.walk import LandingFileSystem
from landfall.workspace import truncate_lineage

# Files above this size use Spark's reader, which can split them.
_SMALL_FILE_BYTES = 16 * MIB
_READ_CHUNK_BYTES = MIB
# Options that only Spark's reader supports. The first two can also be set at the session level.
_IGNORE_FILE_OPTIONS = ("ignoreCorruptFiles", "ignoreMissingFiles")
_READER_OPTIONS = (
    *_IGNORE_FILE_OPTIONS,
    "lineSep",
    "wholetext",
    "modifiedBefore",
    "modifiedAfter",
)


def read_bodies(spark: SparkSession, feed: Feed, selection: Selection) -> DataFrame:
    """Read each non-blank file into `TEXT_COLUMN`, stripping its byte order mark."""

    def load(files: Selection) -> DataFrame:
        return formats.load_whole_text(spark.read, feed, files)

    bodies_df = _read_texts(spark, feed, selection, load, _read_whole_file)
    return formats.strip_bom(bodies_df).filter(has_content(TEXT_COLUMN))


def read_lines(spark: SparkSession, feed: Feed, selection: Selection) -> DataFrame:
    """Read non-blank lines into `TEXT_COLUMN`, with the source file's `file_path` and `size_bytes`."""

    def load(files: Selection) -> DataFrame:
        lines_df = formats.load_lines(spark.read, feed, files)
        size_col = lines_df.metadataColumn("_metadata")["file_size"].alias("size_bytes")
        return lines_df.select(
            source_file(lines_df, feed.landing).alias("file_path"),
            size_col,
            TEXT_COLUMN,
        )

    return _read_texts(spark, feed, selection, load, _read_lines)


def _read_texts(
    spark: SparkSession, feed: Feed, selection: Selection, load: Callable, cut: Callable
) -> DataFrame:
    """Read the selected files as text, using Spark's reader, direct reads in tasks, or both.

    `load` reads a selection with Spark's reader. `cut` yields lists of text records from one open file.
    """
    if not balance.has_many_small_files(feed, selection) or _needs_spark_reader(
        spark, feed, selection
    ):
        return load(selection)
    files = truncate_lineage(selection.manifest.select("file_path", "size_bytes"))
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        balance.target_task_count(spark, feed, selection),
    )
    threshold_bytes = _SMALL_FILE_BYTES // balance.estimate_uncompressed_bytes(feed, 1)
    if selection.largest_bytes <= threshold_bytes:
        return _read_files_in_tasks(files, feed, num_tasks, cut)
    is_small = F.col("size_bytes") <= threshold_bytes
    large_df = load(
        replace(selection, locations=(), left_out=(), manifest=files.filter(~is_small))
    )
    return large_df.union(
        _read_files_in_tasks(files.filter(is_small), feed, num_tasks, cut).select(
            large_df.columns
        )
    )


def _needs_spark_reader(spark: SparkSession, feed: Feed, selection: Selection) -> bool:
    ignore_flags = (
        spark.conf.get(f"spark.sql.files.{name}").lower() == "true"
        for name in _IGNORE_FILE_OPTIONS
    )
    return (
        selection.manifest is None
        or any(map(feed.option, _READER_OPTIONS))
        or any(ignore_flags)
    )


def _read_files_in_tasks(
    files: DataFrame, feed: Feed, num_tasks: int, cut: Callable
) -> DataFrame:
    root = storage.qualify_uri(files.sparkSession, feed.landing)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = LandingFileSystem(root)
        rows = []
        buffered_bytes = 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open(entry["file_path"]) as file:
                for texts in cut(file):
                    rows.append(entry | {"texts": texts})
                    buffered_bytes += sum(map(len, texts)) + len(texts)
                    if buffered_bytes >= _READ_CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return (
        files.repartition(num_tasks, "file_path")
        .mapInArrow(
            read_partition, "file_path string, size_bytes bigint, texts array<binary>"
        )
        .select("file_path", "size_bytes", F.explode("texts").alias(TEXT_COLUMN))
        .withColumn(TEXT_COLUMN, F.col(TEXT_COLUMN).cast("string"))
        .filter(has_content(TEXT_COLUMN))
    )


def _read_whole_file(file: pa.NativeFile) -> Iterator[list[bytes]]:
    yield [b"".join(iter(lambda: file.read(_READ_CHUNK_BYTES), b""))]


def _read_lines(file: pa.NativeFile) -> Iterator[list[bytes]]:
    """Yield lists of lines, splitting on CR, LF or CRLF like Spark and stripping the leading BOM."""
    stream, bom = io.BufferedReader(file), BOM_UTF8
    while chunk := (stream.read(_READ_CHUNK_BYTES) + stream.readline()).removeprefix(
        bom
    ):
        yield chunk.splitlines()
        bom = b""
