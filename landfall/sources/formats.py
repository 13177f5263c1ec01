"""Configure Spark readers for a feed and load its selected files."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from landfall.functions import paths
from landfall.functions.text import has_content
from landfall.sources import balance
from landfall.sources.feed import Feed
from landfall.sources.manifest import source_uri
from landfall.sources.selection import Selection, get_reader_locations

type Reader = DataFrameReader | DataStreamReader

# Spark ships this reader, but registers the short name "avro" only with an extra package.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
TEXT_COLUMN = "_raw_text"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"


def format_options(feed: Feed) -> dict[str, str]:
    """Return the options for parsing a feed's records."""
    defaults = {
        "csv": {"header": "true"},
        "json": {"multiLine": "true"} if feed.multiline else {"inferTimestamp": "true"},
        "xml": {"rowTag": feed.row_tag},
    }
    return {"timeZone": "UTC", **defaults.get(feed.format, {}), **feed.options}


def configure_reader[R: Reader](reader: R, feed: Feed) -> R:
    """Configure `reader` with the feed's format and options."""
    source = AVRO_SOURCE if feed.format == "avro" else feed.format
    return reader.format(source).options(**format_options(feed))


def load(reader: Reader, feed: Feed, selection: Selection) -> DataFrame:
    """Load the selected files with `reader`."""
    glob_filter = f"{{[!_.]*{feed.file_type},{feed.file_type}}}"
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=glob_filter)
    locations = get_reader_locations(feed, selection)
    # DataStreamReader does not accept a list of paths.
    df = reader.load(locations[0] if len(locations) == 1 else locations)
    if not selection.left_out:
        return df
    # Spark pushes path filters down to the file listing, so excluded files are never opened.
    return df.filter(~paths.extract_directory(source_uri(df)).isin(*selection.left_out))


def load_lines(reader: Reader, feed: Feed, selection: Selection) -> DataFrame:
    """Load the raw, non-blank lines of the selected files into `TEXT_COLUMN`.

    If a gzip file is oversized, the lines are repartitioned so only decompression runs in one task.
    """
    text_df = load(reader.format("text").options(**feed.options), feed, selection)
    lines_df = text_df.toDF(TEXT_COLUMN).filter(has_content(TEXT_COLUMN))
    if balance.has_oversized_file(lines_df.sparkSession, feed, selection):
        return lines_df.repartition(
            balance.target_task_count(lines_df.sparkSession, feed, selection)
        )
    return lines_df


def load_whole_text(reader: Reader, feed: Feed, selection: Selection) -> DataFrame:
    """Load the full, unmodified text of each selected file into `TEXT_COLUMN`."""
    reader = reader.options(**feed.options)
    if feed.is_gzipped:
        text_df = load(reader.format("text").option("wholetext", True), feed, selection)
        return text_df.toDF(TEXT_COLUMN)
    # The binaryFile reader cannot decompress, but opens a file in a fifth of the time.
    files_df = load(
        reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA), feed, selection
    )
    return files_df.select(F.col("content").cast("string").alias(TEXT_COLUMN))


def load_bodies(reader: Reader, feed: Feed, selection: Selection) -> DataFrame:
    """Like `load_whole_text`, but strip byte order marks and drop blank files."""
    return strip_bom(load_whole_text(reader, feed, selection)).filter(
        has_content(TEXT_COLUMN)
    )


def strip_bom(text_df: DataFrame) -> DataFrame:
    """Select `TEXT_COLUMN` without a leading byte order mark, which Spark's native readers skip."""
    has_bom = F.col(TEXT_COLUMN).startswith(_BYTE_ORDER_MARK)
    stripped = F.when(has_bom, F.substr(TEXT_COLUMN, F.lit(2))).otherwise(
        F.col(TEXT_COLUMN)
    )
    return text_df.select(stripped.alias(TEXT_COLUMN))
