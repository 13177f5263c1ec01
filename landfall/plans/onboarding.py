"""Discover and onboard feeds given only their landing location.

The file type is detected from file extensions, the JSON layout and XML row tag from file contents,
and the schema is inferred. The report lists these values so they can be copied into feed settings.
"""

import logging
import re
import zlib
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from landfall.functions import paths
from landfall.functions.json_text import is_json
from landfall.operators.stamping import load_stamp, stamp
from landfall.plans.concurrency import DEFAULT_CONCURRENCY, run_concurrently
from landfall.schemas import column_list, union_with_schema_evolution
from landfall.sources.balance import pack_files_by_size
from landfall.sources.feed import FILE_TYPES, Feed
from landfall.sources.formats import TEXT_COLUMN
from landfall.sources.inference import element_type, infer_xml_structure
from landfall.sources.manifest import data_files
from landfall.sources.readers import read_feed
from landfall.sources.selection import Selection, select_catchup, select_listed
from landfall.sources.texts import read_bodies, read_lines
from landfall.sources.walk import walk_files
from landfall.tables.base import BatchOrigin, Table
from landfall.tables.warehouse import Warehouse
from landfall.workspace import truncate_lineage, materialize

logger = logging.getLogger(__name__)

_FILE_SUFFIX_PATTERN = rf"({'|'.join(map(re.escape, FILE_TYPES))})\z"
_FALLBACK_ROW_TAG = "row"
_JSON_RECORD_PATTERN = r"(?s)^\x{FEFF}?(\{.*\}|\[.*\])\s*\z"
_REPORT_SCHEMA = """
    table_name string, feed string, file_type string, json_multiline boolean, xml_row_tag string,
    files bigint, records bigint, position int, column_name string, column_type string,
    problem string
"""


def discover_feeds(listing: DataFrame, landing: str, start: str) -> list[Feed]:
    """Return one feed per top-level folder and supported file type listed from `start` onward."""
    start_period = paths.require_period(start)
    recent_df = data_files(listing).filter(
        paths.file_period("file_path") >= start_period
    )
    file_type = F.regexp_substr("file_path", F.lit(_FILE_SUFFIX_PATTERN))
    feeds_df = recent_df.select(
        paths.extract_feed("file_path").alias("feed"), file_type.alias("file_type")
    )
    return [
        Feed(
            landing,
            name,
            extension,
            row_tag=_FALLBACK_ROW_TAG if "xml" in extension else None,
        )
        for name, extension in sorted(feeds_df.dropna().distinct().collect())
    ]


def detect_layouts(
    spark: SparkSession, feed: Feed, selection: Selection
) -> list[tuple[Feed, Selection]]:
    """Group the selected files by detected reader settings. JSON feeds may have two layouts."""
    if feed.format == "json":
        return _detect_json_layouts(spark, feed, selection)
    if feed.format == "xml":
        feed = replace(feed, row_tag=_detect_row_tag(spark, feed, selection))
    return [(feed, selection)]


def _detect_json_layouts(
    spark: SparkSession, feed: Feed, selection: Selection
) -> list[tuple[Feed, Selection]]:
    """Classify files as JSON Lines or multiline JSON.

    A file is JSON Lines if it has multiple lines and at least half look like complete records.
    The remaining files are multiline if any of them is a single valid value spanning several lines.
    They are read in strict mode, so a misclassified file is kept as raw text rather than truncated.
    """
    lines_df = read_lines(spark, feed, selection)
    line_count = F.count("*")
    record_count = F.count_if(F.col(TEXT_COLUMN).rlike(_JSON_RECORD_PATTERN))
    is_jsonl = F.when(line_count > 1, line_count <= 2 * record_count).alias("has_lines")
    files_df = truncate_lineage(
        lines_df.groupBy("file_path", "size_bytes").agg(is_jsonl)
    )
    jsonl_flags = {
        flag for (flag,) in files_df.select("has_lines").distinct().collect()
    }
    if False not in jsonl_flags:
        return [(feed, selection)]

    layouts, remaining_files = [], selection
    if True in jsonl_flags:
        jsonl_files = select_listed(files_df.filter("has_lines"))
        remaining_files = select_listed(files_df.filter("has_lines IS NOT TRUE"))
        # Multiline JSON keeps timestamps as strings, and both layouts must share one table schema.
        layouts.append(
            (replace(feed, options={"inferTimestamp": "false"}), jsonl_files)
        )
    is_multiline = F.col(TEXT_COLUMN).rlike(r"\S\s*\n\s*\S") & is_json(TEXT_COLUMN)
    if read_bodies(spark, feed, remaining_files).filter(is_multiline).isEmpty():
        return [(feed, selection)]
    return [*layouts, (replace(feed, multiline=True, strict=True), remaining_files)]


def _detect_row_tag(spark: SparkSession, feed: Feed, selection: Selection) -> str:
    """Choose a row tag from the root's children, preferring repeated elements, then most fields.

    If no child has fields of its own, each document is a record and the root's name is used.
    """
    roots = _complex_elements(infer_xml_structure(spark, feed, selection))
    children = [
        child
        for root in roots
        for child in _complex_elements(element_type(root.dataType))
    ]
    best_match = max(children or roots, key=_row_tag_score, default=None)
    return best_match.name if best_match else feed.row_tag


def _complex_elements(parent: StructType) -> list[StructField]:
    return [
        field
        for field in parent
        if isinstance(element_type(field.dataType), StructType)
    ]


def _row_tag_score(element: StructField) -> tuple[bool, int]:
    return isinstance(element.dataType, ArrayType), len(element_type(element.dataType))


def _table_names(feeds: list[Feed]) -> list[str]:
    """Build sanitized `<feed>_<file type>` table names, adding a checksum to resolve collisions."""
    names = [
        re.sub(r"[^a-z0-9]", "_", f"{f.name}_{f.file_type}".lower()).strip("_")
        for f in feeds
    ]
    name_counts = Counter(names)
    return [
        (
            name
            if name_counts[name] == 1 or name.startswith(f"{feed.name}_")
            else f"{name}_{zlib.crc32(feed.name.encode()):08x}"
        )
        for name, feed in zip(names, feeds)
    ]


def onboard_feeds(
    landing: str,
    warehouse: Warehouse,
    start: str,
    *,
    loaded_at: date | datetime | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Create a `<feed>_<file type>` table for each feed without one, loading from `start` onward.

    Returns one row per column of each new table, with the detected settings and load counts.
    `json_multiline` is null for a feed with files in both layouts. A feed that fails to load
    gets one row with the error in `problem` and does not stop the others.
    """
    spark = warehouse.spark
    load_date = load_stamp("day", loaded_at)
    listing = materialize(walk_files(spark, landing), "listing")
    discovered_feeds = discover_feeds(listing, landing, start)
    feeds_by_table = dict(zip(_table_names(discovered_feeds), discovered_feeds))

    def try_onboard_feed(name: str) -> list[dict[str, object]]:
        feed = feeds_by_table[name]
        try:
            table = warehouse.table(name)
            rows = (
                []
                if table.exists()
                else _onboard_feed(feed, table, listing, start, load_date)
            )
        except Exception as error:
            logger.exception("%s: onboarding failed", name)
            rows = [{"problem": str(error)}]
        feed_info = {"table_name": name, "feed": feed.name, "file_type": feed.file_type}
        return [feed_info | row for row in rows]

    reports = run_concurrently(spark, try_onboard_feed, feeds_by_table, concurrency)
    return spark.createDataFrame(
        [row for rows in reports for row in rows], _REPORT_SCHEMA
    )


def _onboard_feed(
    feed: Feed, table: Table, listing: DataFrame, start: str, load_date: date
) -> list[dict[str, object]]:
    spark = table.spark
    selection = select_catchup(spark, feed, start, listing)
    origin = BatchOrigin(start, selection.files, load_date)
    with pack_files_by_size(spark, selection):
        layouts = detect_layouts(spark, feed, selection)
        df = union_with_schema_evolution(
            [read_feed(spark, *layout) for layout in layouts]
        )
        write_result = table.write(
            stamp(df, table.partition_field, load_date), origin=origin
        )
    (settings, _), *other_layouts = layouts
    summary = {
        "json_multiline": None if other_layouts else settings.multiline,
        "xml_row_tag": settings.row_tag,
        "files": selection.files,
        "records": write_result.records,
    }
    return [
        summary
        | {
            "position": position,
            "column_name": column["name"],
            "column_type": column["type"],
        }
        for position, column in enumerate(column_list(table.schema()), start=1)
    ]
