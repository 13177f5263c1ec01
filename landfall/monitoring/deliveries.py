"""Reports on provider deliveries: corrupt files that need redelivery, and late-arriving records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import paths
from landfall.functions.columns import evaluate_once
from landfall.functions.json_text import is_json
from landfall.functions.text import has_content
from landfall.functions.times import utc_day
from landfall.schemas import CORRUPT_COLUMN

_HTML_PATTERN = r"(?i)^\s*<(?:!doctype\s+)?html"


def json_error() -> Column:
    """Return an error code if `body` is invalid JSON, otherwise null."""
    return F.when(~is_json("body"), "invalid_json")


def xml_error() -> Column:
    """Return an error code if `body` is invalid XML, otherwise null."""
    corrupt_record = F.from_xml("body", f"_absent string, {CORRUPT_COLUMN} string")[
        CORRUPT_COLUMN
    ]
    return F.when(corrupt_record.isNotNull(), "invalid_xml")


def csv_error(columns: list[str]) -> Column:
    """Return an error code if the CSV header in `body` does not match `columns`, otherwise null.

    Fields are loaded by position, so a mismatched header puts values in the wrong columns.
    """
    header = F.rtrim(F.substring_index("body", "\n", 1), F.lit("\r"))
    return F.when(header != ",".join(columns), "other_header")


def damaged_files(files: DataFrame, fault: Column) -> DataFrame:
    """Find files whose `body` is `blank`, an HTML `error_page` or fails format check `fault`."""
    problem = (
        F.when(~has_content("body"), "blank")
        .when(F.col("body").rlike(_HTML_PATTERN), "error_page")
        .otherwise(fault)
    )
    return files.select(
        "file_path",
        paths.extract_feed("file_path").alias("feed"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        evaluate_once(problem).alias("problem"),
    ).dropna(subset=["problem"])


def record_lateness(*feeds: tuple[DataFrame, Column]) -> DataFrame:
    """Count `records` and their source `files` by feed and `days_late`.

    Each feed is a (DataFrame, event time) pair. Lateness is the number of days from a record's
    event date to the date of its file's period. The maximum lateness determines how far back daily
    aggregates must be recomputed.
    """
    dated_dfs = (
        df.select("file_path", utc_day(event_time).alias("day"))
        for df, event_time in feeds
    )
    days_late = F.datediff(utc_day(paths.file_period("file_path")), "day")
    return (
        reduce(DataFrame.union, dated_dfs)
        .groupBy("file_path", "day")
        .count()
        .withColumn("days_late", evaluate_once(days_late))
        .dropna()
        .groupBy(paths.extract_feed("file_path").alias("feed"), "days_late")
        .agg(F.sum("count").alias("records"), F.count("*").alias("files"))
    )
