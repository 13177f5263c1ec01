"""Load JSON Lines with an explicit schema, quarantining invalid lines for inspection."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.functions.json_text import is_json_object, parse_json
from landfall.operators.rules import FEED_RULES, Rules, get_rule
from landfall.operators.stamping import load_stamp, stamp
from landfall.schemas import SchemaLike
from landfall.sources.balance import pack_files_by_size
from landfall.sources.feed import Feed
from landfall.sources.formats import TEXT_COLUMN, load_lines
from landfall.sources.manifest import source_file
from landfall.sources.selection import select_files
from landfall.tables.base import BatchOrigin
from landfall.tables.parquet import ParquetTable

logger = logging.getLogger(__name__)

NOT_JSON = "not_json"

# Number of hash buckets used to track files with invalid lines. Only those files need a rescan.
_FILE_GROUPS = 4096


class QuarantineReport(NamedTuple):
    """Counts of files and of non-blank lines read, loaded and quarantined."""

    files: int = 0
    lines: int = 0
    loaded: int = 0
    quarantined: int = 0


def validate_lines(
    df: DataFrame, schema: SchemaLike, checks: Mapping[str, Column]
) -> DataFrame:
    """Add each line's parsed fields and a `_reason` column naming its first failed check, if any.

    A check is a condition on the fields that must be true; null counts as a failure.
    """
    failure_reasons = (
        F.when(~F.coalesce(condition, F.lit(False)), reason)
        for reason, condition in {
            NOT_JSON: is_json_object(TEXT_COLUMN),
            **checks,
        }.items()
    )
    parsed_df = df.select("*", F.inline_outer(F.array(parse_json(TEXT_COLUMN, schema))))
    return parsed_df.withColumn("_reason", F.coalesce(*failure_reasons))


def ingest_with_quarantine(
    feed: Feed,
    table: ParquetTable,
    quarantine: ParquetTable,
    period: str,
    checks: Mapping[str, Column],
    *,
    catchup: bool = False,
    grain: str = "day",
    loaded_at: date | datetime | None = None,
    rules: Rules = FEED_RULES,
) -> QuarantineReport:
    """Append each non-blank line, with its `file_path`, either to `table` or to `quarantine`.

    The quarantine table stores the raw line, with the first failed check as `reason`.

    Both batches are staged, then committed only if their row counts add up to the lines read.
    The quarantine is committed first, so retrying after a crash between the two commits does not
    duplicate records in `table`.
    """
    if not feed.schema or not feed.is_plain_text or feed.has_documents:
        raise InvalidSettings(
            "a quarantine needs plain JSON lines and a declared schema"
        )
    stamp_value = load_stamp(grain, loaded_at)
    spark = table.spark
    selection = select_files(spark, feed, period, catchup)
    if not selection.files:
        return QuarantineReport()

    origin = BatchOrigin(period, selection.files, stamp_value)
    lines_df = load_lines(spark.read, feed, selection)
    lines_df = lines_df.withColumn("file_path", source_file(lines_df, feed.landing))
    validated_df = validate_lines(lines_df, feed.schema, checks)
    is_valid = F.col("_reason").isNull()
    file_bucket = F.pmod(F.xxhash64("file_path"), F.lit(_FILE_GROUPS))
    observation = Observation()
    observed_df = validated_df.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.collect_set(F.when(~is_valid, file_bucket)).alias("faulty_groups"),
    )
    valid_df = (
        observed_df.filter(is_valid)
        .drop(TEXT_COLUMN, "_reason")
        .transform(stamp, table.partition_field, stamp_value)
        .transform(get_rule(table.short_name, rules))
    )
    with pack_files_by_size(spark, selection):
        staged_valid = table.stage(valid_df, origin=origin)
        invalid_df = (
            validated_df.filter(
                file_bucket.isin(observation.get["faulty_groups"]) & ~is_valid
            )
            .select("file_path", "_reason", TEXT_COLUMN)
            .toDF("file_path", "reason", "raw_line")
            .transform(stamp, quarantine.partition_field, stamp_value)
        )
        staged_invalid = quarantine.stage(invalid_df, origin=origin)

    lines_read = observation.get["lines"]
    report = QuarantineReport(
        selection.files, lines_read, staged_valid.records, staged_invalid.records
    )
    if report.loaded + report.quarantined != report.lines:
        raise RuntimeError(
            f"lines are unaccounted for, so nothing was committed: {report}"
        )
    quarantine.commit(staged_invalid)
    table.commit(staged_valid)
    logger.info("%s: %s", table.name, report)
    return report
