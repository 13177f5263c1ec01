"""Backfill past days into their own date partitions, and reload days with late-arriving files.

Partitions are overwritten rather than appended to, so reloading a day is idempotent.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from landfall.functions import paths
from landfall.functions.columns import named
from landfall.functions.times import DAY_S
from landfall.operators.rules import FEED_RULES, Rules, get_rule
from landfall.operators.stamping import stamp
from landfall.sources.balance import pack_files_by_size
from landfall.sources.feed import Feed
from landfall.sources.manifest import data_files
from landfall.sources.readers import read_feed
from landfall.sources.selection import Selection, select_periods
from landfall.sources.walk import walk_files
from landfall.tables.base import BatchOrigin, Table
from landfall.tables.maintenance import count_partition_rows

logger = logging.getLogger(__name__)

# Assumed delay between the end of a day and its scheduled load.
DEFAULT_LOAD_DELAY = timedelta(minutes=30)


class DayReport(NamedTuple):
    """Load result for one day. `status` is `loaded`, or `skipped` if the day has no files."""

    day: date
    status: str
    files: int
    records: int


def _date_range(first_day: date, last_day: date) -> list[date]:
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def _folder_day(feed: Feed, file_path: Column) -> Column:
    """Parse the zero-padded `yyyy/mm/dd` folder directly under the feed as a date, else null."""
    relative_path = F.substr(file_path, F.lit(len(feed.name) + 2))
    folder = F.regexp_substr(relative_path, F.lit(r"^\d{4}/\d\d/\d\d(?=/)"))
    return F.replace(folder, F.lit("/"), F.lit("-")).try_cast("date")


def load_days(
    feed: Feed, table: Table, days: Sequence[date], rules: Rules = FEED_RULES
) -> list[DayReport]:
    """Overwrite the partitions for `days` from their source folders in one scan and one commit."""
    periods = {day: f"{day:%Y/%m/%d}" for day in days}
    selection = select_periods(table.spark, feed, list(periods.values()))
    row_counts = (
        _overwrite_days(feed, table, periods, selection, rules)
        if selection.files
        else {}
    )

    reports = []
    for day, period in periods.items():
        file_count = selection.files_below(f"{feed.name}/{period}")
        report = DayReport(
            day,
            "loaded" if file_count else "skipped",
            file_count,
            row_counts.get(period, 0),
        )
        logger.info("%s: %s", table.name, report)
        reports.append(report)
    return reports


def _overwrite_days(
    feed: Feed,
    table: Table,
    periods: Mapping[date, str],
    selection: Selection,
    rules: Rules,
) -> dict[str, int]:
    """Write each selected file to its folder date's partition and return row counts per period."""
    origin = BatchOrigin(",".join(periods.values()), selection.files)
    rule = get_rule(table.short_name, rules)
    observation = Observation()
    partition_col = named(table.partition_field)
    counts = (
        F.count_if(partition_col == day).alias(period)
        for day, period in periods.items()
    )
    with pack_files_by_size(table.spark, selection):
        source_df = read_feed(
            table.spark, feed, selection, rule.hints, table.partition_field
        )
        batch = rule(
            stamp(source_df, table.partition_field, _folder_day(feed, partition_col))
        )
        table.write(batch.observe(observation, *counts), "overwrite", origin)
    return observation.get


def backfill(
    feed: Feed,
    table: Table,
    first_day: date,
    last_day: date,
    *,
    days_per_commit: int = 7,
    rules: Rules = FEED_RULES,
) -> Iterator[DayReport]:
    """Load an inclusive date range, yielding each day's report once it is committed.

    Loads run lazily as the reports are consumed. If interrupted, resume on or before the first
    unreported day.
    """
    for days in batched(_date_range(first_day, last_day), days_per_commit):
        yield from load_days(feed, table, days, rules)


def delivery_times(
    listing: DataFrame,
    feed: Feed,
    first_day: date,
    last_day: date,
    load_delay: timedelta = DEFAULT_LOAD_DELAY,
) -> DataFrame:
    """Return `file_path`, `day` and a `late` flag for the feed's listed files in the date range."""
    day_end = F.timestamp_seconds((F.unix_date("day").cast("bigint") + 1) * DAY_S)
    return (
        listing.filter(paths.is_under_folder("file_path", feed.name))
        .filter(paths.has_file_type("file_path", feed.file_type))
        .withColumn("day", _folder_day(feed, F.col("file_path")))
        .filter(F.col("day").between(first_day, last_day))
        .withColumn(
            "late",
            F.unix_micros("modified_at") - F.unix_micros(day_end)
            > load_delay // timedelta(microseconds=1),
        )
        .select("file_path", "day", "late")
    )


def repair_late_days(
    feed: Feed,
    table: Table,
    listing: DataFrame,
    first_day: date,
    last_day: date,
    *,
    load_delay: timedelta = DEFAULT_LOAD_DELAY,
    rules: Rules = FEED_RULES,
) -> DataFrame:
    """Reload only the days with files that arrived after the day's scheduled load.

    `listing` provides file arrival times from storage; files missing from it count as on time.
    Returns one row per day with files: its `late_files` count, whether it was `reloaded`, and the
    partition's row count before and after.
    """
    spark = table.spark
    folders = [
        f"{feed.name}/{day:%Y/%m/%d}" for day in _date_range(first_day, last_day)
    ]
    files_df = data_files(walk_files(spark, feed.landing, folders)).drop("modified_at")
    listed_df = listing.filter(paths.is_under_folder("file_path", feed.name))
    arrivals_df = files_df.join(
        listed_df.select("file_path", "modified_at"), "file_path", "left"
    )
    deliveries_df = delivery_times(arrivals_df, feed, first_day, last_day, load_delay)
    late_counts = dict(deliveries_df.groupBy("day").agg(F.count_if("late")).collect())

    def count_rows_per_day() -> dict[date, int]:
        if not table.exists():
            return {}
        in_range = named(table.partition_field).between(first_day, last_day)
        return dict(count_partition_rows(table).filter(in_range).collect())

    counts_before = count_rows_per_day()
    load_days(
        feed, table, sorted(day for day, count in late_counts.items() if count), rules
    )
    counts_after = count_rows_per_day()
    return spark.createDataFrame(
        [
            (day, count, count > 0, counts_before.get(day, 0), counts_after.get(day, 0))
            for day, count in sorted(late_counts.items())
        ],
        "day date, late_files bigint, reloaded boolean, rows_before bigint, rows_after bigint",
    )
