"""Parse feed timestamps and truncate them to UTC days and hours."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName

HOUR_S = 3600
DAY_S = 24 * HOUR_S

_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN}?)?\z"
# Allow at most 12 digits so that epoch milliseconds are not parsed as a far-future date.
_EPOCH_PATTERN = r"^[+-]?\d{1,12}(?:\.\d+)?\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd[ HH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]]`, with a space or `T` separator.

    The offset defaults to UTC and the time to midnight. Any other format returns null.
    """
    text = F.trim(text)
    default_suffix = (
        F.when(F.length(text) == len("yyyy-MM-dd"), "T00:00:00Z")
        .when(
            text.endswith("Z") | F.substring(text, -len("+HH:mm"), 1).isin("+", "-"), ""
        )
        .otherwise("Z")
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, default_suffix).try_cast("timestamp"),
    )


def parse_day(text: ColumnOrName) -> Column:
    """Extract the date from a string accepted by `parse_instant`, ignoring its offset."""
    date_text = F.substring(F.trim(text), 1, len("yyyy-MM-dd"))
    return F.when(parse_instant(text).isNotNull(), date_text.try_cast("date"))


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse a string of Unix epoch seconds as a timestamp, truncating fractional seconds."""
    text = F.trim(text)
    seconds = F.when(text.rlike(_EPOCH_PATTERN), F.substring_index(text, ".", 1))
    return F.timestamp_seconds(seconds.cast("bigint"))


def time_bucket(instant: ColumnOrName, width_s: int | Column) -> Column:
    """Return the index of the `width_s`-second bucket for `instant`, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / width_s)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(time_bucket(instant, DAY_S).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate `instant` to the hour in UTC."""
    return F.timestamp_seconds(time_bucket(instant, HOUR_S) * HOUR_S)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down; negative if `end` is earlier."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def as_utc(value: date | datetime) -> datetime:
    """Convert `value` to UTC, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
