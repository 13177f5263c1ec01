"""Parse file paths of the form `feed/yyyy/mm/dd[/hh]/name`, relative to the landing root.

A *period* is a calendar day `yyyy/m/d` or an hour `yyyy/m/d/h`, with optional zero-padding. A file
has a period if its directory ends in one; other segments may precede the date but not follow it.
"""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.functions.columns import ColumnOrName

_DAY_PATTERN = r"(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
_HOUR_PATTERN = r"/[0-9]{1,2}"
_PERIOD_PATTERN = rf"{_DAY_PATTERN}(?:{_HOUR_PATTERN})?"


def extract_feed(path: ColumnOrName) -> Column:
    """Return the feed name (the first path segment)."""
    return F.substring_index(path, "/", 1)


def extract_file_name(path: ColumnOrName) -> Column:
    """Return the file name (the last path segment)."""
    return F.substring_index(path, "/", -1)


def extract_directory(path: ColumnOrName) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return F.left(path, F.length(path) - F.length(extract_file_name(path)) - 1)


def ancestor_paths(directory: ColumnOrName, skip: int = 0) -> Column:
    """Return a directory and its ancestors, omitting the first `skip` segments.

    `a/b/c` returns `[a, a/b, a/b/c]`, or `[b, b/c]` with `skip=1`.
    """
    segments = F.split(directory, "/")
    return F.transform(
        F.slice(segments, skip + 1, F.size(segments)),
        lambda _, index: F.array_join(F.slice(segments, skip + 1, index + 1), "/"),
    )


def is_visible(path: ColumnOrName) -> Column:
    """Return false for marker files and partial uploads, whose names start with `_` or `.`."""
    return ~F.substring(extract_file_name(path), 1, 1).isin("_", ".")


def is_data_file(path: ColumnOrName, size_bytes: Column) -> Column:
    """Check whether a listed object is a data file: neither hidden nor empty."""
    return (size_bytes > 0) & is_visible(path)


def has_file_type(path: ColumnOrName, file_type: str) -> Column:
    """Check whether the path ends with `file_type`: `json` matches `.ndjson` but not `.JSON`."""
    return F.endswith(path, F.lit(file_type))


def is_under_folder(path: ColumnOrName, folder: str) -> Column:
    """Check whether `path` is under `folder` at any depth. `2024/11/2` won't match `2024/11/23`."""
    return F.startswith(path, F.lit(f"{folder}/"))


def _period_to_timestamp(period: Column) -> Column:
    # Append a default hour of 0, which the regex discards if the period already has an hour.
    iso_text = F.regexp_replace(
        F.concat(F.nullif(period, F.lit("")), F.lit("/0")),
        r"^(\d+)/(\d+)/(\d+)/(\d+).*",
        "$1-$2-$3 $4:00:00Z",
    )
    return iso_text.try_cast("timestamp")


def period_start(text: ColumnOrName) -> Column:
    """Return the start timestamp of a period string, or null if it is invalid."""
    return _period_to_timestamp(F.regexp_extract(text, rf"^({_PERIOD_PATTERN})\z", 1))


def folder_period(directory: ColumnOrName) -> Column:
    """Return the start timestamp of a directory's trailing period, or null if it has none."""
    return _period_to_timestamp(
        F.regexp_extract(directory, rf"(?:^|/)({_PERIOD_PATTERN})\z", 1)
    )


def file_period(path: ColumnOrName) -> Column:
    """Return the start timestamp of a file's period, or null if it has none."""
    return _period_to_timestamp(
        F.regexp_extract(path, rf"(?:^|/)({_PERIOD_PATTERN})/[^/]*\z", 1)
    )


def in_hour_folder(path: ColumnOrName) -> Column:
    """Check whether a file's period is hourly rather than daily. Assumes it has a period."""
    return F.rlike(path, F.lit(rf"(?:^|/){_DAY_PATTERN}{_HOUR_PATTERN}/[^/]*\z"))


def require_period(text: str) -> datetime:
    """Parse a day or hour argument into its UTC start time. Raise `InvalidSettings` if invalid."""
    error_message = f"{text!r} is not a real day (yyyy/mm/dd) or hour (yyyy/mm/dd/hh)"
    if not re.fullmatch(_PERIOD_PATTERN, text):
        raise InvalidSettings(error_message)
    try:
        return datetime(*map(int, text.split("/")), tzinfo=UTC)
    except ValueError as error:
        raise InvalidSettings(error_message) from error
