"""Filters for selecting files to load from a landing area listing.

A *manifest* is a DataFrame with one row per file: `file_path` (relative to the landing root),
`size_bytes` and `modified_at`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import storage
from landfall.functions import paths


def source_uri(df: DataFrame) -> Column:
    """Return each row's source file URI. `df` must come directly from a file scan."""
    return df.metadataColumn("_metadata")["file_path"]


def source_file(df: DataFrame, landing: str) -> Column:
    """Return each scanned row's source file path relative to `landing`, as in a manifest."""
    # A plus sign is literal in a URI, so escape it to stop it from being decoded as a space.
    path = F.url_decode(F.replace(source_uri(df), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(storage.qualify_uri(df.sparkSession, landing)) + 2))


def data_files(manifest_df: DataFrame) -> DataFrame:
    """Filter a manifest to the files that can contain records."""
    return manifest_df.filter(paths.is_data_file("file_path", F.col("size_bytes")))


def in_periods(feed_name: str, periods: Sequence[str]) -> Column:
    """Build a filter for files under any of a feed's `periods`, which may be months or years."""
    conditions = (
        paths.is_under_folder("file_path", f"{feed_name}/{period}")
        for period in periods
    )
    return reduce(or_, conditions, F.lit(False))


def since_period(feed_name: str, start: str) -> Column:
    """Build a filter for a feed's files whose period is `start` or later."""
    in_range = paths.file_period("file_path") >= paths.require_period(start)
    return paths.is_under_folder("file_path", feed_name) & in_range
