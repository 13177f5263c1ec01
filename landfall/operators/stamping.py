"""The load stamp: a partition column that records when rows were loaded.

It holds the ingestion time, not the period the data covers.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidSettings
from landfall.functions.columns import named
from landfall.functions.times import as_utc

GRAINS = ("day", "hour")
# Date formats used in feed settings to specify the partition grain.
DAY_FORMAT = "yyyy/MM/dd"
HOUR_FORMAT = "yyyy/MM/dd HH:mm:ss"
GRAIN_BY_FORMAT = {DAY_FORMAT: "day", HOUR_FORMAT: "hour"}

_STAMP_METADATA_KEY = "load_stamp"


def get_grain(partition_format: str) -> str:
    """Return the grain for a partition format, or raise `InvalidSettings` if it is unsupported."""
    if partition_format not in GRAIN_BY_FORMAT:
        supported = tuple(GRAIN_BY_FORMAT)
        raise InvalidSettings(
            f"partition format {partition_format!r} is none of {supported}"
        )
    return GRAIN_BY_FORMAT[partition_format]


def load_stamp(grain: str, loaded_at: date | datetime | None = None) -> date | datetime:
    """Truncate `loaded_at` (default: now) to the UTC day or hour."""
    if grain not in GRAINS:
        raise InvalidSettings(f"grain {grain!r} is none of {GRAINS}")
    utc_ts = as_utc(loaded_at or datetime.now(UTC))
    return (
        utc_ts.date()
        if grain == "day"
        else utc_ts.replace(minute=0, second=0, microsecond=0)
    )


def stamp(batch: DataFrame, field: str, value: date | datetime | Column) -> DataFrame:
    """Append the load stamp as column `field`, dropping any existing column of that name.

    The column is tagged with metadata so that rules can retain it without knowing its name.
    """
    columns = [named(name) for name in batch.columns if name.lower() != field.lower()]
    return batch.select(
        *columns, F.lit(value).alias(field, metadata={_STAMP_METADATA_KEY: True})
    )


def stamp_fields(batch: DataFrame) -> list[str]:
    """Return the names of the columns added by `stamp`."""
    return [
        field.name for field in batch.schema if field.metadata.get(_STAMP_METADATA_KEY)
    ]
