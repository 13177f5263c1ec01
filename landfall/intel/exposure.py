"""Parse exposure records and compute how long services stay exposed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import parse_instant, utc_day
from landfall.sources.documents import parse_json_documents
from landfall.workspace import truncate_lineage

_FINDING_KEY = ["ip", "port", "tag"]


def parse_exposure_records(exposure_files: DataFrame) -> DataFrame:
    """Parse the IP, port, tag and timestamp of each finding, skipping invalid JSON files."""
    schema = "ip string, port bigint, tag string, timestamp string"
    return parse_json_documents(exposure_files, "body", schema)


def build_exposure_intervals(records: DataFrame) -> DataFrame:
    """Return one row per finding and interval of consecutive days on which it was reported.

    An interval is `ongoing` if it ends on the latest report date across all findings.
    """
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy(_FINDING_KEY).orderBy("day"))
    intervals = truncate_lineage(
        records.groupBy(*_FINDING_KEY, utc_day(parse_instant("timestamp")).alias("day"))
        .count()
        .dropna()
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy(*_FINDING_KEY, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("count").alias("reports"),
        )
        .drop("run")
    )
    return intervals.withColumn(
        "ongoing", F.col("last_day") == intervals.agg(F.max("last_day")).scalar()
    )
