"""Preview the loader's file selection against the stored listing; see `landfall.datasets`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.datasets import read_dataset
from landfall.functions import paths
from landfall.sources.manifest import data_files, in_periods, since_period


def _read_data_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_files(read_dataset(spark, data_dir, "landing_files")).drop(
        "content_md5"
    )


def select_period(
    spark: SparkSession,
    data_dir: str,
    feed: str = "scanner",
    period: str = "2024/11/23",
) -> DataFrame:
    """Return a feed's files under one period directory, at any depth."""
    return _read_data_file_listing(spark, data_dir).filter(in_periods(feed, [period]))


def union_periods(
    spark: SparkSession,
    data_dir: str,
    feed: str = "scanner",
    periods: Sequence[str] = ("2024/11/23", "2024/12", "2024/12/01"),
) -> DataFrame:
    """Return a feed's files under any of the given periods, without duplicates."""
    return _read_data_file_listing(spark, data_dir).filter(in_periods(feed, periods))


def select_catchup(
    spark: SparkSession,
    data_dir: str,
    feed: str = "scanner",
    start: str = "2024/11/24/05",
) -> DataFrame:
    """Return a feed's files whose period is `start` or later."""
    return _read_data_file_listing(spark, data_dir).filter(since_period(feed, start))


def period_directories(
    spark: SparkSession,
    data_dir: str,
    feed: str = "scanner",
    start: str = "2024/11/24/05",
) -> DataFrame:
    """Return the sorted, distinct directories of the files from `select_catchup`."""
    directory = paths.extract_directory("file_path").alias("directory")
    files_df = select_catchup(spark, data_dir, feed, start)
    return files_df.select(directory).distinct().orderBy("directory")


def filter_file_type(
    spark: SparkSession, data_dir: str, file_type: str = "json"
) -> DataFrame:
    """Return the data files that match `file_type`, across all feeds."""
    return _read_data_file_listing(spark, data_dir).filter(
        paths.has_file_type("file_path", file_type)
    )
