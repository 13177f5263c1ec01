"""Archive the landed files of known feeds as the datasets used by content reports.

Unlike a load, archiving applies no rules and retains each row's `file_path`; see
`landfall.datasets`.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import datasets
from landfall.operators.ordered import aggregate_preceding
from landfall.plans.concurrency import run_concurrently
from landfall.schemas import CORRUPT_COLUMN, empty_dataframe
from landfall.sources import formats, presets
from landfall.sources.feed import Feed
from landfall.sources.manifest import source_file
from landfall.sources.readers import read_feed
from landfall.sources.selection import Selection, select_files

type Extract = Callable[[SparkSession, Feed, Selection], DataFrame]


def archive_feeds(
    spark: SparkSession,
    landing: str,
    period: str,
    data_dir: str,
    *,
    catchup: bool = False,
) -> None:
    """Archive a period's files as eight datasets, which must not already exist.

    With `catchup`, later periods are also included.
    """
    sources = _archive_sources(landing)

    def archive_dataset(name: str) -> None:
        extract, feeds = sources[name]
        selections = (
            (feed, select_files(spark, feed, period, catchup)) for feed in feeds
        )
        dfs = (
            extract(spark, feed, selection)
            for feed, selection in selections
            if selection.files
        )
        df = reduce(
            DataFrame.unionByName, dfs, empty_dataframe(spark, datasets.SCHEMAS[name])
        )
        datasets.write_dataset(df, data_dir, name)

    run_concurrently(spark, archive_dataset, sources)


def _archive_sources(landing: str) -> dict[str, tuple[Extract, list[Feed]]]:
    def build_source(
        schema: str, preset: Callable, *variants: str
    ) -> tuple[Extract, list[Feed]]:
        return _read_records, [
            replace(preset(landing, v), schema=schema) for v in variants
        ]

    envelope_schema = datasets.EVENT_ENVELOPE_SCHEMA
    return {
        "scan_records": build_source(
            datasets.SCANNER_RECORD_SCHEMA, presets.scanner, "json", "json.gz"
        ),
        "sinkhole_hits": build_source(
            datasets.SINKHOLE_HIT_SCHEMA, presets.sinkhole, "avro", "parquet"
        ),
        "event_envelopes": build_source(
            envelope_schema, presets.threat_reports, "intel", "partner"
        ),
        "vuln_lines": (_read_numbered_lines, [presets.vulnerabilities(landing)]),
        "service_files": (_read_bodies, [presets.services(landing)]),
        "exposure_files": (_read_bodies, [presets.exposure(landing)]),
        "stix_files": (_read_bodies, [presets.bundles(landing)]),
        "advisory_files": (_read_bodies, [presets.advisories(landing)]),
    }


def _with_file_path(df: DataFrame, feed: Feed) -> DataFrame:
    return df.withColumn("file_path", source_file(df, feed.landing))


def _read_records(spark: SparkSession, feed: Feed, selection: Selection) -> DataFrame:
    """Read records, retaining corrupt ones as rows with only `file_path` populated."""
    return read_feed(spark, feed, selection, path_column="file_path").drop(
        CORRUPT_COLUMN
    )


def _read_bodies(spark: SparkSession, feed: Feed, selection: Selection) -> DataFrame:
    return _with_file_path(
        formats.load_whole_text(spark.read, feed, selection).toDF("body"), feed
    )


def _read_numbered_lines(
    spark: SparkSession, feed: Feed, selection: Selection
) -> DataFrame:
    """Read lines with their 1-based line numbers within each file.

    Each task reads its file split in order; numbers are offset by the line count of earlier splits.
    """
    reader = spark.read.format("text").options(**feed.options)
    lines_df = _with_file_path(formats.load(reader, feed, selection).toDF("line"), feed)
    split_offset = lines_df.metadataColumn("_metadata")["file_block_start"]
    indexed_df = lines_df.withColumns(
        {"turn": F.monotonically_increasing_id(), "ahead": F.lit(1)}
    )
    counted_df = aggregate_preceding(
        indexed_df,
        "ahead",
        F.sum,
        keys=["file_path"],
        order=["turn"],
        block=split_offset,
    )
    return counted_df.select(
        "file_path", (F.zeroifnull("ahead") + 1).alias("line_no"), "line"
    )
