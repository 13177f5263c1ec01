"""Monitoring report jobs that run on a directory of datasets; see `landfall.datasets`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.datasets import read_dataset, read_datasets
from landfall.functions.times import parse_epoch
from landfall.monitoring import commits, deliveries, landing, quality, runs
from landfall.schemas import as_struct
from landfall.sources.presets import SERVICE_RECORD

PROFILED_SCANNER_COLUMNS = (
    "ip",
    "seen_at",
    "classification",
    "actor",
    "packets",
    "metadata.asn",
    "metadata.country",
    "metadata.organization",
    "raw_data.temporal_data",
    "raw_data.web.path",
    "raw_data.web.user_agent",
)


def path_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each landing file's period (day or hour) from its directory path."""
    files_with_periods = landing.with_periods(
        read_dataset(spark, data_dir, "landing_files")
    )
    return files_with_periods.select("file_path", "feed", "period", "grain")


def select_period_files(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = ("2024/11/2", "2024/11/23", "2024/11/23/05", "2024/12"),
    file_type: str = "json",
) -> DataFrame:
    """Select a single batch of files across all feeds for possibly overlapping periods."""
    manifest = read_dataset(spark, data_dir, "landing_files")
    return landing.files_of_periods(manifest, periods, file_type)


def select_catchup_directories(
    spark: SparkSession, data_dir: str, start: str = "2024/11/24/05"
) -> DataFrame:
    """Return the sorted directories that a catch-up run must read for each feed."""
    return landing.catchup_directories(
        read_dataset(spark, data_dir, "landing_files"), start
    )


def manifest_summary(
    spark: SparkSession, data_dir: str, file_type: str = "json"
) -> DataFrame:
    """Count objects, matching files and bytes per directory, per feed and overall."""
    return landing.summarise(read_dataset(spark, data_dir, "landing_files"), file_type)


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of days or hours for which a feed delivered no files."""
    return landing.delivery_gaps(read_dataset(spark, data_dir, "landing_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate earlier content in their feed, which an append would load twice."""
    return landing.redeliveries(read_dataset(spark, data_dir, "landing_files"))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a feed's delivery volume was unusually high or low."""
    return landing.volume_anomalies(read_dataset(spark, data_dir, "landing_files"))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's delay from period start to file arrival, to guide scheduling."""
    return landing.delivery_delays(read_dataset(spark, data_dir, "landing_files"))


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all argument validation errors for each requested load."""
    return runs.check_arguments(read_dataset(spark, data_dir, "ingest_runs"))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested load committed and, if not, which stage it reached."""
    return runs.get_run_outcomes(
        *read_datasets(spark, data_dir, "ingest_runs", "table_snapshots")
    )


def unclaimed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that catch-up runs silently skip because of their feed, suffix or directory."""
    return runs.find_unclaimed_files(
        *read_datasets(spark, data_dir, "landing_files", "ingest_runs")
    )


def plan_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each requested load would read and which loads would be skipped."""
    return runs.dry_run(*read_datasets(spark, data_dir, "ingest_runs", "landing_files"))


def missed_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving files that were missed by every load of their period."""
    inputs = read_datasets(
        spark, data_dir, "landing_files", "ingest_runs", "table_snapshots"
    )
    return runs.find_missed_files(*inputs)


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with failed or skipped loads that were never backfilled."""
    inputs = read_datasets(spark, data_dir, "ingest_runs", "table_snapshots")
    return runs.find_unfinished_periods(*inputs)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest commit for each table."""
    return commits.get_latest_commits(read_dataset(spark, data_dir, "table_snapshots"))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records loaded, load duration and throughput per table and day."""
    return commits.daily_throughput(read_dataset(spark, data_dir, "table_snapshots"))


def partition_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table partition's expected record count from its commit history."""
    return commits.live_records(read_dataset(spark, data_dir, "table_snapshots"))


def overwritten_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that were overwritten by a later load with the same load stamp."""
    return commits.find_overwritten_loads(
        *read_datasets(spark, data_dir, "table_snapshots", "ingest_runs")
    )


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that were appended to a table more than once."""
    inputs = read_datasets(spark, data_dir, "table_snapshots", "ingest_runs")
    return commits.find_duplicate_appends(*inputs)


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each commit's lineage depth and whether part of its history has expired."""
    return commits.build_lineage(read_dataset(spark, data_dir, "table_snapshots"))


def schema_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch columns that were missing from the table schema at load time."""
    return commits.find_new_columns(
        *read_datasets(spark, data_dir, "ingest_runs", "table_snapshots")
    )


def schema_changed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch columns whose type differed from the table schema at load time."""
    return commits.find_type_changes(
        *read_datasets(spark, data_dir, "ingest_runs", "table_snapshots")
    )


def damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that need redelivery: blank, malformed or in the wrong format for their feed."""
    error_checks = {
        "service_files": deliveries.csv_error(as_struct(SERVICE_RECORD).names),
        "exposure_files": deliveries.json_error(),
        "stix_files": deliveries.json_error(),
        "advisory_files": deliveries.xml_error(),
    }
    files = read_datasets(spark, data_dir, *error_checks)
    return reduce(
        DataFrame.union, map(deliveries.damaged_files, files, error_checks.values())
    )


def record_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days between event time and arrival for each feed's records."""
    scans, hits, envelopes = read_datasets(
        spark, data_dir, "scan_records", "sinkhole_hits", "event_envelopes"
    )
    return deliveries.record_lateness(
        (scans, F.col("seen_at")),
        (hits, F.col("hit_at")),
        (envelopes, parse_epoch("event.timestamp")),
    )


def rule_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the feed rules set to null because parsing fails."""
    inputs = read_datasets(
        spark, data_dir, "event_envelopes", "service_files", "vuln_lines"
    )
    return quality.count_rule_parse_failures(*inputs)


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vulnerability feed fields that were added, were dropped or changed type, by day."""
    return quality.detect_schema_drift(read_dataset(spark, data_dir, "vuln_lines"))


def feed_column_profile(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = PROFILED_SCANNER_COLUMNS,
) -> DataFrame:
    """Profile each day's scanner delivery to detect fields that became empty or constant."""
    fields = (F.col(path).alias(path) for path in columns)
    records = read_dataset(spark, data_dir, "scan_records").select("file_path", *fields)
    return quality.profile_columns(quality.with_delivery_day(records), "day")
