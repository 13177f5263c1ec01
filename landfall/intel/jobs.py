"""Jobs that build the threat-intelligence views from a dataset directory; see `landfall.datasets`.

Jobs that persist a table take a `warehouse`, which defaults to a new scratch namespace.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.datasets import read_dataset, read_datasets
from landfall.functions import paths
from landfall.intel import (
    estimates,
    exposure,
    indicators,
    reports,
    scanners,
    stix,
    vulnerabilities,
)
from landfall.monitoring.quality import with_delivery_day
from landfall.sources.documents import parse_csv_documents
from landfall.sources.manifest import in_periods
from landfall.sources.presets import SERVICE_RECORD
from landfall.tables.maintenance import deduplicate_partitions
from landfall.tables.merge import bucket_field
from landfall.tables.warehouse import Warehouse


def event_current_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators in the latest version of each threat report."""
    return reports.get_current_indicators(
        read_dataset(spark, data_dir, "event_envelopes")
    )


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster threat reports by shared indicators."""
    return reports.cluster_reports(read_dataset(spark, data_dir, "event_envelopes"))


def stix_current_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each STIX object."""
    return stix.get_current_objects(read_dataset(spark, data_dir, "stix_files"))


def stix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each STIX indicator to its nearest intrusion set."""
    return stix.attribute_indicators(read_dataset(spark, data_dir, "stix_files"))


def indicator_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a catalog table of the IPs, domains and hashes from all feeds, with their sources."""
    table = (warehouse or Warehouse.scratch(spark)).table("indicator_catalog", "kind")
    inputs = read_datasets(spark, data_dir, "event_envelopes", "stix_files")
    catalog = indicators.build_catalog(*inputs)
    table.write(catalog, "overwrite")
    return table.read().select(catalog.columns)


def indicator_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sensor feed sightings of the IPs and domains flagged for detection."""
    inputs = read_datasets(
        spark, data_dir, "event_envelopes", "scan_records", "sinkhole_hits"
    )
    return indicators.aggregate_sightings(*inputs)


def scanner_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned scanner IPs per day."""
    return scanners.compute_daily_changes(read_dataset(spark, data_dir, "scan_records"))


def known_service_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match scanner IPs to known benign services so they can be excluded from blocklists."""
    scans, service_files = read_datasets(
        spark, data_dir, "scan_records", "service_files"
    )
    services = parse_csv_documents(service_files, "body", SERVICE_RECORD)
    return scanners.match_services(scans, scanners.parse_service_networks(services))


def hits_with_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sinkhole hit with its source IP's scanner classification as of the hit time."""
    hits, scans = read_datasets(spark, data_dir, "sinkhole_hits", "scan_records")
    columns = ["hit_id", "hit_at", "src_ip", "classification", "classified_at"]
    return scanners.with_reputation(hits, scans).select(columns)


def exposure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of consecutive days on which each service was exposed."""
    files = read_dataset(spark, data_dir, "exposure_files")
    return exposure.build_exposure_intervals(exposure.parse_exposure_records(files))


def probed_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize probe activity per vulnerability, with its score and advisory count."""
    inputs = read_datasets(
        spark, data_dir, "scan_records", "vuln_lines", "advisory_files"
    )
    return vulnerabilities.summarize_probes(*inputs)


def vulnerability_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history of each vulnerability as validity intervals."""
    return vulnerabilities.build_status_history(
        read_dataset(spark, data_dir, "vuln_lines")
    )


def upsert_vulnerabilities(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    periods: Sequence[str] = ("2024/11", "2024/12", "2024/11"),
    buckets: int = 8,
) -> DataFrame:
    """Upsert each period's revisions, in the given order, into the current vulnerabilities table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("current_vulnerabilities", bucket_field(buckets))
    lines = read_dataset(spark, data_dir, "vuln_lines").filter(
        paths.is_visible("file_path") & paths.has_file_type("file_path", "json")
    )
    columns = ["vuln_status", "base_score", "description"]
    for period in periods:
        batch = vulnerabilities.parse_revisions(
            lines.filter(in_periods("vulns", [period])), *columns
        )
        vulnerabilities.merge_revisions(table, batch)
    return table.read().select("id", "last_modified", *columns)


def dedupe_table_partitions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the scanner records partitioned by delivery day, then deduplicate each partition."""
    table = (warehouse or Warehouse.scratch(spark)).table("scans_by_day", "day")
    table.write(
        with_delivery_day(read_dataset(spark, data_dir, "scan_records")), "overwrite"
    )
    return deduplicate_partitions(table)


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly distinct scanner counts."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "daily_source_sketches", "day"
    )
    scans = read_dataset(spark, data_dir, "scan_records")
    table.write(estimates.build_daily_sketches(scans), "overwrite")
    return estimates.estimate_distinct_sources(table.read())


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent IPs (heavy hitters) in the scanner feed."""
    return estimates.find_heavy_hitters(read_dataset(spark, data_dir, "scan_records"))


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the IP overlap between each pair of feeds, to assess the coverage a feed adds."""
    envelopes, exposure_files, scans, hits = read_datasets(
        spark,
        data_dir,
        "event_envelopes",
        "exposure_files",
        "scan_records",
        "sinkhole_hits",
    )
    addresses = reports.explode_attributes(envelopes).filter(
        F.col("type").isin("ip-src", "ip-dst")
    )
    return estimates.estimate_overlaps(
        {
            "events": addresses.withColumnRenamed("value", "ip"),
            "exposure": exposure.parse_exposure_records(exposure_files),
            "scanner": scans,
            "sinkhole": hits.withColumnRenamed("src_ip", "ip"),
        }
    )
