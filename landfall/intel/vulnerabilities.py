"""Derive the current state and history of vulnerabilities from their revision log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import parse_instant
from landfall.operators.ordered import latest_per_key, value_intervals
from landfall.sources.documents import parse_json_objects, parse_xml_documents
from landfall.tables.base import Table, WriteResult
from landfall.tables.merge import key_bucket, upsert_if_changed

REVISION_RECORD_SCHEMA = """
    id string, vulnStatus string, description string, published string, lastModified string,
    metrics struct<baseScore:double, baseSeverity:string>
"""
_DELIVERY_ORDER = ["file_path", "line_no"]


def revision_checks() -> dict[str, Column]:
    """Return the validation checks a revision must pass, keyed by quarantine reason."""
    return {
        "missing_id": F.col("id") != "",
        "bad_time": parse_instant("lastModified").isNotNull(),
    }


def parse_revisions(vuln_lines: DataFrame, *columns: str) -> DataFrame:
    """Parse revisions into `id`, `last_modified`, the given `columns`, `file_path` and `line_no`.

    Available columns are `vuln_status`, `base_score`, `severity`, `description` and `published`.
    """
    return (
        parse_json_objects(vuln_lines, "line", REVISION_RECORD_SCHEMA)
        .dropna(subset=["id"])
        .withColumns(
            {
                "last_modified": parse_instant("lastModified"),
                "published": parse_instant("published"),
                "vuln_status": F.col("vulnStatus"),
                "base_score": F.col("metrics.baseScore"),
                "severity": F.col("metrics.baseSeverity"),
            }
        )
        .select("id", "last_modified", *columns, *_DELIVERY_ORDER)
    )


def current(revised: DataFrame) -> DataFrame:
    """Return the latest revision of each vulnerability.

    Unparseable timestamps sort as oldest; ties go to the last revision delivered.
    """
    return latest_per_key(revised, ["id"], ["last_modified", *_DELIVERY_ORDER])


def merge_revisions(table: Table, revised: DataFrame) -> WriteResult | None:
    """Upsert `parse_revisions` output into a current-state table partitioned by a `bucket_field`.

    The table stores each row's source file and line, so merges are idempotent and order-independent.
    """
    bucketed = revised.withColumn(table.partition_field, key_bucket(table, "id"))
    return upsert_if_changed(table, bucketed, ["id"], current)


def build_status_history(vuln_lines: DataFrame) -> DataFrame:
    """Build each vulnerability's status intervals (SCD Type 2), without gaps or overlaps."""
    revisions = parse_revisions(vuln_lines, "vuln_status").dropna(
        subset=["last_modified"]
    )
    deduplicated = latest_per_key(revisions, ["id", "last_modified"], _DELIVERY_ORDER)
    intervals = value_intervals(deduplicated, ["id"], "last_modified", "vuln_status")
    return intervals.withColumnRenamed("observations", "revisions")


def summarize_probes(
    scans: DataFrame, vuln_lines: DataFrame, advisory_files: DataFrame
) -> DataFrame:
    """Summarize probe activity per vulnerability, with its current state and advisory count."""
    probe_counts = (
        scans.select("ip", F.explode(F.array_distinct("cve")).alias("id"))
        .dropna(subset=["id"])
        .groupBy("id")
        .agg(F.count("*").alias("records"), F.count_distinct("ip").alias("addresses"))
    )
    latest_revisions = current(
        parse_revisions(vuln_lines, "vuln_status", "base_score")
    ).select("id", F.lit(True).alias("known"), "vuln_status", "base_score")
    advisory_counts = (
        parse_xml_documents(
            advisory_files, "body", "advisory", "_id bigint, vuln array<string>"
        )
        .select("_id", F.explode("vuln").alias("id"))
        .groupBy("id")
        .agg(F.count_distinct("_id").alias("advisories"))
    )
    return (
        probe_counts.join(latest_revisions, "id", "left")
        .join(advisory_counts, "id", "left")
        .fillna({"known": False, "advisories": 0})
    )
