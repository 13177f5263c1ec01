"""Analyst-facing views of the loaded feed tables, with fixed schemas and normalized column names.

The underlying tables retain each provider's field names and every field ingested so far.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from landfall.functions.columns import named
from landfall.functions.times import parse_day, parse_instant
from landfall.intel.vulnerabilities import REVISION_RECORD_SCHEMA
from landfall.schemas import CORRUPT_COLUMN, as_struct, type_at, with_corrupt_column
from landfall.sources import presets
from landfall.tables.base import Table


def _build_view(table: Table, source_schema: str, *columns: Column | str) -> DataFrame:
    """Select `columns` and the load partition column.

    `columns` may reference the fields in `source_schema` and the corrupt record column.
    """
    partition_type = type_at(table.schema(), table.partition_field) or DateType()
    schema = with_corrupt_column(as_struct(source_schema)).add(
        table.partition_field, partition_type
    )
    return table.read_as(schema).select(*columns, named(table.partition_field))


def _is_corrupt() -> Column:
    return F.isnotnull(CORRUPT_COLUMN).alias("corrupt")


def read_exposures(table: Table) -> DataFrame:
    """Read exposed services. A malformed file appears as one empty row flagged `corrupt`."""
    fields = as_struct(presets.EXPOSURE_RECORD).names
    return _build_view(table, presets.EXPOSURE_RECORD, *fields, _is_corrupt())


def read_revisions(table: Table) -> DataFrame:
    """Read vulnerability revisions with parsed timestamps, including corrupt records."""
    return _build_view(
        table,
        f"{REVISION_RECORD_SCHEMA}, cveTags array<string>",
        "id",
        F.col("vulnStatus").alias("vuln_status"),
        parse_instant("published").alias("published"),
        parse_instant("lastModified").alias("last_modified"),
        F.col("metrics.baseScore").alias("base_score"),
        F.col("cveTags").alias("cve_tags"),
        F.col(CORRUPT_COLUMN).alias("corrupt_record"),
    )


def read_revision_outcomes(table: Table, quarantine: Table) -> DataFrame:
    """Read every vulnerability feed line with its outcome: `loaded` or the quarantine reason."""
    loaded = table.read_as("file_path string, id string, lastModified string").select(
        "file_path",
        F.lit("loaded").alias("outcome"),
        "id",
        parse_instant("lastModified").alias("last_modified"),
    )
    quarantined = quarantine.read_as("file_path string, reason string, raw_line string")
    rejected = quarantined.withColumnRenamed("reason", "outcome")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def read_bundle_summaries(table: Table) -> DataFrame:
    """Read each STIX bundle with the IDs, types and patterns of its objects, in source order."""
    return _build_view(
        table,
        presets.BUNDLE_HINTS,
        F.col("id").alias("bundle_id"),
        F.col("type").alias("bundle_type"),
        F.col("objects.id").alias("object_ids"),
        F.col("objects.type").alias("object_types"),
        F.col("objects.pattern").alias("patterns"),
        _is_corrupt(),
    )


def read_advisories(table: Table) -> DataFrame:
    """Read advisories, flattening their XML attributes into columns."""
    return _build_view(
        table,
        presets.ADVISORY_RECORD,
        F.col("_id").alias("id"),
        "title",
        parse_day("issued").alias("issued"),
        F.col("score._VALUE").alias("score"),
        F.col("score._system").alias("score_system"),
        "summary",
        F.col("vuln").alias("vulns"),
    )
