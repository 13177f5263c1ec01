"""Transformations for threat reports and their indicators. Each input row is one report version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import match_key
from landfall.functions.times import parse_epoch
from landfall.operators.graphs import connected_components
from landfall.operators.joins import lookup_join


def explode_attributes(envelopes: DataFrame) -> DataFrame:
    """Return one row per attribute, with its `file_path` and report `uuid` and `version_at`."""
    version_at = parse_epoch("event.timestamp").alias("version_at")
    # Select nested fields before exploding, or the scan would read the whole envelope.
    versions = envelopes.select(
        "file_path", "event.uuid", version_at, "event.attribute"
    )
    return versions.select("file_path", "uuid", "version_at", F.inline("attribute"))


def get_current_indicators(envelopes: DataFrame) -> DataFrame:
    """Return the indicators in each report's latest version, including all tied versions."""
    latest_versions = (
        envelopes.groupBy("event.uuid")
        .agg(F.max(parse_epoch("event.timestamp")).alias("version_at"))
        .dropna(subset=["uuid"])
    )
    valid_attributes = (
        explode_attributes(envelopes)
        .withColumn("value", F.trim("value"))
        .filter(
            F.col("uuid").isNotNull()
            & F.col("type").isNotNull()
            & (F.col("value") != "")
        )
    )
    return (
        lookup_join(valid_attributes, latest_versions, ["uuid", "version_at"])
        .groupBy("uuid", "type", "value")
        .agg(
            F.bool_or(F.col("to_ids").eqNullSafe(True)).alias("to_ids"),
            F.max("version_at").alias("version_at"),
        )
    )


def cluster_reports(envelopes: DataFrame) -> DataFrame:
    """Cluster reports connected, directly or transitively, by shared detection indicators.

    Each report is linked only to the minimum report UUID of each of its indicators. This gives the
    same connected components as linking every pair, with just one edge per indicator occurrence.
    """
    report_indicators = (
        explode_attributes(envelopes)
        .filter("to_ids")
        .select("uuid", match_key("value").alias("indicator"))
        .filter(F.col("uuid").isNotNull() & (F.col("indicator") != ""))
    )
    min_uuids = report_indicators.groupBy("indicator").agg(F.min("uuid").alias("b"))
    edges = lookup_join(report_indicators, min_uuids, ["indicator"]).withColumnRenamed(
        "uuid", "a"
    )

    reports = envelopes.select("event.uuid").dropna().distinct()
    components = connected_components(edges).withColumnRenamed("node", "uuid")
    # A cluster's minimum UUID has no row in `components`, so these counts exclude it.
    member_counts = components.groupBy("component").count().toDF("cluster", "others")
    clustered_reports = reports.join(components, "uuid", "left").select(
        "uuid", F.coalesce("component", "uuid").alias("cluster")
    )
    return lookup_join(clustered_reports, member_counts, ["cluster"], "left").select(
        "uuid", "cluster", (F.zeroifnull("others") + 1).alias("cluster_size")
    )
