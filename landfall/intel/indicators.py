"""Extract IP, domain and hash indicators, and build the catalog, watchlist and sightings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import paths
from landfall.functions.columns import evaluate_once
from landfall.functions.text import match_key
from landfall.intel.reports import explode_attributes
from landfall.intel.stix import explode_bundle_objects

# Map report attribute types and STIX pattern object paths to indicator kinds.
ATTRIBUTE_TYPE_TO_KIND = {
    "ip-src": "ip",
    "ip-dst": "ip",
    "domain": "domain",
    "sha256": "sha256",
}
PATTERN_PATH_TO_KIND = {
    "ipv4-addr:value": "ip",
    "ipv6-addr:value": "ip",
    "domain-name:value": "domain",
    "file:hashes.'SHA-256'": "sha256",
}

_COMPARISON_PATTERN = (
    rf"(?<![\w-])({'|'.join(map(re.escape, PATTERN_PATH_TO_KIND))}) = '([^']*)'"
)
_INDICATOR_KEY = ["kind", "value"]


def _normalize_indicators(
    df: DataFrame, raw_type: Column, kind_map: Mapping[str, str]
) -> DataFrame:
    """Map `raw_type` to `kind` and normalize `value`, dropping rows where either is missing."""
    kind = F.coalesce(
        *(F.when(raw_type == name, kind) for name, kind in kind_map.items())
    )
    mapped_df = df.withColumn("kind", kind).dropna(subset=["kind"])
    return mapped_df.withColumn("value", evaluate_once(match_key("value"))).filter(
        F.col("value") != ""
    )


def extract_report_indicators(envelopes: DataFrame) -> DataFrame:
    """Extract every IP, domain and hash attribute from all report versions."""
    return _normalize_indicators(
        explode_attributes(envelopes), F.col("type"), ATTRIBUTE_TYPE_TO_KIND
    )


def extract_pattern_indicators(bundle_files: DataFrame) -> DataFrame:
    """Extract IPs, domains and hashes from equality comparisons in STIX indicator patterns."""
    comparisons = (
        explode_bundle_objects(bundle_files, "id string, type string, pattern string")
        .filter(F.col("type") == "indicator")
        .withColumn(
            "comparison",
            F.explode(F.regexp_extract_all("pattern", F.lit(_COMPARISON_PATTERN), 0)),
        )
        .withColumns(
            {
                "path": F.regexp_extract("comparison", _COMPARISON_PATTERN, 1),
                "value": F.regexp_extract("comparison", _COMPARISON_PATTERN, 2),
            }
        )
    )
    return _normalize_indicators(comparisons, F.col("path"), PATTERN_PATH_TO_KIND)


def build_catalog(envelopes: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Return one row per indicator with its report count, STIX indicator count and source feeds."""
    indicators = extract_report_indicators(envelopes).unionByName(
        extract_pattern_indicators(bundle_files), allowMissingColumns=True
    )
    return indicators.groupBy(_INDICATOR_KEY).agg(
        F.count_distinct("uuid").alias("reports"),
        F.count_distinct("id").alias("stix_indicators"),
        F.sort_array(F.collect_set(paths.extract_feed("file_path"))).alias("feeds"),
    )


def build_watchlist(envelopes: DataFrame) -> DataFrame:
    """Return the indicators flagged for detection, with the number of `reports` flagging each."""
    flagged_indicators = extract_report_indicators(envelopes).filter("to_ids")
    return flagged_indicators.groupBy(_INDICATOR_KEY).agg(
        F.count_distinct("uuid").alias("reports")
    )


def get_watchlist_domains(envelopes: DataFrame) -> DataFrame:
    """Return each `domain` on the watchlist with its `reports` count."""
    domains = build_watchlist(envelopes).filter(F.col("kind") == "domain")
    return domains.select(F.col("value").alias("domain"), "reports")


def aggregate_sightings(
    envelopes: DataFrame, scans: DataFrame, hits: DataFrame
) -> DataFrame:
    """Count scans by watchlist IPs and hits on watchlist domains, with first and last seen times.

    Both sides are aggregated to one row per indicator first, so a hot key cannot inflate the join.
    """

    def select_observations(
        df: DataFrame, kind: str, value_col: str, time_col: str
    ) -> DataFrame:
        join_key = evaluate_once(match_key(value_col))
        return df.select(F.lit(kind), join_key, time_col).toDF(*_INDICATOR_KEY, "at")

    sightings = (
        select_observations(scans, "ip", "ip", "seen_at")
        .unionByName(select_observations(hits, "domain", "hostname", "hit_at"))
        .groupBy(_INDICATOR_KEY)
        .agg(
            F.count("*").alias("sightings"),
            F.min("at").alias("first_seen"),
            F.max("at").alias("last_seen"),
        )
    )
    return build_watchlist(envelopes).join(sightings, _INDICATOR_KEY)
