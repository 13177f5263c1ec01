"""Reader presets for threat intelligence feeds with a known layout.

They use hints rather than full schemas, so a field that a provider adds still reaches the table.
"""

from dataclasses import replace

from landfall.datasets import SCANNER_RECORD_SCHEMA
from landfall.sources.documents import STANDARD_CSV_OPTIONS
from landfall.sources.feed import Feed

SERVICE_RECORD = """
    ip_range string, name string, category string, trust_level string, description string,
    scan_time string
"""
EXPOSURE_RECORD = """
    timestamp string, ip string, port bigint, protocol string, tag string, severity string,
    asn bigint, geo string, banner string
"""
# Without hints, a batch with only integer scores or empty arrays would infer other nested types.
VULNERABILITY_DETAILS = """
    references array<struct<url:string>>,
    metrics struct<baseScore:double, baseSeverity:string, exploitability:double>
"""
# `revision` has been both a number and an object, and a string can hold either.
VULNERABILITY_HINTS = f"""
    id string, vulnStatus string, legacyRef string, published string, lastModified string,
    revision string, exploited boolean, {VULNERABILITY_DETAILS}
"""
VULNERABILITY_RECORD = (
    f"{VULNERABILITY_HINTS}, source string, description string, cveTags string"
)
BUNDLE_RECORD = """
    id string, type string, objects array<struct<
        id:string, type:string, created:string, modified:string, name:string, labels:array<string>,
        confidence:bigint, revoked:boolean, pattern:string, relationship_type:string,
        source_ref:string, target_ref:string
    >>
"""
BUNDLE_HINTS = """
    id string, type string, objects array<struct<id:string, type:string, pattern:string>>
"""
# `vuln` is inferred as an array only if an advisory in the batch has more than one.
ADVISORY_RECORD = """
    _id bigint, title string, issued string, score struct<_VALUE:double, _system:string>,
    summary string, vuln array<string>
"""
# Timestamp detection more than doubles the cost of inference and misreads "2024" as a timestamp.
_NO_TIMESTAMP_INFERENCE = {"inferTimestamp": "false"}
_NO_SCHEMA_INFERENCE = {"inferSchema": "false"}


def scanner(landing: str, file_type: str = "json") -> Feed:
    """Return the feed of IP addresses seen scanning the network, delivered hourly as JSON Lines."""
    return Feed(
        landing,
        "scanner",
        file_type,
        hints=SCANNER_RECORD_SCHEMA,
        options=_NO_TIMESTAMP_INFERENCE,
    )


def sinkhole(landing: str, file_type: str) -> Feed:
    """Return the feed of requests from infected hosts to seized domains, as `avro` or `parquet`."""
    return Feed(landing, "sinkhole", file_type)


def threat_reports(landing: str, name: str) -> Feed:
    """Return a feed of shared threat reports, one envelope per JSON line."""
    return Feed(landing, name, "json", options=_NO_TIMESTAMP_INFERENCE)


def vulnerabilities(landing: str) -> Feed:
    """Return the feed of vulnerability entry revisions, one per JSON line."""
    options = {**_NO_TIMESTAMP_INFERENCE, "lineSep": "\n"}
    return Feed(
        landing,
        "vulns",
        "json",
        strict=True,
        hints=VULNERABILITY_HINTS,
        options=options,
    )


def services(landing: str) -> Feed:
    """Return the CSV feed of IP ranges for benign services."""
    return Feed(landing, "services", "csv", options=STANDARD_CSV_OPTIONS)


def exposure(landing: str, file_type: str = "json") -> Feed:
    """Return the feed of exposed services, one JSON array or object per file."""
    return Feed(
        landing,
        "exposure",
        file_type,
        multiline=True,
        strict=True,
        hints=EXPOSURE_RECORD,
    )


def bundles(landing: str) -> Feed:
    """Return the feed of STIX bundles, one per file."""
    return Feed(
        landing, "bundles", "stix", multiline=True, strict=True, hints=BUNDLE_HINTS
    )


def advisories(landing: str) -> Feed:
    """Return the feed of security advisories, delivered as XML bulletins."""
    feed = Feed(landing, "advisories", "xml", row_tag="advisory", hints=ADVISORY_RECORD)
    return replace(feed, options=_NO_SCHEMA_INFERENCE)


def apply_preset(feed: Feed) -> Feed:
    """Apply defaults from the preset that matches the feed's name and layout, if there is one."""
    presets = [
        *(
            factory(feed.landing)
            for factory in (scanner, vulnerabilities, services, exposure, bundles)
        ),
        *(threat_reports(feed.landing, name) for name in ("intel", "partner")),
        advisories(feed.landing),
    ]
    preset = next((p for p in presets if _layout_key(p) == _layout_key(feed)), feed)
    return replace(
        feed,
        strict=feed.strict or preset.strict,
        hints=feed.hints or preset.hints,
        options={**preset.options, **feed.options},
    )


def _layout_key(feed: Feed) -> tuple:
    return (
        feed.name,
        feed.format,
        feed.has_documents,
        feed.format == "xml" and feed.row_tag,
    )
