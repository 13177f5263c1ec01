"""License detection by hashing normalized text, using only built-in DataFrame functions.

Normalization lowercases the text, strips copyright lines, list markers, punctuation and whitespace,
and maps spelling variants to one form. The normalized text must match in full, so a license with an
inserted or modified clause is not mistaken for the original. Surrounding paragraphs do not prevent
a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, evaluate_once
from landfall.llm.corpus import digest, sanitize_utf8
from landfall.llm.distributed import bloom_filter_join
from landfall.llm.license_texts import known_texts
from landfall.operators.joins import lookup_join
from landfall.storage import escape_glob
from landfall.workspace import materialize

# Equivalent spellings from the SPDX matching guidelines, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PATTERN = (
    r"(?:©|\(c\) *\d{4}|copyright:? *(?:\(c\)|©|\d{4}|[<\[{](?:year|yyyy)))[^\n]*+"
)
_RIGHTS_RESERVED_PATTERN = rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"
_NOISE_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_MARKER_PATTERN})"
_SCOPES = ("document", "paragraph", "line")
_LARGEST_BROADCAST_ROWS = 200_000
_PREFIX_LENGTH = 32
_SPELLING_VARIANT_LETTERS = "".join(
    sorted(
        {
            c
            for a, b in EQUIVALENT_SPELLINGS.items()
            for c in a + b
            if a.count(c) != b.count(c)
        }
    )
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license catalog as (`license`, `text`) rows."""
    return spark.createDataFrame(list(known_texts()), "license string, text string")


def read_license_folder(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a catalog from text files named after their licenses, as published by SPDX."""
    return spark.read.text(escape_glob(license_dir), wholetext=True).select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        F.col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `doc_id`, sorted `licenses` and the widest matching `scope` for each document.

    Each `text` is matched as a whole `document` and by whole `paragraph` and `line`, which finds
    notices embedded in other text. Any span of consecutive paragraphs has `paragraph` scope.
    Unmatched texts, including null and empty ones, get an empty list and a null scope. A text
    listed under several licenses in the catalog matches all of them. Catalog rows with a null or
    with no letters or digits are ignored, as are extra columns. Duplicate rows get the same result.
    """
    normalized = evaluate_once(
        _normalize_spelling(F.replace(normalize_lines("text"), F.lit("\n")))
    )
    catalog_keys = materialize(
        catalog.select("license", normalized.alias("unit"))
        .filter(F.col("license").isNotNull() & (F.col("unit") != ""))
        .select("license", *_join_keys(), _invariant_length().alias("size"))
        .distinct(),
        "licenses",
    )
    lookup = _with_join_hint(catalog_keys.select("license", "unit_digest"))
    matches = materialize(
        _split_into_units(docs)
        .join(lookup, "unit_digest", "left")
        .join(_with_join_hint(_build_prefix_index(catalog_keys)), "opening", "left")
        .withColumn(
            "sizes",
            F.when(F.col("scope") == _SCOPES.index("paragraph"), F.col("sizes")),
        )
        .filter("license IS NOT NULL OR sizes IS NOT NULL")
        .select("digest", "scope", "place", "license", "sizes"),
        "matches",
    )
    span_matches = _hash_paragraph_runs(docs, matches.filter("sizes IS NOT NULL")).join(
        lookup, "unit_digest"
    )
    licenses_by_digest = (
        matches.filter("license IS NOT NULL")
        .unionByName(span_matches, allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.collect_set("license").alias("licenses"), F.min("scope").alias("scope"))
    )
    doc_digests = docs.select("doc_id", digest("text").alias("digest"))
    return lookup_join(doc_digests, licenses_by_digest, ["digest"], "left").select(
        "doc_id",
        F.coalesce(F.sort_array("licenses"), F.array()).alias("licenses"),
        F.get(F.array(*map(F.lit, _SCOPES)), "scope").alias("scope"),
    )


def normalize_lines(text: ColumnOrName) -> Column:
    """Lowercase, strip copyright lines and list markers, and keep letters, digits and newlines."""
    lines = F.concat(F.lit("\n"), F.lower(sanitize_utf8(text)))
    cleaned = F.replace(
        F.regexp_replace(lines, _NOISE_PATTERN, "\n"), F.lit("&"), F.lit("and")
    )
    return F.regexp_replace(F.replace(cleaned, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")


def _normalize_spelling(unit: Column) -> Column:
    """Normalize spelling variants. Apply only to whole units, as a line break may split a word."""
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        unit,
    )


def _join_keys() -> list[Column]:
    prefix = F.substring("unit", 1, _PREFIX_LENGTH)
    return [digest("unit").alias("unit_digest"), prefix.alias("opening")]


def _invariant_length() -> Column:
    """Count `unit` characters unaffected by spelling normalization, so lengths are additive."""
    return F.length(F.translate("unit", _SPELLING_VARIANT_LETTERS, ""))


def _with_join_hint(df: DataFrame) -> DataFrame:
    return df.hint(
        "broadcast" if df.count() <= _LARGEST_BROADCAST_ROWS else "shuffle_hash"
    )


def _build_prefix_index(catalog_keys: DataFrame) -> DataFrame:
    """Map each possible first-paragraph prefix (`opening`) to the `sizes` of matching licenses."""
    lengths = F.sequence(F.lit(1), F.length("opening"))
    prefix = F.explode(F.transform(lengths, lambda length: F.left("opening", length)))
    by_prefix = catalog_keys.select(prefix.alias("opening"), "size").groupBy("opening")
    return materialize(by_prefix.agg(F.collect_set("size").alias("sizes")), "openings")


def _split_into_units(docs: DataFrame) -> DataFrame:
    """Return `_join_keys`, `scope` and position (`place`) for each document, paragraph and line."""
    paragraphs = F.split("lines", "\n\n")
    by_scope = F.array(
        F.array("lines"),
        F.when(F.contains("lines", F.lit("\n\n")), paragraphs),
        F.split("lines", "\n"),
    )
    return (
        docs.select(
            digest("text").alias("digest"), normalize_lines("text").alias("lines")
        )
        .withColumn("lines", evaluate_once(F.col("lines")))
        .select("digest", F.posexplode(by_scope).alias("scope", "units"))
        .select("digest", "scope", F.posexplode("units").alias("place", "unit"))
        .withColumn(
            "unit", evaluate_once(_normalize_spelling(F.replace("unit", F.lit("\n"))))
        )
        .select("digest", "scope", "place", *_join_keys())
    )


def _hash_paragraph_runs(docs: DataFrame, candidate_starts: DataFrame) -> DataFrame:
    """Hash each span of consecutive paragraphs whose prefix and length match a catalog text."""
    texts = docs.select(evaluate_once(digest("text")).alias("digest"), "text")
    doc_paragraphs = materialize(
        bloom_filter_join(texts, candidate_starts.select("digest").distinct(), "digest")
        .distinct()
        .select("digest", F.split(normalize_lines("text"), "\n\n").alias("paragraphs")),
        "paragraphs",
    )
    paragraph_offsets = (
        doc_paragraphs.select(
            "digest", F.posexplode("paragraphs").alias("place", "unit")
        )
        .withColumn("unit", F.replace("unit", F.lit("\n")))
        .filter(F.col("unit") != "")
        .select("digest", "place", _invariant_length().alias("size"))
        .withColumn(
            "end", F.sum("size").over(Window.partitionBy("digest").orderBy("place"))
        )
    )
    expected_end = F.col("end") - F.col("size") + F.col("wanted")
    spans = (
        candidate_starts.select("digest", "place", F.explode("sizes").alias("wanted"))
        .distinct()
        .join(paragraph_offsets, ["digest", "place"])
        .select("digest", F.col("place").alias("first"), expected_end.alias("end"))
        .join(paragraph_offsets, ["digest", "end"])
        .filter(F.col("place") > F.col("first"))
        .groupBy("digest")
        .agg(
            F.collect_set(F.struct("first", F.col("place").alias("last"))).alias(
                "spans"
            )
        )
    )
    span_paragraphs = F.slice(
        "paragraphs", F.col("first") + 1, F.col("last") - F.col("first") + 1
    )
    unit = _normalize_spelling(
        F.replace(F.array_join(span_paragraphs, ""), F.lit("\n"))
    )
    return (
        doc_paragraphs.join(spans, "digest")
        .select("digest", "paragraphs", F.inline("spans"))
        .select("digest", evaluate_once(digest(unit)).alias("unit_digest"))
        .withColumn("scope", F.lit(_SCOPES.index("paragraph")))
    )
