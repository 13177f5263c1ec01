"""Data quality reports on deliveries, for early detection of provider format changes."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from landfall.functions import paths
from landfall.functions.columns import evaluate_once, named
from landfall.functions.json_text import is_json_object, parse_json
from landfall.functions.times import utc_day
from landfall.operators.reshape import as_text
from landfall.operators.rules import (
    ENVELOPE_PARSERS,
    SCAN_TIME_PARSERS,
    TAG_LIST_PARSERS,
)
from landfall.sources.documents import parse_csv_documents, parse_json_objects
from landfall.sources.presets import SERVICE_RECORD
from landfall.workspace import truncate_lineage


def with_delivery_day(df: DataFrame) -> DataFrame:
    """Replace `file_path` with the `day` of its period, dropping rows that have no period."""
    day = evaluate_once(utc_day(paths.file_period("file_path")))
    return df.withColumn("day", day).dropna(subset=["day"]).drop("file_path")


def profile_columns(df: DataFrame, group_column: str) -> DataFrame:
    """Count each column's null, empty, distinct and most frequent values per `group_column`.

    Counts are exact. All columns except `group_column` are profiled in a single scan.
    """

    def cast_to_string(field: StructField) -> Column:
        # Timestamps are only compared for equality, so skip the much costlier date formatting.
        if isinstance(field.dataType, TimestampType):
            return F.unix_micros(named(field.name)).cast("string")
        return as_text(named(field.name), field.dataType)

    string_columns = [
        cast_to_string(field).alias(field.name)
        for field in df.schema
        if field.name != group_column
    ]
    value, count = F.col("value"), F.col("count")
    return (
        df.unpivot([group_column], string_columns, "column_name", "value")
        .groupBy(group_column, "column_name", "value")
        .count()
        .groupBy(group_column, "column_name")
        .agg(
            F.sum(count).alias("records"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def count_parse_failures(
    records: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count `missing`, `converted` and `lost` (parsed to null) values per feed and string field."""
    outcomes = [
        F.when(F.col(field).isNull(), "missing")
        .when(parse(F.col(field)).isNotNull(), "converted")
        .otherwise("lost")
        .alias(field)
        for field, parse in parsers.items()
    ]
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("missing", "converted", "lost")
    )
    return (
        records.unpivot(
            [paths.extract_feed("file_path").alias("feed")],
            outcomes,
            "field",
            "outcome",
        )
        .groupBy("feed", "field")
        .agg(F.count("*").alias("records"), *counts)
    )


def count_rule_parse_failures(
    envelopes: DataFrame, service_files: DataFrame, vuln_lines: DataFrame
) -> DataFrame:
    """Run `count_parse_failures` on each field a built-in rule converts, using its parser."""
    audits = [
        count_parse_failures(
            envelopes.select("file_path", "event.*"), ENVELOPE_PARSERS
        ),
        count_parse_failures(
            parse_csv_documents(service_files, "body", SERVICE_RECORD),
            SCAN_TIME_PARSERS,
        ),
        count_parse_failures(
            parse_json_objects(vuln_lines, "line", "cveTags string"), TAG_LIST_PARSERS
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def _json_kind(variant_type: Column) -> Column:
    """Map a variant type string to its JSON type, or to null for a JSON null."""
    return (
        F.when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "STRING", "text")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type != "VOID", "number")
    )


def infer_field_kinds(lines: DataFrame) -> DataFrame:
    """Infer the JSON type (`kind`) of each top-level `field` in raw JSON lines, per `day`.

    `kind` is `mixed` if the value types differ and `untyped` if all values are null. An empty
    object produces a row with a null field, so days with only empty objects are retained.
    """
    entries = F.explode_outer(parse_json("line", "map<string,variant>")).alias(
        "field", "value"
    )
    min_kind, max_kind = F.min("kind"), F.max("kind")
    common_kind = (
        F.when(min_kind.isNull(), "untyped")
        .when(min_kind == max_kind, min_kind)
        .otherwise("mixed")
    )
    return (
        lines.filter(is_json_object("line"))
        .select("day", entries)
        .withColumn("type_text", F.schema_of_variant("value"))
        .select("day", "field", _json_kind(F.col("type_text")).alias("kind"))
        .distinct()
        .groupBy("day", "field")
        .agg(common_kind.alias("kind"))
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Find JSON fields that were added, dropped or changed type since the previous delivery."""
    field_kinds = truncate_lineage(infer_field_kinds(with_delivery_day(lines)))
    # The array stays small: one entry per calendar day, regardless of data volume.
    all_days = field_kinds.agg(F.sort_array(F.collect_set("day"))).scalar()
    fields = field_kinds.dropna(subset=["field"]).withColumn("days", all_days)

    current_fields = fields.filter(F.col("day") > F.get("days", 0)).withColumnRenamed(
        "kind", "new_kind"
    )
    next_day = F.get("days", F.array_position("days", F.col("day")).cast("int"))
    previous_fields = fields.withColumn("day", next_day).withColumnRenamed(
        "kind", "old_kind"
    )
    old, new = F.col("old_kind"), F.col("new_kind")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old != new, "changed")
    )
    return (
        previous_fields.join(current_fields, ["day", "field"], "full")
        .select("day", "field", change.alias("change"), old, new)
        .dropna(subset=["day", "change"])
    )
