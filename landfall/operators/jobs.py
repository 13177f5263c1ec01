"""Jobs that preview each load step on the archived feeds; see `landfall.datasets`.

The jobs are read-only, so a step can be tested on real records before it is added to a rule.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.datasets import read_dataset
from landfall.functions.times import parse_day, parse_epoch
from landfall.operators import reshape, rules
from landfall.operators.stamping import load_stamp, stamp
from landfall.sources.documents import parse_csv_documents, parse_json_objects
from landfall.sources.presets import SERVICE_RECORD
from landfall.tables.base import DEFAULT_PARTITION_FIELD

# A fixed load time keeps previews of the same data comparable across runs.
PREVIEW_TIME = datetime(2024, 12, 7, 9, 41, 27, tzinfo=UTC)


def _read_with_load_stamp(
    spark: SparkSession, data_dir: str, dataset: str, grain: str = "day"
) -> DataFrame:
    records = read_dataset(spark, data_dir, dataset).drop("file_path")
    return stamp(records, DEFAULT_PARTITION_FIELD, load_stamp(grain, PREVIEW_TIME))


def stamp_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load day to sinkhole hits."""
    return _read_with_load_stamp(spark, data_dir, "sinkhole_hits", "day")


def stamp_load_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load hour to sinkhole hits."""
    return _read_with_load_stamp(spark, data_dir, "sinkhole_hits", "hour")


def unwrap_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten threat report envelopes into top-level columns, keeping the load stamp."""
    envelopes = _read_with_load_stamp(spark, data_dir, "event_envelopes")
    return reshape.unwrap_struct(envelopes, "event", keep=[DEFAULT_PARTITION_FIELD])


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the array and struct columns of flattened threat reports to JSON strings."""
    return reshape.nested_to_json(unwrap_struct(spark, data_dir))


def scalars_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and boolean columns of flattened threat reports to strings."""
    return reshape.scalars_to_string(
        unwrap_struct(spark, data_dir), [DEFAULT_PARTITION_FIELD]
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each threat report version."""
    reports = unwrap_struct(spark, data_dir).select("uuid", "date")
    return reshape.parse_columns(reports, {"date": parse_day})


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each threat report version's write and publish epoch times to timestamps."""
    epoch_columns = ("timestamp", "publish_timestamp")
    reports = unwrap_struct(spark, data_dir).select("uuid", *epoch_columns)
    return reshape.parse_columns(reports, dict.fromkeys(epoch_columns, parse_epoch))


def normalize_event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full envelope rule to threat reports."""
    return rules.flatten_envelope(
        _read_with_load_stamp(spark, data_dir, "event_envelopes")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scan time of each service range as a timestamp."""
    files = read_dataset(spark, data_dir, "service_files")
    return rules.parse_scan_time(parse_csv_documents(files, "body", SERVICE_RECORD))


def coerce_string_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the tags of each vulnerability revision to an array of strings."""
    lines = read_dataset(spark, data_dir, "vuln_lines")
    return rules.pin_tag_list(
        parse_json_objects(lines, "line", "id string, cveTags string")
    )


def rename_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the nested `raw_data.temporal_data` field in scanner records."""
    scans = read_dataset(spark, data_dir, "scan_records")
    return rules.rename_temporal_data(scans.select("ip", "seen_at", "raw_data"))


def apply_feed_rule(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "scan_records",
    table_name: str = "scanner",
) -> DataFrame:
    """Return a dataset's records as a load into `table_name` would write them."""
    return rules.get_rule(table_name, rules.FEED_RULES)(
        _read_with_load_stamp(spark, data_dir, dataset)
    )
