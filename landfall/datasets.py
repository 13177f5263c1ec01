"""Parquet datasets read by the reporting jobs, stored at `<data_dir>/<name>.parquet`.

Eight archive raw file content, with one row per record, line or file and its source `file_path`.
The other four describe the landing area, the load configurations and the load history.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import as_struct
from landfall.storage import escape_glob

SCANNER_RECORD_SCHEMA = """
    ip string, seen_at timestamp, classification string, actor string, packets bigint,
    tags array<string>, cve array<string>,
    metadata struct<asn:bigint, country:string, organization:string>,
    raw_data struct<
        ports:array<bigint>, temporal_data:string, web:struct<path:string, user_agent:string>
    >
"""
SINKHOLE_HIT_SCHEMA = """
    hit_id bigint, hit_at timestamp, src_ip string, src_port int, hostname string, family string,
    bytes_in bigint, confidence decimal(5,2), seized_on date, flags array<string>,
    sensor struct<name:string, site:string>
"""
EVENT_ENVELOPE_SCHEMA = """
    event struct<
        attribute:array<struct<comment:string, to_ids:boolean, type:string, value:string>>,
        date:string, id:bigint, info:string, org:struct<name:string, unit:string>,
        publish_timestamp:string, published:boolean, tag:array<struct<name:string>>,
        threat_level_id:bigint, timestamp:string, uuid:string
    >,
    extra bigint
"""
_WHOLE_FILE_SCHEMA = "file_path string, body string"
_COLUMN_LIST_TYPE = "array<struct<name:string, type:string>>"

SCHEMAS = {
    "scan_records": f"file_path string, {SCANNER_RECORD_SCHEMA}",
    "sinkhole_hits": f"file_path string, {SINKHOLE_HIT_SCHEMA}",
    "event_envelopes": f"file_path string, {EVENT_ENVELOPE_SCHEMA}",
    "vuln_lines": "file_path string, line_no bigint, line string",
    "service_files": _WHOLE_FILE_SCHEMA,
    "exposure_files": _WHOLE_FILE_SCHEMA,
    "stix_files": _WHOLE_FILE_SCHEMA,
    "advisory_files": _WHOLE_FILE_SCHEMA,
    "landing_files": """
        file_path string, size_bytes bigint, modified_at timestamp, content_md5 string
    """,
    "feed_configs": """
        table_name string, feed string, file_type string, json_multiline boolean,
        xml_row_tag string, partition_field string, partition_format string, write_mode string
    """,
    "ingest_runs": f"""
        run_id bigint, started_at timestamp, feed string, table_name string, period_text string,
        catchup boolean, file_type string, xml_row_tag string, partition_format string,
        write_mode string, batch_columns {_COLUMN_LIST_TYPE}
    """,
    "table_snapshots": f"""
        snapshot_id bigint, parent_id bigint, table_name string, committed_at timestamp,
        operation string, run_id bigint, load_stamp timestamp, added_records bigint,
        elapsed_s double, table_columns {_COLUMN_LIST_TYPE}
    """,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def write_dataset(df: DataFrame, data_dir: str, name: str) -> None:
    """Write `df` as a dataset, filling missing columns with null. Fails if the dataset exists."""
    df.to(as_struct(SCHEMAS[name])).write.parquet(f"{data_dir}/{name}.parquet")


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named datasets and return them in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]
