"""DuckDB SQL reference queries for the expected results of the load steps."""

from landfall.functions import expected as sql
from landfall.sources.expected import SERVICE_RECORDS, VULNERABILITY_LINES

LOAD_DAY = "DATE '2024-12-07' AS timeperiod_loaded_by"
LOAD_HOUR = "TIMESTAMPTZ '2024-12-07 09:00:00' AS timeperiod_loaded_by"

RENAMED_RAW_DATA = """
    CASE WHEN raw_data IS NOT NULL THEN {
        'ports': raw_data.ports, 'temporal_data_str': raw_data.temporal_data, 'web': raw_data.web
    } END AS raw_data
"""
_NESTED_AS_JSON = f"""
    {sql.struct_array_to_json("event.attribute")} AS attribute, {sql.struct_to_json("event.org")} AS org,
    {sql.struct_array_to_json("event.tag")} AS tag
"""
_SCALARS_AS_TEXT = """
    event.id::VARCHAR AS id, event.published::VARCHAR AS published,
    event.threat_level_id::VARCHAR AS threat_level_id
"""
_DATE = f"{sql.extract_date('event.date')} AS date"
_TIMESTAMPS = f"""
    {sql.epoch("event.timestamp")} AS timestamp,
    {sql.epoch("event.publish_timestamp")} AS publish_timestamp
"""
FLAT_ENVELOPE = (
    f"event.* REPLACE ({_NESTED_AS_JSON}, {_SCALARS_AS_TEXT}, {_DATE}, {_TIMESTAMPS})"
)

HITS_WITH_LOAD_DAY = f"SELECT * EXCLUDE (file_path), {LOAD_DAY} FROM sinkhole_hits"
HITS_WITH_LOAD_HOUR = f"SELECT * EXCLUDE (file_path), {LOAD_HOUR} FROM sinkhole_hits"

UNWRAPPED_REPORTS = f"SELECT event.*, {LOAD_DAY} FROM event_envelopes"
REPORTS_WITH_JSON = (
    f"SELECT event.* REPLACE ({_NESTED_AS_JSON}), {LOAD_DAY} FROM event_envelopes"
)
REPORTS_WITH_TEXT = (
    f"SELECT event.* REPLACE ({_SCALARS_AS_TEXT}), {LOAD_DAY} FROM event_envelopes"
)
REPORT_DATES = f"SELECT event.uuid, {_DATE} FROM event_envelopes"
REPORT_TIMESTAMPS = f"SELECT event.uuid, {_TIMESTAMPS} FROM event_envelopes"
FLAT_REPORTS = f"SELECT {FLAT_ENVELOPE}, {LOAD_DAY} FROM event_envelopes"

SERVICES_WITH_SCAN_TIME = f"""
    SELECT * REPLACE ({sql.instant("scan_time")} AS scan_time) FROM {SERVICE_RECORDS}
"""
TAG_LISTS = f"""
    SELECT file_path, line_no, entry ->> 'id' AS id,
        {sql.string_list("entry ->> 'cveTags'")} AS cveTags
    FROM {VULNERABILITY_LINES} WHERE entry IS NOT NULL
"""
SCANS_WITH_RENAMED_FIELD = f"SELECT ip, seen_at, {RENAMED_RAW_DATA} FROM scan_records"
SCANS_AS_LOADED = f"""
    SELECT * EXCLUDE (file_path) REPLACE ({RENAMED_RAW_DATA}), {LOAD_DAY} FROM scan_records
"""
