"""DuckDB reference queries for file selection and raw file parsing."""

from landfall.functions import expected as sql

FILES = f"""(
    SELECT *, {sql.FEED} AS feed, {sql.DIRECTORY} AS directory, {sql.PERIOD} AS period,
        if(len(string_split({sql.PERIOD_TEXT}, '/')) = 4, 'hour', 'day') AS grain,
        size_bytes > 0 AND {sql.IS_VISIBLE} AS is_data
    FROM landing_files
)"""
DATA_FILES = f"(FROM {FILES} WHERE is_data)"

VULNERABILITY_LINES = f"""(
    SELECT *, {sql.json_of_type("line", "OBJECT")} AS entry
    FROM vuln_lines WHERE {sql.has_content("line")}
)"""

SERVICE_RECORDS = rf"""(
    WITH lines AS (
        SELECT file_path, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line
        FROM service_files
    ), split AS (
        SELECT file_path, list_transform(
            regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
            lambda cell: nullif(trim(cell, '"'), '')
        ) AS cells
        FROM lines WHERE {sql.has_content("line")}
    )
    SELECT file_path, cells[1] AS ip_range, cells[2] AS name, cells[3] AS category,
        cells[4] AS trust_level, cells[5] AS description, cells[6] AS scan_time
    FROM split
)"""

# A file that is not valid JSON produces one row with a null record.
EXPOSURE_RECORDS = f"""(
    SELECT file_path, unnest(coalesce(
        json_extract({sql.json_of_type("body", "ARRAY")}, '$[*]'),
        [{sql.json_of_type("body", "OBJECT")}]
    )) AS record
    FROM exposure_files WHERE {sql.has_content("body")}
)"""

BUNDLES = f"""(
    SELECT file_path, {sql.json_of_type("body", "OBJECT")} AS bundle
    FROM stix_files WHERE {sql.has_content("body")}
)"""
STIX_OBJECTS = f"""(
    SELECT file_path, unnest(objects) AS object, generate_subscripts(objects, 1) AS position
    FROM (SELECT file_path, json_extract(bundle, '$.objects[*]') AS objects FROM {BUNDLES})
)"""

ADVISORIES = r"""(
    SELECT file_path, element,
        TRY_CAST(regexp_extract(element, '^<advisory id="(\d+)"', 1) AS BIGINT) AS advisory_id,
        regexp_extract_all(element, '<vuln>\s*(.*?)\s*</vuln>', 1) AS vulns
    FROM (
        SELECT file_path,
            unnest(regexp_extract_all(body, '(?s)<advisory[ >].*?</advisory>')) AS element
        FROM advisory_files
    )
)"""

_MANIFEST = f"SELECT file_path, size_bytes, modified_at FROM {DATA_FILES}"

FILES_OF_PERIOD = f"{_MANIFEST} WHERE file_path LIKE 'scanner/2024/11/23/%'"
FILES_OF_SEVERAL_PERIODS = f"{FILES_OF_PERIOD} OR file_path LIKE 'scanner/2024/12/%'"
FILES_OF_CATCHUP = (
    f"{_MANIFEST} WHERE feed = 'scanner' AND period >= '2024-11-24 05:00:00'"
)
DIRECTORIES_OF_CATCHUP = (
    f"SELECT DISTINCT {sql.DIRECTORY} AS directory FROM ({FILES_OF_CATCHUP})"
)
FILES_OF_TYPE = f"{_MANIFEST} WHERE file_path LIKE '%json'"
