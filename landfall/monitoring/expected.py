"""DuckDB reference queries for the expected results of monitoring jobs with default arguments."""

from landfall.functions import expected as sql
from landfall.monitoring.jobs import PROFILED_SCANNER_COLUMNS
from landfall.sources.expected import (
    DATA_FILES,
    FILES,
    SERVICE_RECORDS,
    VULNERABILITY_LINES,
)

FILE_PERIODS = (
    f"SELECT file_path, feed, period, grain FROM {FILES} WHERE period IS NOT NULL"
)

FILES_OF_PERIODS = f"""
    SELECT file_path, feed, list_filter(
        ['2024/11/2', '2024/11/23', '2024/11/23/05', '2024/12'],
        lambda asked: starts_with(file_path, feed || '/' || asked || '/')
    ) AS periods, size_bytes
    FROM {DATA_FILES} WHERE ends_with(file_path, 'json') AND len(periods) > 0
"""

CATCHUP_DIRECTORIES = f"""
    SELECT directory, feed, period, count(*) AS files,
        row_number() OVER (PARTITION BY feed ORDER BY directory) AS position
    FROM {DATA_FILES} WHERE period >= '2024-11-24 05:00:00' GROUP BY directory, feed, period
"""

LISTING_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {scope} AS scope, count(DISTINCT directory) AS directories,
        count(*) AS objects, count(*) FILTER (is_data) AS data_files,
        count(*) FILTER (matches) AS matching_files,
        sum(if(matches, size_bytes, 0))::BIGINT AS matching_bytes
    FROM (SELECT *, is_data AND ends_with(file_path, 'json') AS matches FROM {FILES}) GROUP BY 1, 2
    """
    for level, scope in [("directory", "directory"), ("feed", "feed"), ("all", "'*'")]
)

DELIVERY_GAPS = f"""
    WITH dated AS (FROM {DATA_FILES} WHERE period IS NOT NULL),
    grains AS (
        SELECT feed, if(2 * count(*) FILTER (grain = 'hour') > count(*), 'hour', 'day') AS unit
        FROM dated GROUP BY feed
    ), filled AS (
        SELECT DISTINCT feed, unit, date_trunc(unit, period) AS slot,
            ('1 ' || unit)::INTERVAL AS step
        FROM dated JOIN grains USING (feed)
    ), neighbours AS (
        SELECT *, lead(slot) OVER (PARTITION BY feed ORDER BY slot) AS next_slot FROM filled
    )
    SELECT feed, slot + step AS gap_start, next_slot - step AS gap_end, unit AS grain,
        date_diff(unit, slot, next_slot) - 1 AS slots
    FROM neighbours WHERE next_slot > slot + step
"""

REDELIVERIES = f"""
    SELECT file_path, feed, first(file_path) OVER copies AS original_path, size_bytes,
        directory = first(directory) OVER copies AS same_directory
    FROM {DATA_FILES} WHERE content_md5 IS NOT NULL
    WINDOW copies AS (PARTITION BY feed, size_bytes, content_md5 ORDER BY modified_at, file_path)
    QUALIFY row_number() OVER copies > 1
"""

VOLUME_ANOMALIES = f"""
    WITH daily AS (
        SELECT feed, period::DATE AS day, count(*) AS files, sum(size_bytes)::BIGINT AS bytes
        FROM {DATA_FILES} WHERE period IS NOT NULL GROUP BY ALL
    ), usual AS (
        SELECT feed, median(bytes) AS median_bytes FROM daily GROUP BY feed HAVING count(*) >= 5
    )
    SELECT *, if(bytes > median_bytes, 'high', 'low') AS direction
    FROM daily JOIN usual USING (feed) WHERE bytes > 3 * median_bytes OR 3 * bytes < median_bytes
"""

SORTED_DELIVERY_DELAYS = f"""
    SELECT feed, list_sort(list(floor(epoch(modified_at - period))::BIGINT)) AS delays
    FROM {DATA_FILES} WHERE period IS NOT NULL GROUP BY feed
"""

_RUNS = f"""(
    SELECT *, {sql.period_start("period_text")} AS first_period,
        EXISTS (FROM table_snapshots s WHERE s.run_id = ingest_runs.run_id) AS is_committed
    FROM ingest_runs
)"""

ARGUMENT_PROBLEMS = f"""
    SELECT run_id, len(problems) = 0 AS valid, problems,
        coalesce(write_mode, 'append') AS effective_mode
    FROM (
        SELECT *, list_filter([
            if(feed || table_name || period_text || file_type || partition_format IS NULL,
                'missing_argument', NULL),
            if(write_mode NOT IN ('append', 'overwrite'), 'bad_write_mode', NULL),
            if(catchup AND period_text IS NOT NULL AND first_period IS NULL, 'bad_period', NULL),
            if(NOT regexp_full_match(file_type, '(csv|json|stix|xml)([.]gz)?|avro|parquet'),
                'bad_file_type', NULL),
            if(file_type IN ('xml', 'xml.gz') AND coalesce(xml_row_tag, '') = '',
                'missing_row_tag', NULL),
            if(partition_format NOT IN ('yyyy/MM/dd', 'yyyy/MM/dd HH:mm:ss'),
                'bad_partition_format', NULL)
        ], lambda problem: problem IS NOT NULL) AS problems
        FROM {_RUNS}
    )
"""

RUN_OUTCOMES = f"""
    SELECT run_id, started_at, table_name, period_text,
        CASE WHEN is_committed THEN 'committed' WHEN NOT valid THEN 'invalid'
            WHEN batch_columns IS NULL THEN 'nothing_read' ELSE 'not_committed' END AS outcome,
        (SELECT sum(added_records) FROM table_snapshots WHERE run_id = r.run_id)::BIGINT AS records
    FROM {_RUNS} r JOIN ({ARGUMENT_PROBLEMS}) USING (run_id)
"""

UNCLAIMED_FILES = f"""
    SELECT file_path, feed, size_bytes,
        CASE WHEN count(run_id) = 0 THEN 'unknown_feed'
            WHEN count(*) FILTER (ends_with(file_path, file_type)) = 0 THEN 'other_type'
            WHEN period IS NULL THEN 'no_period' END AS reason
    FROM {DATA_FILES} LEFT JOIN ingest_runs USING (feed)
    GROUP BY file_path, feed, size_bytes, period HAVING reason IS NOT NULL
"""

_RUN_MATCHES_FILE = """
    r.feed = f.feed AND ends_with(f.file_path, r.file_type) AND if(r.catchup,
        f.period >= r.first_period, starts_with(f.file_path, r.feed || '/' || r.period_text || '/'))
"""

DRY_RUNS = f"""
    SELECT run_id, if(refused, 'invalid', if(count(file_path) = 0, 'skipped', 'ready')) AS status,
        if(refused, NULL, count(DISTINCT directory)) AS directories,
        if(refused, NULL, count(file_path)) AS files,
        if(refused, NULL, coalesce(sum(size_bytes), 0))::BIGINT AS bytes
    FROM (
        SELECT *, feed || period_text || file_type IS NULL
            OR (catchup AND first_period IS NULL) AS refused
        FROM {_RUNS}
    ) r LEFT JOIN {DATA_FILES} f ON {_RUN_MATCHES_FILE}
    GROUP BY run_id, refused
"""

MISSED_FILES = f"""
    SELECT file_path, f.feed, max(started_at) AS last_run_at,
        floor(epoch(modified_at - max(started_at)))::BIGINT AS late_s
    FROM {DATA_FILES} f JOIN {_RUNS} r ON {_RUN_MATCHES_FILE}
    WHERE is_committed GROUP BY file_path, f.feed, modified_at HAVING max(started_at) < modified_at
"""

UNFINISHED_PERIODS = f"""
    WITH runs AS (FROM {_RUNS} WHERE table_name || feed IS NOT NULL AND first_period IS NOT NULL),
    asked AS (
        SELECT table_name, feed, period_text, first_period AS period, count(*) AS attempts,
            max(started_at) AS last_attempt_at, min(started_at) AS first_attempt_at
        FROM runs WHERE NOT catchup GROUP BY ALL
    )
    SELECT * EXCLUDE (first_attempt_at),
        min(period) OVER (PARTITION BY table_name, feed) AS catchup_from
    FROM asked a WHERE NOT EXISTS (
        FROM runs r WHERE is_committed AND r.table_name = a.table_name AND r.feed = a.feed AND (
            r.period_text = a.period_text
            OR (r.catchup AND r.first_period <= a.period AND r.started_at > a.first_attempt_at)
        )
    )
"""

LATEST_COMMITS = """
    SELECT DISTINCT ON (table_name) table_name, snapshot_id, committed_at, operation, added_records
    FROM table_snapshots ORDER BY committed_at DESC, snapshot_id DESC
"""

DAILY_THROUGHPUT = """
    SELECT table_name, committed_at::DATE AS day, count(*) AS commits,
        sum(added_records)::BIGINT AS records, sum(spent) AS elapsed_s, max(spent) AS slowest_s,
        sum(added_records) FILTER (spent > 0)
            / sum(spent) FILTER (spent > 0 AND added_records IS NOT NULL) AS records_per_s
    FROM (SELECT *, if(isfinite(elapsed_s), elapsed_s, NULL) AS spent FROM table_snapshots)
    GROUP BY ALL
"""

_WITH_REPLACEMENT = """(
    SELECT *, (
        SELECT later.snapshot_id FROM table_snapshots later
        WHERE later.table_name = s.table_name AND later.load_stamp = s.load_stamp
            AND later.operation = 'overwrite' AND later.added_records IS DISTINCT FROM 0
            AND (later.committed_at, later.snapshot_id) > (s.committed_at, s.snapshot_id)
        ORDER BY later.committed_at, later.snapshot_id LIMIT 1
    ) AS replaced_by
    FROM table_snapshots s
)"""

LIVE_RECORDS = f"""
    SELECT table_name, load_stamp, count(*) FILTER (replaced_by IS NULL) AS live_commits,
        coalesce(sum(added_records) FILTER (replaced_by IS NULL), 0)::BIGINT AS live_records,
        coalesce(sum(added_records) FILTER (replaced_by IS NOT NULL), 0)::BIGINT AS replaced_records
    FROM {_WITH_REPLACEMENT} GROUP BY ALL
"""

OVERWRITTEN_LOADS = f"""
    SELECT lost.snapshot_id, lost.table_name, replaced_by, lost.added_records AS lost_records,
        lost_run.period_text AS lost_period, new_run.period_text AS new_period,
        lost_period <> new_period AS other_period
    FROM {_WITH_REPLACEMENT} lost
    JOIN table_snapshots successor ON successor.snapshot_id = lost.replaced_by
    LEFT JOIN ingest_runs lost_run ON lost_run.run_id = lost.run_id
    LEFT JOIN ingest_runs new_run ON new_run.run_id = successor.run_id
"""

DUPLICATE_APPENDS = """
    SELECT table_name, feed, period_text, count(*) AS loads,
        min(snapshot_id) FILTER (turn = 1) AS first_snapshot_id,
        coalesce(sum(added_records) FILTER (turn > 1), 0)::BIGINT AS surplus_records,
        count(DISTINCT load_stamp) AS partitions
    FROM (
        SELECT s.*, feed, period_text, row_number() OVER (
            PARTITION BY s.table_name, feed, period_text ORDER BY committed_at, snapshot_id
        ) AS turn
        FROM table_snapshots s JOIN ingest_runs USING (run_id)
        WHERE operation IN ('create', 'append') AND NOT catchup AND feed || period_text IS NOT NULL
    )
    GROUP BY ALL HAVING count(*) > 1
"""

LINEAGE = """
    WITH RECURSIVE rooted AS (
        SELECT snapshot_id, snapshot_id AS root_id, 0::BIGINT AS depth,
            parent_id IS NULL AS complete, coalesce(added_records, 0) AS records_written
        FROM table_snapshots s
        WHERE NOT EXISTS (FROM table_snapshots p WHERE p.snapshot_id = s.parent_id)
        UNION ALL
        SELECT s.snapshot_id, root_id, depth + 1, complete,
            records_written + coalesce(s.added_records, 0)
        FROM rooted JOIN table_snapshots s ON s.parent_id = rooted.snapshot_id
    )
    SELECT snapshot_id, table_name, root_id, depth, complete, records_written
    FROM table_snapshots LEFT JOIN rooted USING (snapshot_id)
"""

_COLUMNS_OF_RUNS = """
    WITH baselines AS (
        SELECT DISTINCT ON (r.run_id) r.run_id, r.table_name, batch_columns, table_columns
        FROM ingest_runs r
        JOIN table_snapshots s ON s.table_name = r.table_name AND committed_at < started_at
        ORDER BY committed_at DESC, snapshot_id DESC
    ), lists AS (
        SELECT run_id, table_name, unnest(['batch', 'table']) AS side,
            unnest([batch_columns, table_columns]) AS entries
        FROM baselines WHERE batch_columns IS NOT NULL AND table_columns IS NOT NULL
    ), last_entries AS (
        SELECT DISTINCT ON (run_id, side, entry.name)
            run_id, table_name, side, entry.name AS column_name, entry.type
        FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS n FROM lists)
        WHERE entry.name IS NOT NULL ORDER BY n DESC
    ), of_batch AS (FROM last_entries WHERE side = 'batch'),
    of_table AS (FROM last_entries WHERE side = 'table')
"""

NEW_COLUMNS = f"""{_COLUMNS_OF_RUNS}
    SELECT run_id, column_name, table_name, type AS batch_type
    FROM of_batch ANTI JOIN of_table USING (run_id, column_name)
"""

CHANGED_TYPES = f"""{_COLUMNS_OF_RUNS}
    SELECT run_id, column_name, b.table_name, t.type AS table_type, b.type AS batch_type
    FROM of_batch b JOIN of_table t USING (run_id, column_name) WHERE t.type IS DISTINCT FROM b.type
"""

_CONVERTED_VALUES = " UNION ALL ".join(
    f"""
    SELECT {sql.FEED} AS feed, '{field}' AS field, ({value}) IS NULL AS is_missing,
        {parse(value)} IS NOT NULL AS is_converted
    FROM {source}
    """
    for field, value, parse, source in [
        ("date", "event.date", sql.instant, "event_envelopes"),
        ("timestamp", "event.timestamp", sql.epoch, "event_envelopes"),
        ("publish_timestamp", "event.publish_timestamp", sql.epoch, "event_envelopes"),
        ("scan_time", "scan_time", sql.instant, SERVICE_RECORDS),
        (
            "cveTags",
            "entry ->> 'cveTags'",
            sql.string_list,
            f"{VULNERABILITY_LINES} WHERE entry IS NOT NULL",
        ),
    ]
)

RULE_PARSE_FAILURES = f"""
    SELECT feed, field, count(*) AS records, count(*) FILTER (is_missing) AS missing,
        count(*) FILTER (is_converted) AS converted, records - missing - converted AS lost
    FROM ({_CONVERTED_VALUES}) GROUP BY feed, field
"""

SCHEMA_DRIFT = f"""
    WITH entries AS (
        SELECT ({sql.PERIOD})::DATE AS day, entry
        FROM {VULNERABILITY_LINES} WHERE entry IS NOT NULL AND day IS NOT NULL
    ), typed AS (
        SELECT day, field, CASE json_type(entry, '$."' || field || '"')
            WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
        FROM (SELECT *, unnest(json_keys(entry)) AS field FROM entries)
    ), kinds AS (
        SELECT day, field, CASE count(DISTINCT kind)
            WHEN 0 THEN 'untyped' WHEN 1 THEN min(kind) ELSE 'mixed' END AS kind
        FROM typed GROUP BY ALL
    ), steps AS (
        SELECT day, lag(day) OVER (ORDER BY day) AS earlier
        FROM entries GROUP BY day QUALIFY earlier IS NOT NULL
    )
    SELECT day, field,
        if(old_kind IS NULL, 'added', if(new_kind IS NULL, 'dropped', 'changed')) AS change,
        old_kind, new_kind
    FROM (SELECT steps.day, field, kind AS old_kind FROM steps JOIN kinds ON kinds.day = earlier)
    FULL JOIN (SELECT day, field, kind AS new_kind FROM steps JOIN kinds USING (day))
        USING (day, field)
    WHERE old_kind IS DISTINCT FROM new_kind
"""

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT day, '{column}' AS column_name, sum(n)::BIGINT AS records,
        sum(if(value IS NULL, n, 0))::BIGINT AS null_values,
        sum(if(value::VARCHAR = '', n, 0))::BIGINT AS empty_values,
        count(value) AS distinct_values, max(if(value IS NULL, 0, n)) AS top_count
    FROM (
        SELECT ({sql.PERIOD})::DATE AS day, {column} AS value, count(*) AS n
        FROM scan_records GROUP BY ALL
    )
    WHERE day IS NOT NULL GROUP BY day
    """ for column in PROFILED_SCANNER_COLUMNS)

_SERVICE_HEADER = r"^ip_range,name,category,trust_level,description,scan_time\r*(\n|$)"
_JSON_ERROR = "if(json_valid(body), NULL, 'invalid_json')"
_FORMAT_ERRORS = {
    "service_files": f"if(regexp_matches(body, '{_SERVICE_HEADER}'), NULL, 'other_header')",
    "exposure_files": _JSON_ERROR,
    "stix_files": _JSON_ERROR,
    "advisory_files": r"if(regexp_matches(body, '</bulletin>\s*$'), NULL, 'invalid_xml')",
}
CORRUPT_FILES = " UNION ALL ".join(rf"""
    SELECT file_path, {sql.FEED} AS feed, strlen(body) AS size_bytes,
        CASE WHEN NOT {sql.has_content("body")} THEN 'blank'
            WHEN regexp_matches(lower(body), '^\s*<(!doctype\s+)?html') THEN 'error_page'
            ELSE {error_expr} END AS problem
    FROM {table_name} WHERE problem IS NOT NULL
    """ for table_name, error_expr in _FORMAT_ERRORS.items())

RECORD_LATENESS = f"""
    SELECT {sql.FEED} AS feed, (({sql.PERIOD})::DATE - event_time::DATE)::INT AS days_late,
        count(*) AS records, count(DISTINCT file_path) AS files
    FROM (
        SELECT file_path, seen_at AS event_time FROM scan_records
        UNION ALL SELECT file_path, hit_at FROM sinkhole_hits
        UNION ALL SELECT file_path, {sql.epoch("event.timestamp")} FROM event_envelopes
    )
    WHERE days_late IS NOT NULL GROUP BY ALL
"""
