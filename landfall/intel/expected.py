"""Expected results of the threat-intelligence jobs, as DuckDB SQL reference queries.

For approximate jobs, the queries return the exact values that the estimates must be close to.
"""

from landfall.functions import expected as sql
from landfall.sources.expected import (
    ADVISORIES,
    EXPOSURE_RECORDS,
    SERVICE_RECORDS,
    STIX_OBJECTS,
    VULNERABILITY_LINES,
)

ATTRIBUTES = f"""(
    SELECT file_path, uuid, item.to_ids, {sql.normalize_key("item.value")} AS value,
        CASE WHEN item.type IN ('ip-src', 'ip-dst') THEN 'ip'
            WHEN item.type IN ('domain', 'sha256') THEN item.type END AS kind
    FROM (SELECT file_path, event.uuid, unnest(event.attribute) AS item FROM event_envelopes)
)"""

CURRENT_INDICATORS = f"""
    WITH newest AS (
        SELECT event.uuid, event.attribute, {sql.epoch("event.timestamp")} AS version_at
        FROM event_envelopes WHERE event.uuid IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY event.uuid ORDER BY version_at DESC NULLS LAST) = 1
    )
    SELECT uuid, item.type, trim(item.value, ' ') AS value,
        coalesce(bool_or(item.to_ids), false) AS to_ids, version_at
    FROM (SELECT *, unnest(attribute) AS item FROM newest)
    WHERE item.type IS NOT NULL AND value <> '' GROUP BY ALL
"""

# Label propagation: each cluster's minimum report UUID propagates along edges until convergence.
REPORT_CLUSTERS = f"""
    WITH RECURSIVE listings AS (
        SELECT DISTINCT uuid, value FROM {ATTRIBUTES} WHERE to_ids AND uuid || value IS NOT NULL
    ), labels(uuid, cluster) USING KEY (uuid) AS (
        SELECT DISTINCT event.uuid, event.uuid FROM event_envelopes WHERE event.uuid IS NOT NULL
        UNION ALL
        SELECT known.uuid, min(offer.cluster)
        FROM (
            SELECT value, min(cluster) AS cluster FROM labels JOIN listings USING (uuid) GROUP BY 1
        ) offer
        JOIN listings USING (value) JOIN recurring.labels known USING (uuid)
        WHERE offer.cluster < known.cluster GROUP BY known.uuid
    )
    SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labels
"""

_VERSIONS = f"""(
    SELECT *, object ->> 'id' AS id, object ->> 'type' AS type,
        {sql.instant("object ->> 'modified'")} AS modified,
        coalesce((object ->> 'revoked') = 'true', false) AS revoked
    FROM {STIX_OBJECTS} WHERE id IS NOT NULL
)"""

CURRENT_OBJECTS = f"""
    SELECT DISTINCT ON (id)
        id, type, object ->> 'name' AS name, object ->> 'pattern' AS pattern, modified, revoked,
        count(DISTINCT modified) OVER (PARTITION BY id) AS versions,
        count(*) OVER (PARTITION BY id) AS deliveries
    FROM {_VERSIONS} ORDER BY modified DESC NULLS LAST, file_path DESC, position DESC
"""

NEAREST_INTRUSION_SETS = f"""
    WITH RECURSIVE standing AS (
        FROM {_VERSIONS} QUALIFY NOT bool_or(revoked) OVER (PARTITION BY id)
    ), links AS (
        SELECT object ->> 'source_ref' AS source, object ->> 'target_ref' AS target
        FROM standing WHERE type = 'relationship' AND source IS NOT NULL
    ), reached(id, goal, hops) USING KEY (id) AS (
        SELECT DISTINCT id, id, 0 FROM standing WHERE type = 'intrusion-set'
        UNION ALL
        SELECT source, min(goal), min(hops) + 1 FROM reached JOIN links ON target = id
        WHERE source NOT IN (SELECT id FROM recurring.reached) GROUP BY source
    )
    SELECT DISTINCT id AS indicator_id, goal AS intrusion_set_id, hops
    FROM standing LEFT JOIN reached USING (id) WHERE type = 'indicator'
"""

_PATTERN_VALUES = " UNION ALL ".join(
    f"""
    SELECT file_path, object ->> 'id' AS id, '{kind}' AS kind,
        unnest(regexp_extract_all(object ->> 'pattern', $${path} = '([^']*)'$$, 1)) AS written
    FROM {STIX_OBJECTS} WHERE (object ->> 'type') = 'indicator'
    """
    for kind, path in [
        ("ip", "ipv[46]-addr:value"),
        ("domain", "domain-name:value"),
        ("sha256", "file:hashes[.]'SHA-256'"),
    ]
)

INDICATOR_CATALOG = f"""
    SELECT kind, value, count(DISTINCT uuid) AS reports, count(DISTINCT id) AS stix_indicators,
        list_sort(list(DISTINCT {sql.FEED})) AS feeds
    FROM (
        FROM {ATTRIBUTES}
        UNION ALL BY NAME SELECT *, {sql.normalize_key("written")} AS value FROM ({_PATTERN_VALUES})
    )
    WHERE kind || value IS NOT NULL GROUP BY kind, value
"""

WATCHLIST = f"""(
    SELECT kind, value, count(DISTINCT uuid) AS reports FROM {ATTRIBUTES} WHERE to_ids GROUP BY ALL
)"""

SIGHTINGS = f"""
    SELECT kind, value, reports, count(*) AS sightings,
        min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM {WATCHLIST} JOIN (
        SELECT 'ip' AS kind, {sql.normalize_key("ip")} AS value, seen_at FROM scan_records
        UNION ALL SELECT 'domain', {sql.normalize_key("hostname")}, hit_at FROM sinkhole_hits
    ) USING (kind, value)
    GROUP BY ALL
"""

DAILY_CHANGES = """
    WITH activity AS (
        SELECT DISTINCT ip, seen_at::DATE AS day FROM scan_records
        WHERE ip IS NOT NULL AND seen_at IS NOT NULL
    ), counted AS (
        SELECT day, count(*) AS active,
            count(*) FILTER (
                NOT EXISTS (FROM activity b WHERE b.ip = a.ip AND b.day < a.day)
            ) AS first_time,
            count(*) FILTER (
                EXISTS (FROM activity b WHERE b.ip = a.ip AND b.day = a.day - 1)
            ) AS stayed
        FROM activity a GROUP BY day
    )
    SELECT today.*, today.active - today.first_time - today.stayed AS returned,
        coalesce(eve.active, 0) - today.stayed AS gone
    FROM counted today LEFT JOIN counted eve ON eve.day = today.day - 1
"""

_IPV4_PATTERN = (
    r"((0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])[.]){3}(0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])"
)
_IPV4_TO_INT_SQL = (
    "list_reduce(string_split({}, '.')::BIGINT[], lambda high, low: high * 256 + low)"
)

SERVICE_MATCHES = rf"""
    WITH ranges AS MATERIALIZED (
        SELECT name, split_part(ip_range || '/32', '/', 2)::INT AS bits,
            1::BIGINT << (32 - bits) AS span,
            {_IPV4_TO_INT_SQL.format("split_part(ip_range, '/', 1)")} // span * span AS lowest
        FROM {SERVICE_RECORDS} WHERE regexp_full_match(ip_range, '{_IPV4_PATTERN}(/(\d|[012]\d|3[012]))?')
    ), addresses AS MATERIALIZED (
        SELECT ip, count(*) AS records, {_IPV4_TO_INT_SQL.format("ip")} AS number
        FROM scan_records WHERE regexp_full_match(ip, '{_IPV4_PATTERN}') GROUP BY ip
    )
    SELECT DISTINCT ON (ip) ip, records,
        printf('%d.%d.%d.%d/%d', lowest >> 24, (lowest >> 16) & 255, (lowest >> 8) & 255,
            lowest & 255, bits) AS network,
        name AS service
    FROM addresses LEFT JOIN ranges ON number >= lowest AND number < lowest + span
    ORDER BY bits DESC, name NULLS LAST
"""

HITS_WITH_REPUTATION = """
    SELECT hit_id, hit_at, src_ip, classification, seen_at AS classified_at
    FROM sinkhole_hits ASOF LEFT JOIN (
        SELECT ip, seen_at, min(classification) AS classification FROM scan_records
        WHERE classification IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL
    ) ON src_ip = ip AND hit_at >= seen_at
"""

EXPOSURE_INTERVALS = f"""
    WITH dated AS (
        SELECT record ->> 'ip' AS ip, (record ->> 'port')::BIGINT AS port, record ->> 'tag' AS tag,
            ({sql.instant("record ->> 'timestamp'")})::DATE AS day
        FROM {EXPOSURE_RECORDS}
    ), runs AS (
        SELECT *, max(day) OVER () AS final_day,
            day - (dense_rank() OVER (PARTITION BY ip, port, tag ORDER BY day))::INT AS run
        FROM dated WHERE COLUMNS(*) IS NOT NULL
    )
    SELECT ip, port, tag, min(day) AS first_day, max(day) AS last_day,
        count(DISTINCT day)::INT AS days, count(*) AS reports, max(day) = final_day AS ongoing
    FROM runs GROUP BY ip, port, tag, run, final_day
"""

_REVISIONS = f"""(
    SELECT entry ->> 'id' AS id, {sql.instant("entry ->> 'lastModified'")} AS last_modified,
        entry ->> 'vulnStatus' AS vuln_status,
        (entry ->> '$.metrics.baseScore')::DOUBLE AS base_score,
        entry ->> 'description' AS description, entry, file_path, line_no
    FROM {VULNERABILITY_LINES} WHERE id IS NOT NULL
)"""
_NEWEST_FIRST = "ORDER BY last_modified DESC NULLS LAST, file_path DESC, line_no DESC"
CURRENT_REVISIONS = f"(SELECT DISTINCT ON (id) * FROM {_REVISIONS} {_NEWEST_FIRST})"

PROBED_VULNERABILITIES = f"""
    SELECT id, count(*) AS records, count(DISTINCT ip) AS addresses, line_no IS NOT NULL AS known,
        vuln_status, base_score, coalesce(covering, 0) AS advisories
    FROM (SELECT ip, unnest(list_distinct(cve)) AS id FROM scan_records)
    LEFT JOIN {CURRENT_REVISIONS} USING (id)
    LEFT JOIN (
        SELECT id, count(DISTINCT advisory_id) AS covering
        FROM (SELECT advisory_id, unnest(vulns) AS id FROM {ADVISORIES}) GROUP BY id
    ) USING (id)
    WHERE id IS NOT NULL GROUP BY ALL
"""

STATUS_HISTORY = f"""
    WITH kept AS (
        SELECT DISTINCT ON (id, last_modified) * FROM {_REVISIONS}
        WHERE last_modified IS NOT NULL {_NEWEST_FIRST}
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified)
            - row_number() OVER (PARTITION BY id, vuln_status ORDER BY last_modified) AS run
        FROM kept
    )
    SELECT id, min(last_modified) AS valid_from,
        lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
        vuln_status, count(*) AS revisions
    FROM runs GROUP BY id, vuln_status, run
"""

MERGED_VULNERABILITIES = f"""
    SELECT DISTINCT ON (id) id, last_modified, vuln_status, base_score, description
    FROM {_REVISIONS}
    WHERE regexp_full_match(file_path, 'vulns/2024/(11|12)/.*json') AND {sql.IS_VISIBLE}
    {_NEWEST_FIRST}
"""

DUPLICATES_PER_DAY = f"""
    SELECT day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
        rows_before <> rows_after AS rewritten
    FROM (
        SELECT * EXCLUDE (file_path), ({sql.PERIOD})::DATE AS day, count(*) AS copies
        FROM scan_records GROUP BY ALL
    )
    WHERE day IS NOT NULL GROUP BY day
"""

EXACT_DISTINCT_SOURCES = """
    WITH seen AS (
        SELECT ip, seen_at::DATE AS day FROM scan_records WHERE ip IS NOT NULL AND day IS NOT NULL
    )
    SELECT day, count(*) AS records, count(DISTINCT ip) AS addresses, (
        SELECT count(DISTINCT ip) FROM seen week WHERE week.day BETWEEN s.day - 6 AND s.day
    ) AS addresses_7d
    FROM seen s GROUP BY day
"""

EXACT_SOURCE_COUNTS = (
    "SELECT ip, count(*) FROM scan_records WHERE ip IS NOT NULL GROUP BY ip"
)

ADDRESSES_PER_FEED = f"""
    SELECT source, list(DISTINCT ip) FROM (
        SELECT 'events' AS source, item.value AS ip
        FROM (SELECT unnest(event.attribute) AS item FROM event_envelopes)
        WHERE item.type IN ('ip-src', 'ip-dst')
        UNION ALL SELECT 'exposure', record ->> 'ip' FROM {EXPOSURE_RECORDS}
        UNION ALL SELECT 'scanner', ip FROM scan_records
        UNION ALL SELECT 'sinkhole', src_ip FROM sinkhole_hits
    )
    WHERE ip IS NOT NULL GROUP BY source
"""
