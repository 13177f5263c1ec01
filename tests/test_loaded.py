"""Test preset feeds end to end, from source files to views. The malformed files are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from landfall import ingest
from landfall.intel import loaded, scanners
from landfall.intel.vulnerabilities import REVISION_RECORD_SCHEMA, revision_checks
from landfall.plans.quarantine import ingest_with_quarantine
from landfall.sources import presets
from tests.helpers import row_multiset, utc

LOAD_DAY = date(2024, 12, 7)


@pytest.fixture
def load(landing, warehouse):
    """Provide a function that writes files for a preset, ingests them and returns the table."""

    def ingest_preset(preset, *contents):
        feed = preset(landing.root)
        for index, content in enumerate(contents):
            landing.put(f"{feed.name}/2024/11/23/{index}.{feed.file_type}", content)
        table = warehouse.table(feed.name)
        ingest(feed, table, "2024/11/23", loaded_at=LOAD_DAY)
        return table

    return ingest_preset


def test_view_schema_is_unchanged_by_first_load(load):
    before_df = loaded.read_exposures(load(presets.exposure))
    after_df = loaded.read_exposures(
        load(presets.exposure, '[{"port": 22}]', "<html>busy</html>")
    )
    assert before_df.isEmpty() and before_df.dtypes == after_df.dtypes
    exposures_df = after_df.select("port", "banner", "corrupt")
    assert row_multiset(exposures_df) == row_multiset(
        [(22, None, False), (None, None, True)]
    )


def test_read_revisions_parses_timestamps_and_tag_array(load):
    line = '{"id": "V-1", "published": "soon", "lastModified": "2024-11-20", "cveTags": [{"a": 1}]}'
    revisions_df = loaded.read_revisions(load(presets.vulnerabilities, f"{line}\n[]\n"))
    assert row_multiset(revisions_df) == row_multiset(
        [
            ("V-1", None, None, utc("2024-11-20"), None, ['{"a":1}'], None, LOAD_DAY),
            (None, None, None, None, None, None, "[]", LOAD_DAY),
        ]
    )


def test_revision_outcomes_include_loaded_and_quarantined_lines(landing, warehouse):
    landing.put(
        "vulns/2024/11/23/a.json", '{"id": "V-1", "lastModified": "2024-11-20"}\n'
    )
    feed = replace(presets.vulnerabilities(landing.root), schema=REVISION_RECORD_SCHEMA)
    tables = warehouse.table("revisions"), warehouse.table("quarantine")
    ingest_with_quarantine(feed, *tables, "2024/11/23", revision_checks())
    landing.put("vulns/2024/11/24/a.json", "{}\n")
    ingest_with_quarantine(feed, *tables, "2024/11/24", revision_checks())
    outcomes_df = loaded.read_revision_outcomes(*tables).select(
        "outcome", "id", "raw_line"
    )
    assert row_multiset(outcomes_df) == row_multiset(
        [("loaded", "V-1", None), ("missing_id", None, "{}")]
    )


def test_bundle_summaries_preserve_object_order_and_nulls(load):
    table = load(
        presets.bundles, '{"id": "b", "objects": [{"id": "2"}, {}, {"id": "1"}]}'
    )
    expected = ("b", None, ["2", None, "1"], [None] * 3, [None] * 3, False, LOAD_DAY)
    assert row_multiset(loaded.read_bundle_summaries(table)) == row_multiset([expected])


def test_read_advisories_returns_single_vulnerability_as_array(load):
    content = '<bulletin><advisory id="1"><score>7</score><vuln> V-1 </vuln></advisory></bulletin>'
    advisories_df = loaded.read_advisories(load(presets.advisories, content))
    assert row_multiset(advisories_df) == row_multiset(
        [(1, None, None, 7.0, None, None, ["V-1"], LOAD_DAY)]
    )


def test_loaded_scans_join_to_loaded_services(load):
    scans_df = load(presets.scanner, '{"ip": "192.0.2.1"}\n').read()
    services_df = load(presets.services, "ip_range,name\n192.0.2.9/24,Mail\n").read()
    matches_df = scanners.match_services(
        scans_df, scanners.parse_service_networks(services_df)
    )
    assert row_multiset(matches_df) == row_multiset(
        [("192.0.2.1", 1, "192.0.2.0/24", "Mail")]
    )
