"""Compare each job that has an exact result with its SQL on sample, edge-case and empty data."""

import re

import pytest

from landfall.intel import expected as intel_sql
from landfall.intel import jobs as intel
from landfall.monitoring import expected as monitoring_sql
from landfall.monitoring import jobs as monitoring
from landfall.operators import expected as steps_sql
from landfall.operators import jobs as steps
from landfall.sources import expected as selection_sql
from landfall.sources import jobs as selection
from tests.helpers import assert_matches_sql, get_physical_plan, session_settings

EXPECTED_SQL = {
    monitoring.path_period: monitoring_sql.FILE_PERIODS,
    monitoring.select_period_files: monitoring_sql.FILES_OF_PERIODS,
    monitoring.select_catchup_directories: monitoring_sql.CATCHUP_DIRECTORIES,
    monitoring.manifest_summary: monitoring_sql.LISTING_SUMMARY,
    monitoring.missing_periods: monitoring_sql.DELIVERY_GAPS,
    monitoring.redelivered_files: monitoring_sql.REDELIVERIES,
    monitoring.feed_volume_anomalies: monitoring_sql.VOLUME_ANOMALIES,
    monitoring.validate_run_requests: monitoring_sql.ARGUMENT_PROBLEMS,
    monitoring.run_outcomes: monitoring_sql.RUN_OUTCOMES,
    monitoring.unclaimed_files: monitoring_sql.UNCLAIMED_FILES,
    monitoring.plan_run_files: monitoring_sql.DRY_RUNS,
    monitoring.missed_late_files: monitoring_sql.MISSED_FILES,
    monitoring.pending_periods: monitoring_sql.UNFINISHED_PERIODS,
    monitoring.latest_snapshot: monitoring_sql.LATEST_COMMITS,
    monitoring.load_metrics: monitoring_sql.DAILY_THROUGHPUT,
    monitoring.partition_live_records: monitoring_sql.LIVE_RECORDS,
    monitoring.overwritten_periods: monitoring_sql.OVERWRITTEN_LOADS,
    monitoring.repeated_loads: monitoring_sql.DUPLICATE_APPENDS,
    monitoring.snapshot_lineage: monitoring_sql.LINEAGE,
    monitoring.schema_new_columns: monitoring_sql.NEW_COLUMNS,
    monitoring.schema_changed_types: monitoring_sql.CHANGED_TYPES,
    monitoring.damaged_files: monitoring_sql.CORRUPT_FILES,
    monitoring.record_lateness: monitoring_sql.RECORD_LATENESS,
    monitoring.rule_loss_audit: monitoring_sql.RULE_PARSE_FAILURES,
    monitoring.json_schema_drift: monitoring_sql.SCHEMA_DRIFT,
    monitoring.feed_column_profile: monitoring_sql.COLUMN_PROFILES,
    intel.event_current_indicators: intel_sql.CURRENT_INDICATORS,
    intel.event_clusters: intel_sql.REPORT_CLUSTERS,
    intel.stix_current_objects: intel_sql.CURRENT_OBJECTS,
    intel.stix_attribution: intel_sql.NEAREST_INTRUSION_SETS,
    intel.indicator_catalog: intel_sql.INDICATOR_CATALOG,
    intel.indicator_sightings: intel_sql.SIGHTINGS,
    intel.scanner_daily_changes: intel_sql.DAILY_CHANGES,
    intel.known_service_match: intel_sql.SERVICE_MATCHES,
    intel.hits_with_reputation: intel_sql.HITS_WITH_REPUTATION,
    intel.exposure_spells: intel_sql.EXPOSURE_INTERVALS,
    intel.probed_vulnerabilities: intel_sql.PROBED_VULNERABILITIES,
    intel.vulnerability_status_history: intel_sql.STATUS_HISTORY,
    intel.upsert_vulnerabilities: intel_sql.MERGED_VULNERABILITIES,
    intel.dedupe_table_partitions: intel_sql.DUPLICATES_PER_DAY,
    selection.select_period: selection_sql.FILES_OF_PERIOD,
    selection.union_periods: selection_sql.FILES_OF_SEVERAL_PERIODS,
    selection.select_catchup: selection_sql.FILES_OF_CATCHUP,
    selection.period_directories: selection_sql.DIRECTORIES_OF_CATCHUP,
    selection.filter_file_type: selection_sql.FILES_OF_TYPE,
    steps.stamp_load_day: steps_sql.HITS_WITH_LOAD_DAY,
    steps.stamp_load_hour: steps_sql.HITS_WITH_LOAD_HOUR,
    steps.unwrap_struct: steps_sql.UNWRAPPED_REPORTS,
    steps.nested_to_json: steps_sql.REPORTS_WITH_JSON,
    steps.scalars_to_string: steps_sql.REPORTS_WITH_TEXT,
    steps.parse_date: steps_sql.REPORT_DATES,
    steps.epoch_to_timestamp: steps_sql.REPORT_TIMESTAMPS,
    steps.normalize_event_envelope: steps_sql.FLAT_REPORTS,
    steps.parse_timestamp: steps_sql.SERVICES_WITH_SCAN_TIME,
    steps.coerce_string_array: steps_sql.TAG_LISTS,
    steps.rename_nested_field: steps_sql.SCANS_WITH_RENAMED_FIELD,
    steps.apply_feed_rule: steps_sql.SCANS_AS_LOADED,
}
parametrize_jobs = pytest.mark.parametrize("job", EXPECTED_SQL)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, data_root, job):
    data_dir = str(data_root / "sf0.01")
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, EXPECTED_SQL[job])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )


@parametrize_jobs
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_data, job):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(job(spark, awkward_data), awkward_data, EXPECTED_SQL[job])


@parametrize_jobs
def test_matches_sql_on_empty_data(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), empty_data, EXPECTED_SQL[job])
