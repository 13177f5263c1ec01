"""Evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.datasets import read_dataset, read_datasets
from landfall.learning import jobs
from landfall.learning.behaviour import cluster_scanners
from landfall.learning.duration import predict_durations
from landfall.learning.reputation import score_scanners
from landfall.learning.severity import SEVERITIES
from landfall.learning.store import ModelStore
from tests.helpers import row_multiset, sorted_values, run_sql

LONG_AGO = date(2000, 1, 1)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "run"))


def test_malicious_scanners_score_higher(spark, sample, store):
    rows = jobs.learn_scanner_reputation(spark, sample, store.folder).collect()
    labels_sql = """
        SELECT ip, seen_at::DATE AS day, CASE WHEN bool_or(classification = 'malicious')
            THEN 'malicious' WHEN bool_or(classification = 'benign') THEN 'benign' END
        FROM scan_records WHERE ip IS NOT NULL AND day >= '2024-12-01' GROUP BY ALL
    """
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        run_sql(sample, labels_sql).fetchall()
    )

    malicious_scores, benign_scores = (
        np.array([r.score for r in rows if r.label == x])
        for x in ("malicious", "benign")
    )
    auc = (np.sign(malicious_scores[:, None] - benign_scores).mean() + 1) / 2
    print("AUC", auc)
    assert auc >= 0.8
    assert store.report().first().area_under_roc == pytest.approx(auc, abs=0.001)


def test_severity_model_beats_majority_class_baseline(spark, sample, store):
    rows = jobs.learn_vulnerability_severity(spark, sample, store.folder).collect()
    labeled_rows = [row for row in rows if row.severity]
    accuracy = fmean(row.severity == row.predicted for row in labeled_rows)
    baseline = max(Counter(row.severity for row in labeled_rows).values()) / len(
        labeled_rows
    )
    print("ACC", accuracy, baseline)
    assert accuracy >= baseline + 0.15
    assert store.report().first() == (len(labeled_rows), pytest.approx(accuracy))


def test_duration_model_beats_median_baseline(spark, sample, store):
    training_sql = (
        "FROM table_snapshots WHERE committed_at < '2024-11-30' AND elapsed_s > 0"
    )
    [(median,)] = run_sql(sample, f"SELECT median(elapsed_s) {training_sql}").fetchall()
    labeled_rows = (
        jobs.learn_load_duration(spark, sample, store.folder)
        .filter("elapsed_s > 0")
        .collect()
    )
    log_mae = fmean(
        abs(math.log(row.predicted_s / row.elapsed_s)) for row in labeled_rows
    )
    print(
        "ERR",
        log_mae,
        fmean(abs(math.log(median / row.elapsed_s)) for row in labeled_rows),
    )
    assert log_mae <= 0.5 * fmean(
        abs(math.log(median / row.elapsed_s)) for row in labeled_rows
    )
    assert store.report().first() == (len(labeled_rows), pytest.approx(log_mae))


def test_clusters_explain_most_port_profile_variance(spark, sample, store):
    probes = "FROM (SELECT ip, unnest(raw_data.ports) FROM scan_records) WHERE COLUMNS(*) NOT NULL"
    port_counts_by_ip = defaultdict(Counter)
    for ip, port in run_sql(sample, probes).fetchall():
        port_counts_by_ip[ip][port] += 1
    port_totals = sum(port_counts_by_ip.values(), Counter())
    top_ports = sorted(port_totals, key=lambda port: (-port_totals[port], port))[:20]

    rows = jobs.cluster_scanner_behaviour(spark, sample, store.folder).collect()
    probes = [
        (ip, port_counts.total()) for ip, port_counts in port_counts_by_ip.items()
    ]
    assert row_multiset(row[:2] for row in rows) == row_multiset(probes)
    profiles = np.array(
        [[port_counts_by_ip[r.ip][port] / r.probes for port in top_ports] for r in rows]
    )
    cluster_ids = np.array([row.cluster for row in rows])

    within_cluster_sse = 0
    for cluster_id, address_count, centroid in store.report().collect():
        members = profiles[cluster_ids == cluster_id]
        assert address_count == len(members)
        assert [centroid[port] for port in top_ports] == pytest.approx(
            members.mean(axis=0)
        )
        within_cluster_sse += len(members) * members.var(axis=0).sum()
    print("SSE", within_cluster_sse / len(profiles) / profiles.var(axis=0).sum())
    assert within_cluster_sse <= 0.5 * len(profiles) * profiles.var(axis=0).sum()


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark, store):
    rows = [("a", ([22, 23],)), ("b", ([23, 22],)), ("c", ([22, 22, 23],))]
    scans_df = spark.createDataFrame(
        rows, "ip string, raw_data struct<ports:array<bigint>>"
    )
    cluster_by_ip = dict(
        cluster_scanners(scans_df, store).select("ip", "cluster").collect()
    )
    assert cluster_by_ip["a"] == cluster_by_ip["b"] != cluster_by_ip["c"]


def test_held_out_labels_do_not_leak_into_scores(spark, awkward_data):
    scans_df = read_dataset(spark, awkward_data, "scan_records")
    training_label = F.when(F.col("seen_at") < "2024-12-01", F.col("classification"))
    scores = [
        sorted_values(score_scanners(df, date(2024, 12, 1), ModelStore(spark)), "score")
        for df in (scans_df, scans_df.withColumn("classification", training_label))
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert all(0 <= score <= 1 for score in scores[0])


def test_held_out_durations_do_not_leak_into_predictions(spark, awkward_data):
    snapshots_df, runs_df = read_datasets(
        spark, awkward_data, "table_snapshots", "ingest_runs"
    )
    training_duration = F.when(F.col("committed_at") < "2024-11-30", F.col("elapsed_s"))
    predictions = [
        sorted_values(
            predict_durations(df, runs_df, date(2024, 11, 30), ModelStore(spark)),
            "predicted_s",
        )
        for df in (
            snapshots_df,
            snapshots_df.withColumn("elapsed_s", training_duration),
        )
    ]
    assert predictions[0] == pytest.approx(predictions[1])
    assert all(0 < seconds < math.inf for seconds in predictions[0])


@pytest.mark.parametrize("label", ["benign", "malicious"])
def test_single_class_training_data_gives_constant_scores(
    spark, awkward_data, store, label
):
    scans_df = read_dataset(spark, awkward_data, "scan_records")
    single_class_df = scans_df.withColumn("classification", F.lit(label))
    scored_df = score_scanners(single_class_df, date(2024, 12, 1), store)
    assert set(sorted_values(scored_df, "score")) == {float(label == "malicious")}


def test_models_return_fallback_predictions_without_training_data(spark, awkward_data):
    def get_distinct_predictions(job, column):
        return set(sorted_values(job(spark, awkward_data, cutoff=LONG_AGO), column))

    assert get_distinct_predictions(jobs.learn_scanner_reputation, "score") == {0.5}
    assert get_distinct_predictions(
        jobs.learn_vulnerability_severity, "predicted"
    ) < set(SEVERITIES)
    assert min(get_distinct_predictions(jobs.learn_load_duration, "predicted_s")) > 0
