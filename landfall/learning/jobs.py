"""Model training jobs that read from a dataset directory; see `landfall.datasets`.

Each job saves its model and evaluation report to `model_dir`, which must be a new directory. If
omitted, it defaults to a directory under the cluster's shared working directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.datasets import read_dataset, read_datasets
from landfall.learning.behaviour import cluster_scanners
from landfall.learning.duration import predict_durations
from landfall.learning.reputation import score_scanners
from landfall.learning.severity import predict_severity
from landfall.learning.store import ModelStore


def learn_scanner_reputation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Predict a maliciousness score per IP address and day, from `cutoff` onwards."""
    scans = read_dataset(spark, data_dir, "scan_records")
    return score_scanners(scans, cutoff, ModelStore(spark, model_dir))


def learn_vulnerability_severity(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2024, 9, 1),
) -> DataFrame:
    """Predict severity for vulnerabilities that are unscored or not published before `cutoff`."""
    vuln_lines = read_dataset(spark, data_dir, "vuln_lines")
    return predict_severity(vuln_lines, cutoff, ModelStore(spark, model_dir))


def learn_load_duration(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2024, 11, 30),
) -> DataFrame:
    """Predict the expected duration of each load from `cutoff` onwards."""
    snapshots, runs = read_datasets(spark, data_dir, "table_snapshots", "ingest_runs")
    return predict_durations(snapshots, runs, cutoff, ModelStore(spark, model_dir))


def cluster_scanner_behaviour(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster IP addresses by scanned ports to infer their scanning tool family."""
    scans = read_dataset(spark, data_dir, "scan_records")
    return cluster_scanners(scans, ModelStore(spark, model_dir))
