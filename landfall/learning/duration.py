"""Predict load durations, for setting timeouts and detecting slow runs.

A load has a fixed startup cost plus a per-record cost that depends on the format. The model is
therefore piecewise linear in log space, with knots on record count and an offset per format and
size bucket.
"""

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import as_utc
from landfall.learning.store import ModelStore
from landfall.monitoring.commits import measured_seconds
from landfall.operators.joins import lookup_join

_NUM_HASH_FEATURES = 512
_LOG10_RECORD_KNOTS = (3, 4, 5, 6)
_DEFAULT_DURATION_S = 60.0
# Clamp predictions for out-of-distribution batches to between one millisecond and one year.
_LOG_SECONDS_RANGE = (math.log(1e-3), math.log(365 * 24 * 3600))


def _build_features() -> dict[str, Column]:
    log_records = F.zeroifnull(F.log10("added_records"))
    log_columns = F.zeroifnull(F.log(F.array_size("table_columns")))
    hinge_features = {
        f"above_{knot}": F.greatest(log_records - knot, F.lit(0))
        for knot in _LOG10_RECORD_KNOTS
    }
    size_bucket = F.floor(2 * F.log10("added_records"))
    return {
        **hinge_features,
        "width_by_size": log_columns * hinge_features["above_3"],
        "type_and_size": F.concat_ws("/", "file_type", size_bucket),
        "size_unknown": F.col("added_records").isNull(),
        "write": F.col("operation"),
        "is_catchup": F.col("catchup"),
    }


def predict_durations(
    snapshots: DataFrame, runs: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Train on commits before `cutoff` and predict the duration (`predicted_s`) of later ones."""
    features = _build_features()
    run_params = runs.select("run_id", "file_type", "catchup")
    loads = lookup_join(snapshots, run_params, ["run_id"], "left")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    features_df = hasher.transform(
        loads.withColumns({**features, "elapsed_s": measured_seconds()})
    )
    is_before_cutoff = F.col("committed_at") < as_utc(cutoff)
    train_df = features_df.filter(is_before_cutoff & (F.col("elapsed_s") > 0))
    test_df = features_df.filter(~is_before_cutoff)
    if train_df.isEmpty():
        default_prediction = F.lit(_DEFAULT_DURATION_S).alias("predicted_s")
        return test_df.select("snapshot_id", "elapsed_s", default_prediction)

    estimator = LinearRegression(solver="normal", regParam=0.001, standardization=False)
    model = store.keep(
        estimator.fit(train_df.select("features", F.log("elapsed_s").alias("label")))
    )
    min_log_s, max_log_s = map(F.lit, _LOG_SECONDS_RANGE)
    predicted_s = F.exp(F.least(F.greatest("prediction", min_log_s), max_log_s)).alias(
        "predicted_s"
    )
    predictions = model.transform(test_df).select(
        "snapshot_id", "elapsed_s", predicted_s
    )

    log_error = F.abs(F.log("predicted_s") - F.log("elapsed_s"))
    store.keep_report(
        predictions.agg(
            F.count(log_error).alias("timed"), F.avg(log_error).alias("mean_log_error")
        )
    )
    return predictions
