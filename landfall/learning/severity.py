"""Predict severity from vulnerability descriptions to help triage unscored entries."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import as_utc
from landfall.intel.vulnerabilities import current, parse_revisions
from landfall.learning.store import ModelStore
from landfall.workspace import truncate_lineage

SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]

_DEFAULT_SEVERITY = "MEDIUM"
_NUM_HASH_FEATURES = 2**14


def predict_severity(
    vuln_lines: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Train on scored entries published before `cutoff` and predict severity for the rest.

    Returns `id`, the actual `severity` (null if unscored), and the `predicted` severity.
    """
    severity = F.when(F.col("severity").isin(SEVERITIES), F.col("severity"))
    is_before_cutoff = F.coalesce(F.col("published") < as_utc(cutoff), F.lit(False))
    text = F.lower(F.coalesce("description", F.lit("")))
    entries = current(
        parse_revisions(vuln_lines, "severity", "published", "description")
    ).select(
        "id",
        severity.alias("severity"),
        (severity.isNotNull() & is_before_cutoff).alias("for_training"),
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0).alias("words"),
    )
    encoder = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    examples = encoder.transform(truncate_lineage(entries))
    train_df = examples.filter("for_training")
    test_df = examples.filter("NOT for_training")
    if train_df.isEmpty():
        return test_df.select(
            "id", "severity", F.lit(_DEFAULT_SEVERITY).alias("predicted")
        )

    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, standardization=False, maxIter=15
    )
    label_index = F.array_position(F.lit(SEVERITIES), F.col("severity")) - 1
    model = store.keep(
        estimator.fit(train_df.select("features", label_index.alias("label")))
    )
    predicted = F.get(F.lit(SEVERITIES), F.col("prediction").cast("int")).alias(
        "predicted"
    )
    predictions = model.transform(test_df).select("id", "severity", predicted)

    is_correct = (F.col("severity") == F.col("predicted")).cast("int")
    store.keep_report(
        predictions.agg(
            F.count("severity").alias("scored"), F.avg(is_correct).alias("accuracy")
        )
    )
    return predictions
