"""Score scanner IP addresses for maliciousness with a model trained on the provider's labels.

Only behavioural features are used. The address, owner and network would let the model memorise
labels, and would not generalise to addresses that the provider leaves unlabelled.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import utc_day
from landfall.learning.store import ModelStore
from landfall.workspace import truncate_lineage

# Number of hash buckets, which also caps the feature count of the most active IP address.
_NUM_HASH_FEATURES = 4096
# Higher ports are mostly chosen at random, so they are clamped to this value.
_MAX_FEATURE_PORT = 10_000
_NUM_SCORE_BINS = 10_000


def _hash_features() -> Column:
    """Return an array of hashed behavioural features for a scan record."""

    def hash_value(namespace: str, value: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(namespace), value), F.lit(_NUM_HASH_FEATURES))

    def hash_elements(namespace: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(values, lambda x: hash_value(namespace, x)), F.array()
        )

    def log2_bucket(value: Column) -> Column:
        return F.floor(F.log2(value))

    ports = F.transform(
        "raw_data.ports", lambda port: F.least(port, F.lit(_MAX_FEATURE_PORT))
    )
    scalar_features = {
        "packets": log2_bucket(F.col("packets")),
        "port count": log2_bucket(F.array_size("raw_data.ports")),
        "vulnerability count": log2_bucket(F.array_size("cve")),
        "path": F.col("raw_data.web.path"),
        "agent": F.col("raw_data.web.user_agent"),
    }
    return F.concat(
        F.array(
            *(
                hash_value(namespace, value)
                for namespace, value in scalar_features.items()
            )
        ),
        hash_elements("tag", F.col("tags")),
        hash_elements("port", ports),
    )


def build_daily_examples(scans: DataFrame) -> DataFrame:
    """Aggregate `traits` and `label` per `ip` and `day`; malicious takes precedence over benign."""
    label = F.when(
        F.col("classification").isin("benign", "malicious"), F.col("classification")
    )
    return (
        scans.dropna(subset=["ip", "seen_at"])
        .withColumn("trait", F.explode(_hash_features()))
        .groupBy("ip", utc_day("seen_at").alias("day"))
        .agg(F.max(label).alias("label"), F.collect_set("trait").alias("traits"))
    )


def score_scanners(scans: DataFrame, cutoff: date, store: ModelStore) -> DataFrame:
    """Train on labelled examples before `cutoff` and score all examples from `cutoff` onwards.

    `score` ranges from 0 to 1, and defaults to 0.5 if the training set is empty.
    """
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=4 * _NUM_HASH_FEATURES
    )
    examples = encoder.transform(truncate_lineage(build_daily_examples(scans)))
    train_df = examples.filter((F.col("day") < cutoff) & F.col("label").isNotNull())
    test_df = examples.filter(F.col("day") >= cutoff)
    if train_df.isEmpty():
        return test_df.select("ip", "day", "label", F.lit(0.5).alias("score"))

    estimator = LogisticRegression(
        labelCol="target", regParam=0.001, standardization=False, maxIter=15
    )
    target = (F.col("label") == "malicious").cast("double").alias("target")
    model = store.keep(estimator.fit(train_df.select("features", target)))
    # A model trained only on benign examples has no positive-class probability.
    score = F.zeroifnull(F.get(vector_to_array("probability"), 1)).alias("score")
    predictions = model.transform(test_df).select("ip", "day", "label", score)
    store.keep_report(evaluate_roc_auc(predictions))
    return predictions


def evaluate_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled examples per class and the ROC AUC of their binned scores."""
    score_bin = F.floor(F.col("score") * _NUM_SCORE_BINS).alias("step")
    lower_bins = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    benign_below = F.zeroifnull(F.sum("benign").over(lower_bins)) + F.col("benign") / 2
    positives = F.sum("malicious")
    negatives = F.sum("benign")
    return (
        predictions.groupBy(score_bin)
        .agg(
            *(
                F.count_if(F.col("label") == name).alias(name)
                for name in ("malicious", "benign")
            )
        )
        .withColumn("wins", F.col("malicious") * benign_below)
        .agg(
            positives.alias("malicious"),
            negatives.alias("benign"),
            F.try_divide(F.try_divide(F.sum("wins"), positives), negatives).alias(
                "area_under_roc"
            ),
        )
    )
