"""Salt rows that share an id, so that a sort or shuffle can spread them across partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup_join
from landfall.operators.ordered import aggregate_preceding
from landfall.workspace import materialize

_BLOCK_BITS = 12


def with_variants(df: DataFrame, content: Column, skew_threshold: int = 1) -> DataFrame:
    """Add `variant`, a hash salt that distinguishes rows sharing a `doc_id`, even exact duplicates.

    It is null for ids with at most `skew_threshold` rows; null ids form one group. Duplicates are
    numbered, so each `content` gets the same variants regardless of input partitioning.
    """
    counts = df.groupBy("doc_id").count()
    skewed_ids = materialize(
        counts.filter(F.col("count") > skew_threshold).select("doc_id"), "ids"
    )
    df = df.withColumn("variant", F.lit(None).cast("bigint"))
    if skewed_ids.isEmpty():
        return df
    # Materialize the row ids, because a retried task might assign them in a different order.
    row_id = F.monotonically_increasing_id()
    skewed_df = lookup_join(df, skewed_ids, ["doc_id"], "left_semi").withColumns(
        {
            "_content": F.xxhash64("doc_id", content),
            "_serial": row_id,
            "_copy": F.lit(1),
        }
    )
    salted_df = aggregate_preceding(
        materialize(skewed_df, "variants"),
        "_copy",
        F.sum,
        keys=["_content"],
        order=["_serial"],
        block=F.shiftright("_serial", _BLOCK_BITS),
    ).withColumn("variant", F.xxhash64("_content", "_copy"))
    return lookup_join(df, skewed_ids, ["doc_id"], "left_anti").union(
        salted_df.select(df.columns)
    )
