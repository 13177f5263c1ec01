"""An equi-join that lets Spark split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import named


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle. A lookup that was just grouped by `keys` would reuse that
    partitioning and prevent the split. Packing the join keys into a struct forces a separate
    shuffle. Neither side is broadcast unless Spark has measured it to be small.

    The join is null-safe. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    join_key = F.struct(*map(named, keys))
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")
