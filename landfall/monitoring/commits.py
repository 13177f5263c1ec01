"""Reports on commit histories: `table_snapshots`, or the `history()` of any table.

Partition-level reports exclude commits without a single load stamp, such as backfills and merges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import utc_day, utc_hour
from landfall.operators.graphs import find_roots
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import as_of_join, aggregate_preceding, latest_per_key

_COMMIT_ORDER = ["committed_at", "snapshot_id"]
_PARTITION = ["table_name", "load_stamp"]


def measured_seconds() -> Column:
    """Return `elapsed_s`, or null if the logged value is NaN or infinite."""
    return F.when(F.abs("elapsed_s") < float("inf"), F.col("elapsed_s"))


def _is_partition_overwrite() -> Column:
    """Match overwrites except empty ones, which touch no partition. A null count still matches."""
    return (F.col("operation") == "overwrite") & ~F.col("added_records").eqNullSafe(0)


def get_latest_commits(snapshots: DataFrame) -> DataFrame:
    """Return the latest commit for each table, breaking ties by highest snapshot id."""
    columns = [
        "table_name",
        "snapshot_id",
        "committed_at",
        "operation",
        "added_records",
    ]
    return latest_per_key(snapshots.select(columns), ["table_name"], _COMMIT_ORDER)


def daily_throughput(snapshots: DataFrame) -> DataFrame:
    """Aggregate commits, records and elapsed time per table and day.

    The rate only includes commits with a record count and a positive, finite duration.
    """
    seconds = measured_seconds()
    has_metrics = F.col("added_records").isNotNull() & (seconds > 0)
    rate = F.sum(F.when(has_metrics, F.col("added_records"))) / F.sum(
        F.when(has_metrics, seconds)
    )
    return snapshots.groupBy("table_name", utc_day("committed_at").alias("day")).agg(
        F.count("*").alias("commits"),
        F.sum("added_records").alias("records"),
        F.sum(seconds).alias("elapsed_s"),
        F.max(seconds).alias("slowest_s"),
        rate.alias("records_per_s"),
    )


def live_records(snapshots: DataFrame) -> DataFrame:
    """Count the expected live records and the overwritten records in each table partition."""
    commits = snapshots.dropna(subset=_PARTITION).withColumn(
        "position", F.struct(*_COMMIT_ORDER)
    )
    latest_overwrites = (
        commits.filter(_is_partition_overwrite())
        .groupBy(_PARTITION)
        .agg(F.max("position").alias("last_reset"))
    )
    is_live = F.col("last_reset").isNull() | (F.col("position") >= F.col("last_reset"))
    records = F.zeroifnull("added_records")
    return (
        lookup_join(commits, latest_overwrites, _PARTITION, "left")
        .groupBy(_PARTITION)
        .agg(
            F.count_if(is_live).alias("live_commits"),
            F.sum(F.when(is_live, records).otherwise(0)).alias("live_records"),
            F.sum(F.when(is_live, 0).otherwise(records)).alias("replaced_records"),
        )
    )


def find_overwritten_loads(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Find commits whose partition was later overwritten, each with the first such overwrite.

    Tables are partitioned by load time, so an overwrite can replace a different period from the
    one it loads. `other_period` flags those cases, which probably indicate data loss.
    """
    overwrite = F.when(
        _is_partition_overwrite(), F.struct(*_COMMIT_ORDER, "period_text")
    )
    commits = lookup_join(
        snapshots, runs.select("run_id", "period_text"), ["run_id"], "left"
    )
    with_successor = aggregate_preceding(
        commits.dropna(subset=_PARTITION).withColumn("successor", overwrite),
        "successor",
        F.min,
        keys=_PARTITION,
        order=_COMMIT_ORDER,
        block=utc_hour("committed_at"),
        descending=True,
    )
    return with_successor.filter(F.col("successor").isNotNull()).select(
        "snapshot_id",
        "table_name",
        F.col("successor.snapshot_id").alias("replaced_by"),
        F.col("added_records").alias("lost_records"),
        F.col("period_text").alias("lost_period"),
        F.col("successor.period_text").alias("new_period"),
        (F.col("period_text") != F.col("successor.period_text")).alias("other_period"),
    )


def find_duplicate_appends(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Find periods appended to a table more than once, and count the surplus records."""
    period_loads = (
        runs.filter(~F.col("catchup")).select("run_id", "feed", "period_text").dropna()
    )
    appends = snapshots.filter(F.col("operation").isin("create", "append"))
    records = F.zeroifnull("added_records")
    first_commit = F.min(F.struct(*_COMMIT_ORDER, records.alias("records")))
    return (
        appends.join(period_loads, "run_id")
        .groupBy("table_name", "feed", "period_text")
        .agg(
            F.count("*").alias("loads"),
            first_commit["snapshot_id"].alias("first_snapshot_id"),
            (F.sum(records) - first_commit["records"]).alias("surplus_records"),
            F.count_distinct("load_stamp").alias("partitions"),
        )
        .filter(F.col("loads") > 1)
    )


def build_lineage(snapshots: DataFrame) -> DataFrame:
    """Return each commit's oldest retained ancestor and the cumulative records written from it.

    `complete` is false if older commits have expired. A cyclic history produces nulls.
    """
    nodes = snapshots.select(
        F.col("snapshot_id").alias("node"),
        F.col("parent_id").alias("parent"),
        F.zeroifnull("added_records").alias("weight"),
    )
    roots = find_roots(nodes).select(
        F.col("node").alias("snapshot_id"),
        F.col("root").alias("root_id"),
        "depth",
        F.col("root_parent").isNull().alias("complete"),
        F.col("weight").alias("records_written"),
    )
    return snapshots.select("snapshot_id", "table_name").join(
        roots, "snapshot_id", "left"
    )


def _last_entry(array_column: str, name: Column) -> Column:
    """Return the last entry in `array_column` with the given name, or null if none matches."""
    return F.try_element_at(
        F.filter(array_column, lambda entry: entry["name"] == name), F.lit(-1)
    )


def _compare_columns(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each batch column by name against the table schema as of the start of the run."""
    schemas = latest_per_key(
        snapshots.select("table_name", *_COMMIT_ORDER, "table_columns"),
        ["table_name", "committed_at"],
        ["snapshot_id"],
    )
    batches = runs.select(
        "run_id", "table_name", "started_at", "batch_columns"
    ).dropna()
    with_baseline = as_of_join(
        batches,
        schemas,
        ["table_name"],
        row_time="started_at",
        fact_time="committed_at",
        strictly_before=True,
    )
    names = F.array_distinct(F.array_compact("batch_columns.name"))
    return (
        with_baseline.dropna(subset=["table_columns"])
        .withColumn("column_name", F.explode(names))
        .select(
            "run_id",
            "column_name",
            "table_name",
            _last_entry("table_columns", F.col("column_name")).alias("stored"),
            _last_entry("batch_columns", F.col("column_name"))["type"].alias(
                "batch_type"
            ),
        )
    )


def find_new_columns(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find top-level batch columns missing from the target table. Matching is case-sensitive."""
    return (
        _compare_columns(runs, snapshots)
        .filter(F.col("stored").isNull())
        .drop("stored")
    )


def find_type_changes(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find top-level columns whose type differs between a batch and its target table."""
    return (
        _compare_columns(runs, snapshots)
        .filter(F.col("stored").isNotNull())
        .withColumn("table_type", F.col("stored.type"))
        .filter(~F.col("table_type").eqNullSafe(F.col("batch_type")))
        .select("run_id", "column_name", "table_name", "table_type", "batch_type")
    )
