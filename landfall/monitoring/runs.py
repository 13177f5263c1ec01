"""Reports on requested loads, based on the run log (`ingest_runs`).

Runs are never joined directly to their input files: a catch-up run covers most of its feed, so
that join would produce O(runs * files) rows. Instead, files are aggregated by directory, period
loads are joined on folder name, and catch-up runs use a running total ordered by period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import paths
from landfall.functions.times import seconds_between, utc_day
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import aggregate_preceding
from landfall.operators.stamping import GRAIN_BY_FORMAT
from landfall.sources.feed import FILE_TYPES
from landfall.sources.manifest import data_files
from landfall.tables.base import WRITE_MODES
from landfall.workspace import truncate_lineage

_REQUIRED_ARGUMENTS = (
    "feed",
    "table_name",
    "period_text",
    "file_type",
    "partition_format",
)
_SOURCE_KEYS = ["feed", "file_type"]


def _argument_errors() -> Column:
    has_row_tag = F.length(F.coalesce("xml_row_tag", F.lit(""))) > 0
    is_invalid_period = (
        F.col("period_text").isNotNull() & paths.period_start("period_text").isNull()
    )
    error_checks = {
        "missing_argument": F.exists(F.array(*_REQUIRED_ARGUMENTS), F.isnull),
        "bad_write_mode": ~F.col("write_mode").isin(*WRITE_MODES),
        "bad_period": F.col("catchup") & is_invalid_period,
        "bad_file_type": ~F.col("file_type").isin(*FILE_TYPES),
        "missing_row_tag": F.col("file_type").isin("xml", "xml.gz") & ~has_row_tag,
        "bad_partition_format": ~F.col("partition_format").isin(*GRAIN_BY_FORMAT),
    }
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in error_checks.items()))
    )


def check_arguments(runs: DataFrame) -> DataFrame:
    """Validate each run's arguments and list every reason the loader would reject them."""
    return runs.withColumn("problems", _argument_errors()).select(
        "run_id",
        (F.size("problems") == 0).alias("valid"),
        "problems",
        F.coalesce("write_mode", F.lit("append")).alias("effective_mode"),
    )


def get_run_outcomes(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each run's `outcome` and the number of `records` it added.

    The `outcome` is `committed` or, depending on the stage reached, `invalid`, `nothing_read` or
    `not_committed`. The last means that the batch was rejected or the run failed while writing.
    """
    commits = snapshots.groupBy("run_id").agg(
        F.lit(True).alias("committed"), F.sum("added_records").alias("records")
    )
    outcome = (
        F.when(F.col("committed"), "committed")
        .when(F.size(_argument_errors()) > 0, "invalid")
        .when(F.col("batch_columns").isNull(), "nothing_read")
        .otherwise("not_committed")
    )
    return runs.join(commits, "run_id", "left").select(
        "run_id",
        "started_at",
        "table_name",
        "period_text",
        outcome.alias("outcome"),
        "records",
    )


def _with_scope(runs: DataFrame) -> DataFrame:
    """Add each run's scope: a `folder` under its feed or, for a catch-up run, a start `period`."""
    return runs.withColumns(
        {
            "folder": F.when(~F.col("catchup"), F.col("period_text")),
            "period": F.when(F.col("catchup"), paths.period_start("period_text")),
        }
    )


def _with_suffixes(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per file and candidate `file_type` suffix, with the file's `feed`.

    A file type is a suffix of any length, so extracting one suffix per requested length turns
    an "ends with" match into an equi-join. A one-byte hash filters out most suffixes before any
    shuffle and keeps the data sent to each task small, however many types the runs request.
    """
    suffix_hash = F.hash("file_type").bitwiseAND(0xFF)
    fingerprint = F.struct(
        F.length("file_type").alias("length"), suffix_hash.alias("mark")
    )
    return (
        files.select("*", F.inline(runs.agg(F.collect_set(fingerprint)).scalar()))
        .withColumn("file_type", F.right("file_path", "length"))
        .filter(
            (F.length("file_type") == F.col("length")) & (suffix_hash == F.col("mark"))
        )
        .withColumn("feed", paths.extract_feed("file_path"))
    )


def _directory_stats_by_type(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the count and total size of data files per directory and requested file type."""
    suffix_stats = (
        _with_suffixes(data_files(manifest), runs)
        .groupBy(*_SOURCE_KEYS, paths.extract_directory("file_path").alias("directory"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    requested_stats = lookup_join(
        suffix_stats, runs.select(_SOURCE_KEYS).distinct(), _SOURCE_KEYS
    )
    return truncate_lineage(
        requested_stats.withColumn("period", paths.folder_period("directory"))
    )


def _explode_folders(directories: DataFrame) -> DataFrame:
    """Explode each directory into every feed-relative `folder` whose period load would read it."""
    return directories.withColumn(
        "folder", F.explode(paths.ancestor_paths("directory", skip=1))
    )


def dry_run(runs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report how much each run would read, with a `status` of `ready`, `skipped` or `invalid`."""
    measures = ["directories", "files", "bytes"]
    totals = [F.sum(name).alias(name) for name in measures]
    directories = _directory_stats_by_type(manifest, runs).withColumn(
        "directories", F.lit(1)
    )
    requests = _with_scope(runs)

    folder_totals = (
        _explode_folders(directories).groupBy(*_SOURCE_KEYS, "folder").agg(*totals)
    )
    catchup_window = Window.partitionBy(_SOURCE_KEYS).orderBy(F.desc("period"))
    catchup_totals = (
        directories.unionByName(
            requests.select(*_SOURCE_KEYS, "period"), allowMissingColumns=True
        )
        .dropna(subset=["period"])
        .groupBy(*_SOURCE_KEYS, "period")
        .agg(*totals)
        .withColumns({name: F.sum(name).over(catchup_window) for name in measures})
    )
    scope_totals = folder_totals.unionByName(catchup_totals, allowMissingColumns=True)

    is_missing_source = F.col("feed").isNull() | F.col("file_type").isNull()
    is_invalid = is_missing_source | (
        F.col("folder").isNull() & F.col("period").isNull()
    )
    status = (
        F.when(is_invalid, "invalid")
        .when(F.col("files").isNull(), "skipped")
        .otherwise("ready")
    )
    return lookup_join(
        requests, scope_totals, [*_SOURCE_KEYS, "folder", "period"], "left"
    ).select(
        "run_id",
        status.alias("status"),
        *(F.when(~is_invalid, F.zeroifnull(name)).alias(name) for name in measures),
    )


def find_unclaimed_files(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Find data files that no catch-up of a logged feed and type would read, from any start period.

    The `reason` is the first that applies: `unknown_feed` if no run references the feed,
    `other_type` if no run for that feed requests the file's type, or `no_period`.
    """
    files = data_files(manifest).withColumn("feed", paths.extract_feed("file_path"))
    sources = runs.select(_SOURCE_KEYS).distinct()
    known_feeds = sources.select("feed", F.lit(True).alias("is_known")).distinct()
    requested_files = lookup_join(
        _with_suffixes(files, runs), sources, _SOURCE_KEYS, "left_semi"
    )
    requested_paths = requested_files.select(
        "file_path", F.lit(True).alias("is_asked_for")
    ).distinct()
    reason = (
        F.when(F.col("is_known").isNull(), "unknown_feed")
        .when(F.col("is_asked_for").isNull(), "other_type")
        .when(paths.file_period("file_path").isNull(), "no_period")
    )
    return (
        lookup_join(
            files.join(requested_paths, "file_path", "left"),
            known_feeds,
            ["feed"],
            "left",
        )
        .select("file_path", "feed", "size_bytes", reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def _with_committed_flag(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a `committed` flag that is true for runs with at least one commit."""
    commits = snapshots.select("run_id", F.lit(True).alias("committed")).distinct()
    return runs.join(commits, "run_id", "left").fillna({"committed": False})


def find_missed_files(
    manifest: DataFrame, runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find data files that arrived after the start of every committed run that covers them."""
    committed_runs = _with_committed_flag(runs, snapshots).filter("committed")
    last_run_at = F.max("last_run_at").alias("last_run_at")
    requests = (
        _with_scope(committed_runs)
        .withColumnRenamed("started_at", "last_run_at")
        .groupBy(*_SOURCE_KEYS, "folder", "period")
        .agg(last_run_at)
    )
    directories = _directory_stats_by_type(manifest, runs).select(
        *_SOURCE_KEYS, "directory", "period"
    )

    period_load_coverage = lookup_join(
        _explode_folders(directories),
        requests.drop("period").dropna(),
        [*_SOURCE_KEYS, "folder"],
    )
    # A catch-up run has a null directory, so it sorts before the directories of its start period.
    timeline = directories.unionByName(
        requests.drop("folder"), allowMissingColumns=True
    )
    catchup_coverage = aggregate_preceding(
        timeline.dropna(subset=["period"]),
        "last_run_at",
        F.max,
        keys=_SOURCE_KEYS,
        order=["period", "directory"],
        block=utc_day("period"),
    )
    covered_directories = (
        period_load_coverage.unionByName(catchup_coverage, allowMissingColumns=True)
        .dropna(subset=["directory", "last_run_at"])
        .groupBy("directory", "file_type")
        .agg(last_run_at)
    )

    files = data_files(manifest).withColumn(
        "directory", paths.extract_directory("file_path")
    )
    return (
        lookup_join(files, covered_directories, ["directory"])
        .filter(F.endswith("file_path", "file_type"))
        .groupBy("file_path", "modified_at")
        .agg(last_run_at)
        .filter(F.col("last_run_at") < F.col("modified_at"))
        .select(
            "file_path",
            paths.extract_feed("file_path").alias("feed"),
            "last_run_at",
            seconds_between("last_run_at", "modified_at").alias("late_s"),
        )
    )


def find_unfinished_periods(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find periods that were requested but never loaded, and each table's catch-up start period.

    A period counts as loaded if a run for that period committed, or if a committed catch-up run
    covers it and started after the period was first requested.
    """
    target_keys = ["table_name", "feed"]
    target_window = Window.partitionBy(target_keys)
    requested_at = F.when(~F.col("catchup"), F.col("started_at"))
    caught_up_at = F.when(F.col("catchup") & F.col("committed"), F.col("started_at"))
    is_backfilled = F.coalesce(
        F.col("caught_up_at") > F.col("first_attempt_at"), F.lit(False)
    )
    return (
        _with_committed_flag(runs, snapshots)
        .withColumn("period", paths.period_start("period_text"))
        .dropna(subset=[*target_keys, "period"])
        .groupBy(*target_keys, "period_text", "period")
        .agg(
            F.count(requested_at).alias("attempts"),
            F.max(requested_at).alias("last_attempt_at"),
            F.min(requested_at).alias("first_attempt_at"),
            F.max(caught_up_at).alias("caught_up_at"),
            F.bool_or("committed").alias("committed"),
        )
        .withColumn(
            "caught_up_at", F.max("caught_up_at").over(target_window.orderBy("period"))
        )
        .filter((F.col("attempts") > 0) & ~F.col("committed") & ~is_backfilled)
        .withColumn("catchup_from", F.min("period").over(target_window))
        .drop("first_attempt_at", "caught_up_at", "committed")
    )
