"""Input file selection for a load.

Files are listed and filtered on the executors. Within a directory, a load selects either all or
none of the files of the feed's type, so only per-directory summaries are collected to the driver
and Spark's reader is given directory paths.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.errors import InvalidSettings
from landfall.functions import paths
from landfall.sources import headers
from landfall.sources.feed import Feed
from landfall.sources.manifest import data_files, in_periods, since_period
from landfall.sources.walk import walk_files

logger = logging.getLogger(__name__)

# Spark lists input paths in parallel on the executors but traverses each path's subfolders
# sequentially, so pass one path per day. This is the depth of a day folder below the feed root.
_DAY_DEPTH = 3
_MOST_HEADERS = 256


@dataclass(frozen=True)
class Selection:
    """The files selected for a load, empty by default. Locations are glob-escaped for Spark.

    Attributes:
        locations: Paths of the selected files or of folders containing them. If empty, only
            `manifest` identifies the files.
        left_out: URIs of excluded directories under `locations`.
        folders: Number of selected files per directory.
        size_bytes: Total size of the selected files.
        largest_bytes: Size of the largest selected file.
        has_glob_names: Whether any path under `locations` contains glob characters.
        by_header: File locations grouped by header, for feeds whose headers define the columns.
            Holds a single representative file if all headers match.
        manifest: DataFrame of the selected files. Evaluating it repeats the file listing.
    """

    locations: Sequence[str] = ()
    left_out: Sequence[str] = ()
    folders: Mapping[str, int] = field(default_factory=dict)
    size_bytes: int = 0
    largest_bytes: int = 0
    has_glob_names: bool = False
    by_header: Sequence[Sequence[str]] = ()
    manifest: DataFrame | None = field(default=None, compare=False)

    @property
    def files(self) -> int:
        """The number of selected files."""
        return sum(self.folders.values())

    def files_below(self, folder: str) -> int:
        """Count the selected files under `folder`, recursively."""
        prefix = f"{folder}/"
        return sum(
            count
            for path, count in self.folders.items()
            if f"{path}/".startswith(prefix)
        )


def select_files(
    spark: SparkSession, feed: Feed, period: str, catchup: bool = False
) -> Selection:
    """Select the files for `period`, including all later periods if `catchup` is set."""
    return (
        select_catchup(spark, feed, period)
        if catchup
        else select_periods(spark, feed, [period])
    )


def select_periods(
    spark: SparkSession, feed: Feed, periods: Sequence[str]
) -> Selection:
    """Select the feed's files in `periods` without duplicates, listing only those folders."""
    folders = _top_level_folders({f"{feed.name}/{period}" for period in periods})
    files = walk_files(spark, feed.landing, folders).filter(
        in_periods(feed.name, periods)
    )
    depth = len(_path_prefixes(feed.name)) + max(
        [_DAY_DEPTH, *(len(_path_prefixes(p)) for p in periods)]
    )
    return _build_selection(
        files, feed, F.lit(True), F.substring_index("directory", "/", depth)
    )


def select_catchup(
    spark: SparkSession, feed: Feed, start: str, listing: DataFrame | None = None
) -> Selection:
    """Select the feed's files from period `start` onward. `start` must be a valid day or hour.

    Any folder may contain a subfolder with a later date, so the entire feed is listed unless
    `listing` is provided.
    """
    start_period = paths.require_period(start)
    listing = listing or walk_files(spark, feed.landing, [feed.name])
    in_range = F.filter(
        paths.ancestor_paths("directory"),
        lambda f: paths.folder_period(f) >= start_period,
    )
    files = listing.filter(paths.is_under_folder("file_path", feed.name))
    return _build_selection(
        files, feed, since_period(feed.name, start), F.get(in_range, 0)
    )


def select_listed(manifest: DataFrame) -> Selection:
    """Select only the files in `manifest`, without collecting their paths to the driver."""
    directories = (
        manifest.groupBy(paths.extract_directory("file_path").alias("directory"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
        .collect()
    )
    return Selection(
        folders={row.directory: row.files for row in directories},
        size_bytes=sum(row.size_bytes for row in directories),
        largest_bytes=max((row.largest_bytes for row in directories), default=0),
        manifest=manifest,
    )


def feed_files(listing: DataFrame, feed: Feed) -> DataFrame:
    """Filter `listing` to data files of the feed's file type."""
    return data_files(listing).filter(paths.has_file_type("file_path", feed.file_type))


def resolve_locations(
    spark: SparkSession, feed: Feed, relative_paths: Collection[str]
) -> list[str]:
    """Resolve paths relative to the landing area into sorted, glob-escaped URIs."""
    root = storage.qualify_uri(spark, feed.landing)
    return [storage.escape_glob(f"{root}/{path}") for path in sorted(relative_paths)]


def get_reader_locations(feed: Feed, selection: Selection) -> list[str]:
    """Return the input paths for Spark's reader, falling back to the manifest's file paths."""
    if selection.locations or not selection.files:
        return list(selection.locations)
    paths_df = selection.manifest.select("file_path")
    return resolve_locations(
        paths_df.sparkSession, feed, [path for (path,) in paths_df.collect()]
    )


def _build_selection(
    listing: DataFrame, feed: Feed, predicate: Column, top: Column
) -> Selection:
    """Build a selection from the files that match `predicate`.

    `top` is the root folder from which Spark discovers each `directory`. It is null for
    directories that Spark will not visit, and those are never collected.
    """
    spark = listing.sparkSession
    root = storage.qualify_uri(spark, feed.landing)
    header = F.lit(None).cast("string")
    if headers.has_header_schema(feed):
        header = headers.header_digest(
            feed, root, F.when(F.col("taken"), F.col("file_path"))
        )
    files = (
        feed_files(listing, feed)
        .withColumn("directory", paths.extract_directory("file_path"))
        .withColumn("taken", predicate.eqNullSafe(True))
        .withColumn("header", header)
    )
    if logger.isEnabledFor(logging.DEBUG):
        for file in (
            files.filter("taken").select("file_path", "size_bytes").toLocalIterator()
        ):
            logger.debug("taking %s, %d bytes", *file)
    directories = _summarise(files, top)
    selected_dirs = [row for row in directories if row.taken]
    excluded_uris = (f"{root}/{row.directory}" for row in directories if not row.taken)
    return Selection(
        locations=resolve_locations(
            spark, feed, set(map(_listing_root, selected_dirs))
        ),
        left_out=[
            storage.encode_path(spark, directory) for directory in sorted(excluded_uris)
        ],
        folders={row.directory: row.files for row in selected_dirs},
        size_bytes=sum(row.size_bytes for row in selected_dirs),
        largest_bytes=max((row.largest_bytes for row in selected_dirs), default=0),
        has_glob_names=storage.escape_glob(root) != root
        or any(r.is_odd for r in directories),
        by_header=[
            resolve_locations(spark, feed, group)
            for group in _group_by_header(files, selected_dirs)
        ],
        manifest=files.filter("taken").select(listing.columns),
    )


def _summarise(files: DataFrame, top: Column) -> list[Row]:
    return (
        files.groupBy("directory", "taken")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            F.bool_or(F.col("file_path").rlike(storage.GLOB_CHARACTER_PATTERN)).alias(
                "is_odd"
            ),
            F.array_compact(F.array(F.min("header"), F.max("header"))).alias("headers"),
            F.min_by("file_path", "header").alias("example"),
        )
        .withColumn("top", top)
        .dropna(subset=["top"])
        .collect()
    )


def _group_by_header(files: DataFrame, directories: list[Row]) -> list[list[str]]:
    """Group file paths by header, returning one representative file if all headers match."""
    if len({header for row in directories for header in row.headers}) < 2:
        return [[row.example] for row in directories if row.headers][:1]
    groups = {}
    for header, path in files.select("header", "file_path").dropna().collect():
        groups.setdefault(header, []).append(path)
    if len(groups) > _MOST_HEADERS:
        raise InvalidSettings(
            f"the files have {len(groups)} different headers; declare a schema"
        )
    return sorted(groups.values(), key=min)


def _listing_root(directory: Row) -> str:
    """Return the path to list from. Spark skips `_` and `.` folders unless passed explicitly."""
    prefixes = _path_prefixes(directory.directory)
    hidden = (
        folder
        for folder in prefixes
        if folder.rpartition("/")[2].startswith(("_", "."))
    )
    return max([directory.top, *hidden], key=len)


def _top_level_folders(folders: Collection[str]) -> list[str]:
    """Return the folders that have no ancestor in `folders`."""
    return [
        path
        for path in folders
        if not any(parent in folders for parent in _path_prefixes(path)[:-1])
    ]


def _path_prefixes(folder: str) -> list[str]:
    """Return all prefixes of a path, e.g. `[a, a/b, a/b/c]` for `a/b/c`."""
    return list(accumulate(folder.split("/"), "{}/{}".format))
