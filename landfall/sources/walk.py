"""Distributed file listing for a landing area.

Spark's built-in listing is held in driver memory and skips folders whose names start with `_` or
`.`. This module lists files on the executors through Arrow, so storage credentials must be set in
the executor environment as well as in the Hadoop configuration.
"""

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.schemas import as_struct
from landfall.session import parallelism
from landfall.workspace import ship_package

# Repartition at the feed, year, month and day levels, then list each day recursively.
_DAY_DEPTH = 4
# Up to this many folders per level are listed on the driver, as they don't justify a Spark stage.
_FOLDERS_KNOWN_BEFOREHAND = 64
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = (
    "file_path string, kind string, size_bytes bigint, modified_at timestamp"
)
# `_OPENED` marks a folder whose subfolders already have entries; only its files remain to be listed.
_FILE = "file"
_FOLDER = "folder"
_OPENED = "opened"


class LandingFileSystem:
    """Landing area access for tasks. `root` is a qualified URI, and paths are relative to it."""

    def __init__(self, root: str):
        scheme, _, rest = root.partition(":")
        authority, _, path = rest.removeprefix("//").partition("/")
        uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        self._file_system, fs_root = pafs.FileSystem.from_uri(uri)
        self._base = posixpath.join(fs_root, path, "")

    def entries(self, folder: str, recursive: bool = False) -> Iterator[tuple]:
        """Yield `(path, kind, size, mtime)` per entry, or nothing if `folder` is missing or a file."""
        selector = pafs.FileSelector(
            self._base + folder, allow_not_found=True, recursive=recursive
        )
        try:
            file_infos = self._file_system.get_file_info(selector)
        except NotADirectoryError:
            return
        for info in file_infos:
            kind = _FILE if info.is_file else _FOLDER
            yield info.path.removeprefix(self._base), kind, info.size, info.mtime

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading. Gzip files are decompressed and are not seekable."""
        file = self._file_system.open_input_file(self._base + path)
        return pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file


def walk_files(
    spark: SparkSession, landing: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Return a manifest of all files under `folders`, including hidden and empty files.

    Missing folders are ignored and no files are opened. Each action on the result repeats the listing.
    """
    root = storage.qualify_uri(spark, landing)
    ship_package(spark)
    depth, seed_folders = _list_upper_levels(LandingFileSystem(root), list(folders))
    num_tasks = max(min(len(seed_folders), parallelism(spark)), 1)
    paths, kinds = (
        F.lit(list(column)).cast("array<string>")
        for column in (seed_folders, seed_folders.values())
    )
    entries = (
        spark.range(len(seed_folders), numPartitions=num_tasks)
        .select(paths[F.col("id")].alias("file_path"), kinds[F.col("id")].alias("kind"))
        .to(as_struct(_ENTRY_SCHEMA))
    )
    for _ in range(depth, _DAY_DEPTH):
        expanded = entries.mapInArrow(
            partial(_expand_folders, root=root, recursive=False), _ENTRY_SCHEMA
        )
        entries = expanded.repartition(parallelism(spark), "file_path")
    listing = entries.mapInArrow(
        partial(_expand_folders, root=root, recursive=True), _ENTRY_SCHEMA
    )
    return listing.filter(F.col("kind") == _FILE).drop("kind")


def _list_upper_levels(
    fs: LandingFileSystem, folders: list[str]
) -> tuple[int, dict[str, str]]:
    """List breadth-first up to the folder limit. Return the depth reached and each folder's kind."""
    depth = min(
        (len(folder.split("/")) if folder else 0 for folder in folders), default=0
    )
    visited = []
    while depth < _DAY_DEPTH:
        subfolders = (
            path
            for folder in folders
            for path, kind, *_ in fs.entries(folder)
            if kind != _FILE
        )
        next_level = list(islice(subfolders, _FOLDERS_KNOWN_BEFOREHAND + 1))
        if len(next_level) > _FOLDERS_KNOWN_BEFOREHAND:
            break
        depth, visited, folders = depth + 1, visited + folders, next_level
    return depth, dict.fromkeys(visited, _OPENED) | dict.fromkeys(folders, _FOLDER)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    fs = LandingFileSystem(root)
    for batch in batches:
        is_file = pc.equal(batch["kind"], _FILE)
        yield batch.filter(is_file)
        entries = (
            entry
            for folder in batch.filter(pc.invert(is_file)).to_pylist()
            for entry in fs.entries(
                folder["file_path"], recursive and folder["kind"] == _FOLDER
            )
            if folder["kind"] == _FOLDER or entry[1] == _FILE
        )
        for group in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*group))), schema=batch.schema)
