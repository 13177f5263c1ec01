"""Scratch storage that is shared by all executors and survives executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from landfall import storage
from landfall.errors import InvalidSettings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, ready for use by `DataFrame.checkpoint`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise InvalidSettings(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="landfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.removesuffix("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Like `truncate_lineage`, but store `df` as compressed Parquet to allow column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(storage.escape_glob(path))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(__package__), __package__):
            archive.writestr(name, module.read_bytes())
    uri = f"{new_scratch_path(spark, 'code')}.zip"
    storage.write_bytes(spark, uri, buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _contexts_with_package.add(spark.sparkContext)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
