"""Lightweight metadata operations on any Hadoop file system, using the session's credentials.

These helpers never process feed records and never delete or overwrite a file.
"""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(GLOB_CHARACTER_PATTERN, r"\\\g<0>", path)


def _resolve_hadoop_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Normalize `uri` to match Spark's listings: absolute, with a scheme and no trailing slash."""
    fs, path = _resolve_hadoop_path(spark, uri)
    return fs.makeQualified(path).toString().removesuffix("/")


def encode_path(spark: SparkSession, qualified_path: str) -> str:
    """Percent-encode a qualified path to match the `_metadata` column, e.g. `%20` for a space."""
    return _resolve_hadoop_path(spark, qualified_path)[1].toUri().toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at `uri`."""
    fs, path = _resolve_hadoop_path(spark, uri)
    return fs.exists(path)


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name directly in `folder` that matches a glob, or None."""
    fs, path = _resolve_hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    if not fs.exists(path) or not (statuses := fs.listStatus(path, glob_filter)):
        return None
    # Compute the maximum in the JVM to avoid one Py4J call per entry.
    iterator_utils = getattr(
        spark._jvm, "org.apache.commons.collections4.IteratorUtils"
    )
    entries = iterator_utils.toList(iterator_utils.getIterator(statuses))
    return getattr(spark._jvm, "java.util.Collections").max(entries).getPath().getName()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in `folder`, or an empty list if it is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, uri)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(
    spark: SparkSession, folder: str, schema: str, pattern: str = "*.json"
) -> DataFrame:
    """Read the JSON files in `folder`, returning an empty DataFrame if it is missing."""
    folders = [escape_glob(folder)] if exists(spark, folder) else []
    return spark.read.json(folders, schema, pathGlobFilter=pattern)


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, uri)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, uri: str, text: str, temp_uri: str
) -> bool:
    """Write a small file atomically by writing to `temp_uri` and renaming it.

    Returns False without overwriting if `uri` already exists.
    """
    fs, path = _resolve_hadoop_path(spark, uri)
    _, temp_path = _resolve_hadoop_path(spark, temp_uri)
    write_bytes(spark, temp_uri, text.encode())
    fs.mkdirs(path.getParent())
    return not fs.exists(path) and fs.rename(temp_path, path)
