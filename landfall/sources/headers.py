"""Hash file headers so that a batch's files can be grouped by schema.

Spark applies a single file's header to a whole batch of CSV or Avro files. To avoid this, executors
read the header or footer of every file, and files with different schemas are read separately.
"""

import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.sources.feed import TYPED_FORMATS, Feed
from landfall.sources.walk import LandingFileSystem

_AVRO_SCHEMA_KEY = b"\x16avro.schema"
_READ_BYTES = 1 << 16


def has_header_schema(feed: Feed) -> bool:
    """Return whether a feed's schema comes from its file headers."""
    return not feed.schema and feed.format in ("csv", *TYPED_FORMATS)


def header_digest(feed: Feed, root: str, path_col: Column) -> Column:
    """Return the SHA-256 digest of each file's header, or null for a null path or blank file."""

    def compute_digest(fs: LandingFileSystem, path: str | None) -> str | None:
        if path is None:
            return None
        with fs.open(path) as file:
            header = _read_header(file, feed)
        return hashlib.sha256(header).hexdigest() if header else None

    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs = LandingFileSystem(root)
        for paths in batches:
            yield pa.array(
                [compute_digest(fs, path) for path in paths.to_pylist()], pa.string()
            )

    return digests(path_col)


def _read_header(file: pa.NativeFile, feed: Feed) -> bytes:
    if feed.format == "parquet":
        return pq.read_schema(file).remove_metadata().serialize().to_pybytes()
    return (
        _read_avro_schema(file)
        if feed.format == "avro"
        else _read_first_record(file, feed).encode()
    )


def _read_avro_schema(file: pa.NativeFile) -> bytes:
    """Read the `avro.schema` header value, which is prefixed by its length as a zigzag varint."""
    buffer = b""
    while _AVRO_SCHEMA_KEY not in buffer:
        chunk = file.read(_READ_BYTES)
        buffer += chunk
        if not chunk or not buffer.startswith(b"Obj"):
            return buffer
    file.seek(buffer.index(_AVRO_SCHEMA_KEY) + len(_AVRO_SCHEMA_KEY))
    zigzag_length, shift, byte = 0, 0, 0x80
    while byte & 0x80:
        (byte,) = file.read(1)
        zigzag_length = zigzag_length | (byte & 0x7F) << shift
        shift = shift + 7
    return file.read(zigzag_length // 2)


def _read_first_record(file: pa.NativeFile, feed: Feed) -> str:
    comment, record = feed.option("comment"), ""
    is_multiline = feed.option("multiLine", "false").lower() == "true"
    for line in io.TextIOWrapper(file, feed.encoding, errors="replace"):
        if record or line.strip() and not (comment and line.startswith(comment)):
            record += line
            if not is_multiline or record.count(feed.option("quote") or '"') % 2 == 0:
                break
    return record.removesuffix("\n").partition(feed.option("lineSep") or "\r")[0]
