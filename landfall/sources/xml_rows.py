"""Extraction of XML row elements as text, parsed incrementally to support documents of any size."""

import io
from collections.abc import Iterator
from itertools import batched
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall import storage
from landfall.session import parallelism
from landfall.sources.feed import Feed
from landfall.sources.walk import LandingFileSystem

_CHARACTERS_AT_ONCE = 1 << 20
_ROWS_PER_BATCH = 1000
_MALFORMED_XML = "<"


def read_xml_row_texts(manifest: DataFrame, feed: Feed) -> DataFrame:
    """Return one `text` per outermost row element, plus a malformed marker if a file fails to parse."""
    spark = manifest.sparkSession
    root = storage.qualify_uri(spark, feed.landing)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = LandingFileSystem(root)
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        rows = (row for path in paths for row in _rows(fs, path, feed))
        for group in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch({"text": list(group)})

    files = manifest.select("file_path").repartition(parallelism(spark), "file_path")
    return files.mapInArrow(read_partition, "text string")


def _rows(fs: LandingFileSystem, path: str, feed: Feed) -> Iterator[str]:
    collector = _RowCollector(feed)
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = (
        collector.start,
        collector.end,
    )
    parser.CharacterDataHandler = collector.text
    with io.TextIOWrapper(fs.open(path), feed.encoding, errors="replace") as file:
        try:
            while chunk := file.read(_CHARACTERS_AT_ONCE):
                parser.Parse(chunk)
                yield from collector.take()
            parser.Parse("", True)
        except expat.ExpatError:
            yield _MALFORMED_XML
    yield from collector.take()


class _RowCollector:
    """Serializes parser events within row elements back to XML strings."""

    def __init__(self, feed: Feed):
        self._tag = feed.row_tag
        self._any_prefix = feed.option("ignoreNamespace", "false").lower() == "true"
        self._depth, self._parts, self._rows = 0, [], []

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if self._depth or self._tag == (
            name.rpartition(":")[2] if self._any_prefix else name
        ):
            attrs_xml = "".join(
                f" {key}={quoteattr(value)}" for key, value in attributes.items()
            )
            self._parts.append(f"<{name}{attrs_xml}>")
            self._depth += 1

    def text(self, content: str) -> None:
        if self._depth:
            self._parts.append(escape(content))

    def end(self, name: str) -> None:
        if self._depth:
            self._parts.append(f"</{name}>")
            self._depth -= 1
            if not self._depth:
                self._rows.append("".join(self._parts))
                self._parts.clear()

    def take(self) -> list[str]:
        rows, self._rows = self._rows, []
        return rows
