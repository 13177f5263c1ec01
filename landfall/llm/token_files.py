"""Write a corpus as files of bit-packed token ids (see `bitpacking`) and read it back.

The output directory holds the token files and a `manifest` table that lists them in order. Each
task attempt writes to unique file names, and only the manifest is committed. Orphaned files from a
lost executor are therefore never read, and a directory without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import storage
from landfall.errors import InvalidSettings
from landfall.llm import arrays
from landfall.llm.bitpacking import PackedFile, min_bit_width, write_packed
from landfall.llm.corpus import digest, sanitize_utf8
from landfall.llm.distributed import (
    Batches,
    map_batches,
    map_partitions,
    release_memory,
    limit_arrow_batch_size,
)
from landfall.llm.encoding import TextEncoder, WordEncoder
from landfall.llm.variants import with_variants
from landfall.session import parallelism

_TOKENS_PER_BATCH = 1 << 20
_MAX_UNSPLIT_COPIES = 64


@dataclass(frozen=True)
class TokenSettings:
    """Tokenization settings, including the `tokenizer` file path and the end-of-document token id.

    `by_word` is much faster, but is rejected for tokenizers that preserve whitespace. Blocks and
    files roll over after the first document that takes them past `block_tokens` and `file_tokens`.
    """

    tokenizer: str
    end_id: int
    by_word: bool = False
    block_tokens: int = 1 << 17
    file_tokens: int = 1 << 27


def write_tokens(docs: DataFrame, directory: str, settings: TokenSettings) -> None:
    """Tokenize every (`doc_id`, `text`) row and write it to `directory`, which must not exist yet.

    Documents are sorted by ascending id, nulls last, with ties broken by text digest. Null or
    empty text produces only the end-of-document token, and rows are not deduplicated. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, directory):
        raise InvalidSettings(f"{directory} exists already")
    definition = Path(settings.tokenizer).read_text("utf-8")
    encoder = (WordEncoder if settings.by_word else TextEncoder)(definition)
    bit_width = min_bit_width(max(encoder.vocabulary_size(), settings.end_id + 1))
    # A worker retains the broadcast encoder, including its word cache, until its next job.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    uri = _folder_uri(spark, directory)

    def write_partition(batches: Batches) -> Batches:
        file_system, path = fs.FileSystem.from_uri(uri)
        blocks = _blocks(batches, broadcast_encoder.value, settings)
        for file_idx, group in groupby(
            blocks, key=lambda block: block[0] // settings.file_tokens
        ):
            name = f"{TaskContext.get().partitionId():010}-{file_idx:06}-{uuid.uuid4().hex}.tokens"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{name}") as sink:
                n_docs, n_tokens = write_packed(
                    sink, (block[1:] for block in group), bit_width
                )
            yield pa.record_batch(
                {"file": [name], "documents": [n_docs], "tokens": [n_tokens]}
            )

    sort_keys = (F.asc_nulls_last("doc_id"), "tie", "variant")
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), digest("text").alias("tie"), "text"
    )
    sorted_docs = (
        with_variants(keyed_docs, F.col("tie"), _MAX_UNSPLIT_COPIES)
        .repartitionByRange(parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_utf8("text").alias("text"))
    )
    files = map_partitions(
        sorted_docs, write_partition, "file string, documents bigint, tokens bigint"
    )
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    with limit_arrow_batch_size(spark):
        files.withColumn("start", start).write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per `file`, with its `documents` and `tokens` counts and `start` offset."""
    return spark.read.parquet(storage.escape_glob(f"{directory}/manifest"))


def read_tokens(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per written document: `doc_id`, `start`, `n_tokens`, `ids` and `file`.

    `start` is the document's token offset in the corpus. `ids` holds little-endian 32-bit
    integers, readable with `numpy.frombuffer(ids, "<u4")`.
    """
    uri = _folder_uri(spark, directory)

    def read_files(batch: pa.RecordBatch) -> Iterator[list]:
        file_system, path = fs.FileSystem.from_uri(uri)
        for entry in batch.to_pylist():
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                for columns in _iter_document_batches(
                    PackedFile(source), entry["start"]
                ):
                    yield [*columns, [f"{uri}/{entry['file']}"] * len(columns[0])]

    files = read_manifest(spark, directory).repartitionByRange(
        parallelism(spark), "file"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary, file string"
    return map_batches(files, read_files, schema)


def _folder_uri(spark: SparkSession, directory: str) -> str:
    return storage.encode_path(spark, storage.qualify_uri(spark, directory)).replace(
        "s3a://", "s3://", 1
    )


def _blocks(
    batches: Batches, encoder: TextEncoder, settings: TokenSettings
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield encoded blocks of whole documents, each with its token offset in the task's output."""
    offset = 0
    for batch in batches:
        for chunk in arrays.slice_by_bytes(batch["text"], encoder.slice_bytes):
            ids, lengths = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, np.cumsum(lengths), settings.end_id)
            starts = arrays.offsets(lengths + 1)
            for start, end in _batch_ranges(starts, settings.block_tokens):
                tokens = ids[starts[start] : starts[end]]
                yield offset, batch["doc_id"][chunk][start:end], lengths[
                    start:end
                ] + 1, tokens
                offset += len(tokens)
            release_memory()


def _batch_ranges(
    starts: np.ndarray, tokens_per_batch: int
) -> Iterator[tuple[int, int]]:
    batch_starts = np.flatnonzero(
        arrays.run_start_mask(starts[:-1] // tokens_per_batch)
    ).tolist()
    return zip(batch_starts, [*batch_starts[1:], len(starts) - 1])


def _iter_document_batches(packed: PackedFile, offset: int) -> Iterator[list]:
    for start, end in _batch_ranges(packed.starts, _TOKENS_PER_BATCH):
        starts = packed.starts[start : end + 1]
        ids = packed.tokens(int(starts[0]), int(starts[-1]))
        buffers = [
            None,
            pa.py_buffer((starts - starts[0]) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), end - start, buffers)
        yield [
            packed.doc_ids[start:end],
            offset + starts[:-1],
            np.diff(starts),
            binary_ids,
        ]
