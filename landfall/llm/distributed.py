"""Distributed processing helpers shared by the corpus operators."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.columns import ColumnOrName
from landfall.llm.arrays import slice_by_bytes, slice_by_count
from landfall.llm.corpus import sanitize_utf8
from landfall.operators.joins import lookup_join
from landfall.schemas import as_struct
from landfall.session import default_setting
from landfall.workspace import ship_package

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES = 8 << 20
_VALUES_PER_CHUNK = 1 << 14
_MAX_BLOOM_FILTER_WORDS = 1 << 19


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size, since both the JVM and Python buffer each batch."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _MAX_BATCH_BYTES
    )


def release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with this package shipped to the workers, releasing memory afterwards."""
    ship_package(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. Each list of columns it yields becomes an output batch."""
    arrow_schema = to_arrow_schema(as_struct(schema))

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(columns, schema=arrow_schema)

    return map_partitions(df, apply, schema)


def map_texts(
    text_col: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply `func` to whole texts in slices of `slice_bytes`, treating nulls as empty strings."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        release_memory()
        return pa.concat_arrays(results)

    return apply(sanitize_utf8(text_col))


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape array, updated in place by `accumulate(acc, batch)`.

    Each partition computes a partial sum. These are shuffled and added up chunk by chunk, so the
    driver collects only one array regardless of the number of partitions.
    """
    schema = "start bigint, chunk binary"

    def compute_partial_sums(batches: Batches) -> Batches:
        acc = np.zeros(shape)
        for batch in batches:
            accumulate(acc, batch)
        for chunk_slice in slice_by_count(acc.size, _VALUES_PER_CHUNK):
            if (chunk := acc.ravel()[chunk_slice]).any():
                yield pa.record_batch(
                    {"start": [chunk_slice.start], "chunk": [chunk.tobytes()]}
                )

    def merge_partial_sums(batches: Batches) -> Batches:
        chunks = defaultdict(float)
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                chunks[start] += np.frombuffer(chunk.as_buffer())
        for start, chunk in chunks.items():
            yield pa.record_batch({"start": [start], "chunk": [chunk.tobytes()]})

    partial_sums = map_partitions(df, compute_partial_sums, schema).repartition("start")
    result = np.zeros(shape)
    for start, chunk in map_partitions(
        partial_sums, merge_partial_sums, schema
    ).collect():
        result.ravel()[start : start + _VALUES_PER_CHUNK] = np.frombuffer(chunk)
    return result


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches in `lookup` and definite non-matches.

    The keys are broadcast as a Bloom filter of at most `_MAX_BLOOM_FILTER_WORDS` 64-bit words.
    Beyond roughly ten million keys the filter saturates and most rows pass, which hurts
    performance but not correctness.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 12) % _MAX_BLOOM_FILTER_WORDS
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(bits, F.lit(64)).cast("int")
        )
        for bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(may_match).select(df.columns), joined.where(~may_match).select(
        df.columns
    )


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an `inner` or `left` join, shuffling only the rows that pass a Bloom filter.

    `lookup` is read twice, so it should be materialized.
    """
    candidates, unmatched = split_by_bloom_filter(df, lookup, key)
    joined = lookup_join(candidates, lookup, [key], how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
