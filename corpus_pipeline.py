"""Build training files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output. All but the last return rows of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.corpus import read_corpus, word_count
from landfall.llm.decontamination import drop_leaks
from landfall.llm.jaccard import drop_near_duplicates
from landfall.llm.jobs import SOURCE_WEIGHTS, pack_and_verify
from landfall.llm.mixing import cyclic_weights, mix_sources
from landfall.llm.quality import filter_by_quality
from landfall.workspace import new_scratch_path, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels`. Keep all if there are no labels."""
    return filter_by_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice by source weight. Documents with no words are dropped."""
    return mix_sources(
        docs, word_count("text"), cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared storage and return each row's location, including duplicates."""
    return pack_and_verify(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("packed_tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` dataset in `sf_dir`, materializing each stage's output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
