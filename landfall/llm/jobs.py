"""Jobs that run each corpus operator on a dataset directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import in_fold, read_corpus, get_tokenizer_path, word_count
from landfall.llm.decontamination import find_leaks
from landfall.llm.embeddings import find_embedding_groups
from landfall.llm.jaccard import find_jaccard_groups
from landfall.llm.language import LanguageModel
from landfall.llm.lattice import Vocabulary
from landfall.llm.licenses import known_licenses, scan_licenses
from landfall.llm.likelihood import SubwordModel
from landfall.llm.mixing import cyclic_weights, mix_sources
from landfall.llm.quality import QualityModel, document_statistics
from landfall.llm.repeats import remove_repeats
from landfall.llm.token_files import TokenSettings, read_tokens, write_tokens
from landfall.workspace import new_scratch_path, materialize

SOURCE_WEIGHTS = (5, 2, 1)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95 and keep one per group."""
    return find_embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_jaccard_groups(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    shares = mix_sources(sizes, "size", cyclic_weights(sizes, SOURCE_WEIGHTS)).shares
    return shares.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents for evaluation."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _held_out(2, 4)
    prediction = LanguageModel.train(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", held_out, prediction.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a good label, holding out a third of the labels."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    statistics = document_statistics("text").alias("statistics")
    held_out = _held_out(1, 3)
    features = materialize(docs.select("doc_id", statistics), "statistics")
    score = QualityModel.train(features, labels.filter(~held_out)).score("statistics")
    scored = features.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword model, with a 10% holdout."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _held_out(0, 10)
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    model = SubwordModel.train(docs.filter(~held_out), vocabulary)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and return a per-document summary of the files."""
    return pack_and_verify(
        read_corpus(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def pack_and_verify(docs: DataFrame, output_dir: str) -> DataFrame:
    """Tokenize documents into a new directory and read back their locations and checksums."""
    settings = TokenSettings(
        get_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True
    )
    write_tokens(docs, output_dir, settings)
    return read_tokens(docs.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(
        read_corpus(spark, data_dir, "documents"), known_licenses(spark)
    )


def _held_out(fold: int, num_folds: int) -> Column:
    return in_fold(fold, num_folds).alias("held_out")
