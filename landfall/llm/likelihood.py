"""Document scoring by marginal likelihood under a unigram subword model.

Each text is split into ASCII-lowercased words followed by an end token. A word's probability is
the sum over all its segmentations under an existing vocabulary (see `lattice`). The pieces are
fixed. Their scores serve as initial weights, which expectation-maximization (EM) then fits to the
training word counts. The same counts provide a word-level baseline model.

The word count table grows with the corpus, so only the most frequent words are broadcast. This
keeps them out of the shuffle and avoids hot keys. All other words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import arrays
from landfall.llm.corpus import sanitize_utf8
from landfall.llm.distributed import map_batches, sum_over_partitions
from landfall.llm.lattice import END_PIECE, Lattice, Vocabulary
from landfall.workspace import materialize

_END_TOKEN = ""
_SMOOTHING_COUNT = 0.1
_PRIOR_PIECE_COUNT = 1000.0
_MAX_COMMON_WORD_LENGTH = 32
_TEXT_BYTES_PER_BATCH = 1 << 23
_WORD_BYTES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SubwordModel:
    """A broadcast `Vocabulary` with fitted `log_probs` and the training word `counts`.

    `tokens`, `distinct` and `ends` are the total, distinct and end token counts from training.
    """

    vocabulary: Broadcast
    log_probs: np.ndarray
    counts: DataFrame
    tokens: int
    distinct: int
    ends: int

    @classmethod
    def train(
        cls, docs: DataFrame, vocabulary: Vocabulary, num_passes: int = 1
    ) -> "SubwordModel":
        """Train on `text`, treating null as empty. With no texts or passes, keep initial scores."""
        texts = docs.select(sanitize_utf8("text").alias("text"))
        partial_counts = map_batches(texts, _count_words, "word string, count bigint")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        is_end = F.col("word") == _END_TOKEN
        totals = counts.agg(
            F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
        )
        num_tokens, num_distinct, num_end_tokens = (
            total or 0 for total in totals.first()
        )

        word_counts = counts.filter(~is_end)
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
        log_probs = vocabulary.log_probs
        for _ in range(num_passes):
            expected_counts = _expected_piece_counts(
                word_counts, broadcast_vocab, log_probs
            )
            expected_counts[END_PIECE] = num_end_tokens
            expected_counts += _PRIOR_PIECE_COUNT * np.exp(vocabulary.log_probs)
            log_probs = np.log(expected_counts / expected_counts.sum())
        return cls(
            broadcast_vocab,
            log_probs,
            word_counts,
            num_tokens,
            num_distinct,
            num_end_tokens,
        )

    def score(self, docs: DataFrame, max_common_words: int = 1 << 19) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

        `score` is the marginal log10 probability of `text`, and `base_score` is its log10
        probability under the word-level baseline with add-0.1 smoothing. `n_known` counts the
        tokens seen in training. A null or blank text contains only the end token. Duplicate rows
        and null ids are scored normally, and extra columns are ignored. `max_common_words` limits
        the broadcast size and affects only performance.
        """
        partial_scores = materialize(
            self._score_common(docs, self._commonest(max_common_words)), "scores"
        )
        rare_scores = (
            partial_scores.select("row", F.explode("rare").alias("word"))
            .join(self.counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") / _SMOOTHING_COUNT + 1)).alias(
                    "rare_gain"
                ),
            )
        )
        oov_log_prob = math.log10(
            _SMOOTHING_COUNT / (self.tokens + _SMOOTHING_COUNT * (self.distinct + 1))
        )
        gain = F.col("gain") + F.zeroifnull("rare_gain")
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            (F.col("n_tokens") * oov_log_prob + gain).alias("base_score"),
            "score",
        )

    def _commonest(self, limit: int) -> Broadcast:
        """Broadcast up to `limit` most frequent short words with counts and log-likelihoods."""
        short_words = self.counts.filter(
            F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        bucket = F.floor(4 * F.log2("count"))
        histogram = sorted(
            short_words.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
        )
        cutoff = np.searchsorted(
            np.cumsum([num_words for _, num_words in histogram]), limit, "right"
        )
        top_words = (
            short_words.filter(bucket > histogram[cutoff][0])
            if cutoff < len(histogram)
            else short_words
        )
        vocabulary = self.vocabulary
        log_probs = self.log_probs

        def add_likelihood(batch: pa.RecordBatch) -> Iterator[list]:
            yield [
                *batch.columns,
                _word_likelihoods(batch["word"], vocabulary.value, log_probs),
            ]

        lookup = map_batches(
            top_words, add_likelihood, "word string, count bigint, likelihood double"
        )
        return self.counts.sparkSession.sparkContext.broadcast(
            lookup.toArrow().combine_chunks()
        )

    def _score_common(self, docs: DataFrame, common_words: Broadcast) -> DataFrame:
        """Compute each text's subword score, baseline gain from common tokens, and `rare` words."""
        vocabulary = self.vocabulary
        log_probs = self.log_probs
        num_end_tokens = self.ends

        def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
            for chunk in arrays.slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                words = arrays.WordBatch(pc.ascii_lower(batch["text"][chunk]))
                lookup_indices = pc.index_in(words.distinct, common_words.value["word"])
                is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)
                counts = (
                    common_words.value["count"]
                    .take(lookup_indices)
                    .fill_null(0)
                    .to_numpy()
                )
                word_logliks = (
                    common_words.value["likelihood"]
                    .take(lookup_indices)
                    .to_numpy()
                    .copy()
                )
                rare_words = words.distinct.filter(is_rare)
                word_logliks[is_rare] = _word_likelihoods(
                    rare_words, vocabulary.value, log_probs
                )
                known_count, gain, text_logliks, rare_count = (
                    arrays.segment_sums(word_values[words.indices], words.bounds)
                    for word_values in (
                        counts > 0,
                        _log_prob_gain(counts),
                        word_logliks,
                        is_rare,
                    )
                )
                rare_tokens = words.distinct.take(words.indices[is_rare[words.indices]])
                yield [
                    batch["doc_id"][chunk],
                    np.diff(words.bounds) + 1,
                    known_count + (num_end_tokens > 0),
                    gain + _log_prob_gain(num_end_tokens),
                    (text_logliks + log_probs[END_PIECE]) / math.log(10),
                    arrays.to_list_array(rare_tokens, arrays.offsets(rare_count)),
                ]

        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
        schema = """
            doc_id bigint, n_tokens bigint, known bigint, gain double, score double,
            rare array<string>
        """
        return map_batches(texts, score_batch, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )


def _log_prob_gain(counts: np.ndarray | int) -> np.ndarray:
    """Return the log10 probability ratio of a token with the given count to an unseen token."""
    return np.log10(counts / _SMOOTHING_COUNT + 1)


def _count_words(batch: pa.RecordBatch) -> Iterator[list]:
    for chunk in arrays.slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
        words = arrays.WordBatch(pc.ascii_lower(batch["text"][chunk]))
        yield [words.distinct, np.bincount(words.indices)]
    yield [[_END_TOKEN], [len(batch)]]


def _word_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    word_logliks = np.zeros(len(words))
    for chunk in arrays.slice_by_bytes(words, _WORD_BYTES_PER_BATCH):
        word_logliks[chunk] = Lattice(words[chunk], vocabulary).log_likelihoods(
            log_probs
        )
    return word_logliks


def _expected_piece_counts(
    counts: DataFrame, vocabulary: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in arrays.slice_by_bytes(batch["word"], _WORD_BYTES_PER_BATCH):
            lattice = Lattice(batch["word"][chunk], vocabulary.value)
            acc += lattice.expected_counts(log_probs, batch["count"][chunk].to_numpy())

    return sum_over_partitions(counts, accumulate_counts, log_probs.shape)
