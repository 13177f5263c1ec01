"""Language identification with support for multilingual documents.

Each language has a distribution over hashed character n-grams, which gives every word a likelihood.
A document is modeled as a mixture that draws each word from one language. Expectation-maximization
(EM) estimates the mixture weights, and languages are added greedily while the log-likelihood gain
exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from landfall.errors import InvalidSettings
from landfall.functions.columns import ColumnOrName
from landfall.llm import arrays
from landfall.llm.arrays import CodePointBatch, CharClass
from landfall.llm.corpus import sanitize_utf8
from landfall.llm.distributed import map_texts, sum_over_partitions

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_BUCKET_BITS = 16
_WORD_END = 1
_POOLED_SHARE = 0.01
_EM_PASSES = 10
# Caps how much a single word can count against a language, in nats.
_MAX_LOG_LIKELIHOOD_RATIO = 12.0
_LIKELIHOODS_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 8192
_PREDICTION_SCHEMA = "struct<lang:string, score:double, mixture:array<struct<lang:string, share:double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model. `log_probs` has a row per hash bucket and a column per language."""

    languages: tuple[str, ...]
    log_probs: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, max_languages: int = 256) -> "LanguageModel":
        """Train on the n-gram counts of all (`text`, `lang`) rows with a non-null `lang`.

        `max_languages` limits the size of the broadcast model; exceeding it raises
        `InvalidSettings`. Languages whose texts contain no letters are skipped. Duplicate rows are
        counted each time, and other columns are ignored.
        """
        labeled = docs.select(sanitize_utf8("text").alias("text"), "lang").dropna(
            subset=["lang"]
        )
        label_rows = labeled.select("lang").distinct().take(max_languages + 1)
        if len(label_rows) > max_languages:
            raise InvalidSettings(
                f"the labels name more than {max_languages} languages"
            )
        labels = sorted(lang for (lang,) in label_rows)

        def count_ngrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            label_ids = pc.index_in(batch["lang"], pa.array(labels)).to_numpy()
            for chunk in arrays.slice_by_bytes(batch["text"]):
                words = _NormalizedTexts(batch["text"][chunk])
                char_labels = np.repeat(
                    label_ids[chunk], np.diff(words.word_bounds[words.text_bounds])
                )
                for span, _ in words.stretches():
                    for buckets in _hash_ngrams(words.codes[span]):
                        np.add.at(
                            acc.ravel(), buckets * len(labels) + char_labels[span], 1.0
                        )

        counts = sum_over_partitions(
            labeled, count_ngrams, (1 << _BUCKET_BITS, len(labels))
        )
        has_ngrams = counts.any(axis=0)
        lang_probs = counts[:, has_ngrams] / counts[:, has_ngrams].sum(axis=0)
        # Smooth toward the pooled distribution so rare n-grams don't favor low-resource languages.
        pooled = (lang_probs.sum(axis=1, keepdims=True) + 1 / len(lang_probs)) / (
            lang_probs.shape[1] + 1
        )
        log_probs = np.log((1 - _POOLED_SHARE) * lang_probs + _POOLED_SHARE * pooled)
        languages = tuple(
            label for label, has_data in zip(labels, has_ngrams) if has_data
        )
        return cls(languages, np.ascontiguousarray(log_probs, np.float32))

    def identify(self, text: ColumnOrName, penalty_per_word: float = 0.05) -> Column:
        """Return a struct of the primary `lang`, its `score` and the `mixture` ranked by `share`.

        For a text of n words, each additional language must improve the log-likelihood by more than
        `2 + log(n) + penalty_per_word * n`. The score is the primary language's share times its
        probability relative to the excluded languages. Ties are broken by language name in code
        point order. Null texts and texts without letters get `und` with score 0, as do all texts
        if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.Array:
            return _predict(broadcast_model.value, texts, penalty_per_word)

        slice_bytes = _LIKELIHOODS_PER_BATCH // max(len(self.languages), 1)
        return map_texts(text, predict, _PREDICTION_SCHEMA, slice_bytes)


class _NormalizedTexts:
    """Lowercased letters of a batch of texts, with an end marker after each word."""

    def __init__(self, texts: pa.Array):
        characters = CodePointBatch(texts.to_pylist())
        in_word = characters.up_to(CharClass.MARK)
        starts, ends = arrays.find_true_runs(in_word)
        codes = characters.lower()
        codes[ends], in_word[ends] = _WORD_END, True
        self.codes = codes[in_word]
        self.word_bounds = arrays.offsets(ends - starts + 1)
        self.text_bounds = np.searchsorted(starts, characters.bounds)
        is_letter = characters.up_to(CharClass.IDEOGRAPH)
        self.has_letter = np.logical_or.reduceat(is_letter, characters.bounds[:-1])

    def stretches(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield bounded batches of words as (slice of `codes`, word offsets within the slice)."""
        for start in range(0, len(self.word_bounds) - 1, _WORDS_PER_BATCH):
            bounds = self.word_bounds[start : start + _WORDS_PER_BATCH + 1]
            yield slice(bounds[0], bounds[-1]), bounds[:-1] - bounds[0]


def _hash_ngrams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the within-word n-gram ending at each position."""
    hashes = np.zeros(len(codes), np.uint32)
    context = codes
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        hashes = (hashes + context) * np.uint32(0x9E3779B1)
        yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp)
        shifted = np.roll(codes, order)
        context = (
            np.where(context == _WORD_END, context, shifted) if order > 1 else shifted
        )


def _predict(
    model: LanguageModel, texts: pa.Array, penalty_per_word: float
) -> pa.Array:
    normalized = _NormalizedTexts(texts)
    scorable = normalized.has_letter & bool(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])
    weights = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if scorable.any():
        word_counts = np.diff(normalized.text_bounds)
        word_logliks = _word_log_likelihoods(model, normalized)[
            :, np.repeat(scorable, word_counts)
        ]
        fitted_weights, scores[scorable] = _select_languages(
            word_logliks, word_counts[scorable], penalty_per_word
        )
        weights[scorable, :-1] = fitted_weights.T
    ranking = np.argsort(-weights, axis=1, kind="stable")
    sorted_weights = np.take_along_axis(weights, ranking, axis=1)
    present = sorted_weights > 0
    components = pa.StructArray.from_arrays(
        [labels.take(ranking[present]), sorted_weights[present]], ["lang", "share"]
    )
    primary_lang = labels.take(np.where(scorable, ranking[:, 0], len(model.languages)))
    mixture = arrays.to_list_array(components, arrays.offsets(present.sum(axis=1)))
    return pa.StructArray.from_arrays(
        [primary_lang, scores, mixture], ["lang", "score", "mixture"]
    )


def _word_log_likelihoods(
    model: LanguageModel, normalized: _NormalizedTexts
) -> np.ndarray:
    """Return a (language, word) matrix of log-likelihoods relative to each word's best language."""
    chunks = []
    for span, starts in normalized.stretches():
        by_order = (
            model.log_probs.take(buckets, axis=0)
            for buckets in _hash_ngrams(normalized.codes[span])
        )
        chunks.append(np.add.reduceat(sum(by_order), starts))
    by_word = np.vstack(chunks).T.copy() / _MAX_NGRAM_ORDER
    return np.maximum(by_word - by_word.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO)


def _select_languages(
    word_logliks: np.ndarray, word_counts: np.ndarray, penalty_per_word: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages and return (language, text) mixture weights and per-text scores."""
    likelihoods = np.exp(word_logliks, order="C")
    text_indices = np.arange(len(word_counts))
    monolingual_logliks = arrays.segment_sums(word_logliks, arrays.offsets(word_counts))
    weights = np.zeros(monolingual_logliks.shape)
    best_loglik = monolingual_logliks.max(axis=0)
    weights[monolingual_logliks.argmax(axis=0), text_indices] = 1
    penalty = 2 + np.log(word_counts) + penalty_per_word * word_counts

    full_weights, full_loglik = _fit_mixtures(
        likelihoods, word_counts, np.ones(monolingual_logliks.shape, bool)
    )
    active = np.ones(len(word_counts), bool)
    for _ in range(len(monolingual_logliks) - 1):
        active &= full_loglik - best_loglik > penalty
        if not active.any():
            break
        lang_mask = weights > 0
        lang_mask[
            np.where(lang_mask, -1, full_weights).argmax(axis=0), text_indices
        ] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(active, word_counts), axis=1
        )
        new_weights, new_loglik = _fit_mixtures(
            active_likelihoods, word_counts[active], lang_mask[:, active]
        )
        accepted = new_loglik - best_loglik[active] > penalty[active]
        active[text_indices[active]] = accepted
        weights[:, active], best_loglik[active] = (
            new_weights[:, accepted],
            new_loglik[accepted],
        )

    excluded_odds = np.where(
        weights > 0, 0, np.exp(monolingual_logliks - best_loglik)
    ).sum(axis=0)
    return weights, weights.max(axis=0) / (1 + excluded_odds)


def _fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized EM over all texts and return their mixture weights and log-likelihoods."""
    bounds = arrays.offsets(word_counts)
    weights = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_PASSES):
        joint = np.repeat(weights.astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        expected_counts = np.add.reduceat(joint, bounds[:-1], axis=1).astype(np.float64)
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights, arrays.segment_sums(np.log(marginal), bounds)
