"""A quality classifier: kernel ridge regression on document statistics, followed by calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting takes a
single pass in which each partition computes a partial sum of the normal equations. A second pass
computes a leave-one-out score for each labelled row, and isotonic regression calibrates those
scores into probabilities. All labelled rows are used, and none are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName
from landfall.llm import arrays
from landfall.llm.arrays import CodePointBatch, CharClass, WordBatch
from landfall.llm.distributed import map_texts, sum_over_partitions
from landfall.operators.joins import lookup_join
from landfall.workspace import ship_package, materialize

STATISTICS = (
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
    "doubled_characters",
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)
_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 5.0
_SCORE_BINS = np.linspace(-0.5, 1.5, 2001)
_ROWS_PER_BATCH = 2048
_SLICE_BYTES = 1 << 19
# The remaining bits of the 64-bit key hold the text's index within its slice.
_NGRAM_BITS = 43


def document_statistics(text: ColumnOrName) -> Column:
    """Compute the `STATISTICS` of the full text as an array. Null is treated as empty."""
    return map_texts(text, _compute_statistics, "array<double>", _SLICE_BYTES)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    characters = CodePointBatch(texts.to_pylist())
    words = WordBatch(texts)
    char_counts = np.diff(characters.bounds)
    word_counts = np.diff(words.bounds)
    bin_indices = (
        arrays.segment_ids(characters.bounds) * len(CharClass) + characters.kinds
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(CharClass)
    ).reshape(len(texts), -1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.indices]
    word_text_ids = arrays.segment_ids(words.bounds)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, words.bounds) / (word_counts + 1)

    matches_previous = ~arrays.run_start_mask(characters.codes)
    matches_previous[characters.bounds[:-1]] = False
    columns = [
        class_counts / char_counts[:, None],
        arrays.segment_sums(matches_previous, characters.bounds) / char_counts,
        np.log1p(word_counts),
        np.log1p(average_over_words(word_lengths)),
        np.log1p(word_counts / class_counts[:, CharClass.LINE_END]),
        average_over_words(word_lengths <= 3),
        average_over_words(
            ~arrays.run_start_mask(words.indices)
            & ~arrays.run_start_mask(word_text_ids)
        ),
        *(
            _count_repeated_ngrams(words, word_text_ids, n) / (word_counts + 1)
            for n in (1, 3)
        ),
    ]
    bounds = np.arange(len(texts) + 1) * len(STATISTICS)
    return arrays.to_list_array(np.column_stack(columns).ravel(), bounds)


def _count_repeated_ngrams(
    words: WordBatch, word_text_ids: np.ndarray, n: int
) -> np.ndarray:
    """Count the word n-grams in each text that already occurred earlier in that text."""
    hashes = arrays.window_hashes(words.indices.astype(np.uint64), n)
    ngram_text_ids = word_text_ids[: len(hashes)]
    keys = ngram_text_ids << _NGRAM_BITS | (hashes >> 64 - _NGRAM_BITS).view(np.int64)
    keys = np.sort(keys[ngram_text_ids == word_text_ids[n - 1 :]])
    return np.bincount(
        keys[~arrays.run_start_mask(keys)] >> _NGRAM_BITS,
        minlength=len(words.bounds) - 1,
    )


def _iter_matrices(statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    for chunk in arrays.slice_by_count(len(statistics), _ROWS_PER_BATCH):
        yield chunk, statistics[chunk].flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.centre) / self.spread
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with `weights`, a `base_rate` intercept and an (x, y) `calibration` curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    calibration: tuple[np.ndarray, np.ndarray]

    @classmethod
    def train(
        cls,
        doc_statistics: DataFrame,
        labels: DataFrame,
        num_frequencies: int = 256,
        bandwidth: float = 4.0,
        reg_param: float = 0.1,
    ) -> "QualityModel":
        """Train on (`doc_id`, `statistics`) rows with (`doc_id`, `quality`) labels of 0 or 1.

        Rows with a null id or no label are ignored, and multiple labels per document are averaged.
        If only one class is present, every score equals that label; with no labels, it is 0.5.
        """
        labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
        targets = labels_by_doc.agg(F.avg("quality").alias("label"))
        joined = lookup_join(
            doc_statistics.select("doc_id", "statistics"), targets, ["doc_id"]
        )
        examples = materialize(joined.drop("doc_id"), "examples")

        base_rate, means, stddevs = _moments(examples)
        frequencies = np.random.default_rng(0).standard_normal(
            (len(STATISTICS), num_frequencies)
        )
        feature_map = FourierFeatures(
            means, np.maximum(stddevs, _MIN_STDDEV), frequencies / bandwidth
        )
        weights, gram_inverse = _ridge_fit(examples, feature_map, base_rate, reg_param)
        bins = _leave_one_out_bins(
            examples, feature_map, base_rate, weights, gram_inverse
        )
        return cls(feature_map, weights, base_rate, isotonic_curve(bins))

    def score(self, statistics: ColumnOrName) -> Column:
        """Predict the probability of label 1 from a `document_statistics` column."""
        ship_package(SparkSession.active())

        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(matrix) @ self.weights
                for _, matrix in _iter_matrices(values)
            ]
            return pa.array(
                np.interp(
                    np.concatenate(raw_scores) + self.base_rate, *self.calibration
                )
            )

        # Round because the last digits depend on the order in which the partitions were summed.
        return F.round(predict_probability(statistics), 9)


def _moments(examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean label, and the mean and standard deviation of each statistic."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    aggregates = (
        F.array(*(F.zeroifnull(agg_fn(c)) for c in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    base_rate, means, stddevs = examples.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), *aggregates
    ).first()
    return base_rate, np.array(means), np.array(stddevs)


def _ridge_fit(
    examples: DataFrame,
    feature_map: FourierFeatures,
    base_rate: float,
    reg_param: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the normal equations and return the weights and the inverse regularised Gram matrix."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, statistics in _iter_matrices(batch["statistics"]):
            features = feature_map(statistics)
            labels = batch["label"][chunk].to_numpy()
            acc += features.T @ np.column_stack([features, labels - base_rate])

    num_features = 2 * feature_map.frequencies.shape[1]
    equations = sum_over_partitions(
        examples, accumulate, (num_features, num_features + 1)
    )
    # Avoid `inv`: some OpenBLAS builds hang in a threaded LU once the process has started the JVM.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + reg_param * np.eye(num_features), hermitian=True
    )
    return gram_inverse @ equations[:, -1], gram_inverse


def _leave_one_out_bins(
    examples: DataFrame,
    feature_map: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Compute each row's leave-one-out score and aggregate into bins for `isotonic_curve`."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, statistics in _iter_matrices(batch["statistics"]):
            features = feature_map(statistics)
            labels = batch["label"][chunk].to_numpy()
            leverage = (features @ gram_inverse * features).sum(axis=1)
            scores = labels - (labels - base_rate - features @ weights) / (1 - leverage)
            increments = np.column_stack([np.ones(len(labels)), scores, labels])
            np.add.at(acc, np.searchsorted(_SCORE_BINS, scores), increments)

    bins = sum_over_partitions(examples, accumulate, (len(_SCORE_BINS) + 1, 3))
    return bins[bins[:, 0] > 0]


def isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ordered (count, score sum, label sum) bins.

    Returns the mean score of each bin, and the mean label of its pool.
    """
    if not len(bins):
        return np.array([0.5]), np.array([0.5])
    pools: list[np.ndarray] = []
    for count, _, label_sum in bins:
        pool = np.array([label_sum, count, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    label_sum, counts, bins_per_pool = np.array(pools).T
    return bins[:, 1] / bins[:, 0], np.repeat(
        label_sum / counts, bins_per_pool.astype(int)
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Train on the labelled (`doc_id`, `text`) rows and keep all rows scoring at least `min_score`.

    Scores depend only on the text. Null and empty texts are scored like any other.
    """
    statistics = document_statistics("text")
    model = QualityModel.train(
        docs.select("doc_id", statistics.alias("statistics")), labels
    )
    return docs.filter(model.score(statistics) >= min_score)
