import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.corpus import get_tokenizer_path
from landfall.llm.lattice import END_PIECE, Lattice, Vocabulary
from landfall.llm.likelihood import SubwordModel
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, split_words

TOY_VOCABULARY = Vocabulary.from_scores(
    {"a": -1, "b": -2, " a": -2.5, "ab": -2, "bab": -3, "é": -4, " ": -6}
)
PIECE_IDS = {
    piece: piece_id for piece_id, piece in enumerate(TOY_VOCABULARY.pieces) if piece
}


def iter_segmentations(suffix):
    if not suffix:
        yield []
    for length in range(1, len(suffix) + 1):
        if suffix[:length] in PIECE_IDS:
            yield from (
                [PIECE_IDS[suffix[:length]], *tail]
                for tail in iter_segmentations(suffix[length:])
            )


def run_forward_algorithm(word, log_probs):
    encoded, log_alpha = f" {word}".encode(), [0.0]
    for end in range(1, len(encoded) + 1):
        pieces = (
            (start, PIECE_IDS.get(encoded[start:end]))
            for start in range(max(end - 3, 0), end)
        )
        log_alpha.append(
            np.logaddexp.reduce([log_alpha[s] + log_probs[p] for s, p in pieces if p])
        )
    return log_alpha[-1]


@settings(max_examples=50, deadline=None, derandomize=True)
@given(st.lists(st.text("abéz", min_size=1, max_size=7), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    log_likelihoods = []
    expected_counts = np.zeros(len(TOY_VOCABULARY.pieces))
    for word in words:
        paths = list(iter_segmentations(f" {word}".encode()))
        probs = [math.exp(TOY_VOCABULARY.log_probs[path].sum()) for path in paths]
        log_likelihoods.append(math.log(sum(probs)))
        for path, prob in zip(paths, probs):
            np.add.at(expected_counts, path, 3 * prob / sum(probs))
    lattice = Lattice(pa.array(words), TOY_VOCABULARY)
    assert lattice.log_likelihoods(TOY_VOCABULARY.log_probs) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(
        TOY_VOCABULARY.log_probs, np.full(len(words), 3)
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("common_words", [0, 50, 1 << 19])
def test_scores_match_per_word_reference(spark, common_words):
    rows = [*((n, generate_text(n, 60, "abAéz")) for n in range(40)), *EDGE_CASE_ROWS]
    train_rows = [row for row in rows if row[0] not in (-906, *range(10))]
    model = SubwordModel.train(documents(spark, train_rows), TOY_VOCABULARY)
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)

    def compute_expected(doc_id, text):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        baseline = sum(
            math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        nats = (
            sum(run_forward_algorithm(w, model.log_probs) for w in split_words(text))
            + model.log_probs[END_PIECE]
        )
        return (
            doc_id,
            len(token_counts),
            sum(c > 0 for c in token_counts),
            baseline,
            nats / math.log(10),
        )

    def sort_rows(results):
        return sorted(map(tuple, results), key=lambda row: repr(row[:2]))

    actual_rows = sort_rows(model.score(documents(spark, rows), common_words).collect())
    for actual, expected in zip(
        actual_rows, sort_rows(compute_expected(*row) for row in rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=1e-9)


def test_training_favours_held_out_in_domain_text(spark):
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    train_df = documents(
        spark, [(n, generate_text(n, 300, "aeinrst")) for n in range(30)]
    )
    test_df = documents(
        spark,
        [
            (0, generate_text("x", 200, "aeinrst")),
            (1, generate_text("x", 200, "oudlmcp")),
        ],
    )

    def train_and_score(passes):
        model = SubwordModel.train(train_df, vocabulary, passes)
        return [row.score for row in sorted(model.score(test_df).collect())]

    (in_domain, out_of_domain), (in_domain_before, out_of_domain_before) = (
        train_and_score(2),
        train_and_score(0),
    )
    assert (
        in_domain > in_domain_before
        and out_of_domain < out_of_domain_before
        and in_domain > out_of_domain
    )


def test_empty_training_set_preserves_vocabulary_log_probs(spark):
    model = SubwordModel.train(documents(spark, []), TOY_VOCABULARY)
    assert model.log_probs == pytest.approx(TOY_VOCABULARY.log_probs)
    assert model.score(documents(spark, [(1, "ab")])).first()[:4] == (1, 2, 0, 0.0)
    assert model.score(documents(spark, [])).isEmpty()
