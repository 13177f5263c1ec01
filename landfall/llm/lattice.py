"""Subword lattices for summing over all segmentations of a word in log space."""

from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from landfall.llm import arrays

END_PIECE = 0


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as UTF-8 bytes, with their natural-log probabilities.

    A leading space marks the start of a word. The first piece is the empty end-of-text token.
    Every single byte is also a piece, so any word can be segmented.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> "Vocabulary":
        """Normalize unigram scores, adding missing end and byte pieces with the minimum score."""
        fallback = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(256))], min(scores.values())
        )
        encoded = {
            piece.encode(): score
            for piece, score in scores.items()
            if " " not in piece[1:]
        }
        values = np.array(list((fallback | encoded).values()), np.float64)
        return cls(tuple(fallback | encoded), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model. Scores that are merge ranks are converted by Zipf's law."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.minimum(np.abs(scores), len(scores)))
        pieces = (model.id_to_piece(i).replace("▁", " ") for i in ids)
        return cls.from_scores(dict(zip(pieces, scores)))

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie transitions (`node * 256 + byte`; entry n leads to node n) and piece ids by node."""
        transitions, piece_ids = {-1: 0}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            piece_ids[node] = piece_id
        return pd.Index(list(transitions)), np.array(
            [piece_ids.get(node, -1) for node in range(len(transitions))]
        )


class Lattice:
    """Segmentation lattice of words: a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        buffer = np.frombuffer(b" ".join([b"", *word_bytes, b""]), np.uint8)
        bounds = arrays.offsets(pc.binary_length(words).to_numpy() + 1)
        transitions, piece_by_node = vocabulary.trie
        starts = np.arange(bounds[-1])
        nodes = np.zeros(bounds[-1], np.int64)
        edges = []
        for length in count(1):
            nodes = transitions.get_indexer(nodes * 256 + buffer[starts + length - 1])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if not len(starts):
                break
            piece_ids = piece_by_node[nodes]
            is_terminal = piece_ids >= 0
            edges.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    piece_ids[is_terminal],
                )
            )
        starts, ends, self._pieces = map(np.concatenate, zip(*edges))
        self._word = arrays.segment_ids(bounds)[starts]
        self._tails, self._heads = starts + self._word, ends + self._word
        self._firsts, self._lasts = (
            offsets + np.arange(len(words)) for offsets in (bounds[:-1], bounds[1:])
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural-log probability, marginalized over all segmentations."""
        return self._sweep(self._firsts, self._tails, self._heads, log_probs)[
            self._lasts
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        forward = self._sweep(self._firsts, self._tails, self._heads, log_probs)
        backward = self._sweep(self._lasts, self._heads, self._tails, log_probs)
        edge_scores = (
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        edge_counts = np.exp(
            edge_scores + (np.log(word_counts) - forward[self._lasts])[self._word]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp all paths from each word's origin, advancing all words one byte at a time."""
        distance = np.abs(sources - origins[self._word])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = log_probs[self._pieces[order]]
        node_scores = np.full(self._lasts[-1] + 1, -np.inf)
        node_scores[origins] = 0
        for start, end in pairwise(arrays.offsets(np.bincount(distance)).tolist()):
            next_nodes = targets[start:end]
            incoming_scores = node_scores[sources[start:end]] + weights[start:end]
            node_scores[next_nodes] = np.logaddexp(
                node_scores[next_nodes], incoming_scores
            )
        return node_scores
