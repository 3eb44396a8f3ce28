"""Subword segmentation lattices and the forward-backward algorithm over their paths.

Nodes are byte boundaries, and each edge is a vocabulary piece matching the bytes between its
nodes. The recursions run in log space, one depth at a time, vectorized across many words.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from terrace.llm.words import concat_ranges, to_utf8_buffers

_SENTINEL_BYTE = 256
_TRIE_FANOUT = 257
_RAREST = 1e-9


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their probabilities and a trie. A space marks a word start.

    A trie transition is encoded as ``node * 257 + byte``. Transition ``n`` in the sorted ``steps``
    leads to node ``targets[n]`` and completes piece ``completed[n]``, or no piece if that is -1.
    """

    pieces: list[bytes]
    probabilities: np.ndarray
    steps: np.ndarray
    targets: np.ndarray
    completed: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from relative piece weights, with byte fallback to cover any text."""
        weights = {bytes([byte]): _RAREST for byte in range(256)} | weights
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        prefixes = sorted(
            {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        trie = sorted(
            (
                nodes[prefix[:-1]] * _TRIE_FANOUT + prefix[-1],
                nodes[prefix],
                piece_ids.get(prefix, -1),
            )
            for prefix in prefixes[1:]
        )
        raw_weights = np.array(list(weights.values()))
        return cls(
            list(weights),
            raw_weights / raw_weights.sum(),
            *np.array(trie, np.int32).T.copy()
        )

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a vocabulary from the pieces and scores of a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = [
            model.id_to_piece(piece_id).replace("▁", " ") for piece_id in piece_ids
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if (scores == scores.round()).all():
            # Single characters come after all merges, but are ranked by frequency among themselves.
            raw_weights = np.zeros(len(pieces))
            is_single_char = np.array([len(p) == 1 for p in pieces])
            for mask in (is_single_char, ~is_single_char):
                ranks = np.argsort(np.argsort(-scores[mask], kind="stable"))
                raw_weights[mask] = 1 / (ranks + 10)
        else:
            raw_weights = np.exp(scores)
        weights = defaultdict(float)
        for piece, weight in zip(pieces, raw_weights):
            weights[piece.encode()] += max(weight, _RAREST)
        return cls.of(weights)


class Lattice:
    """Segmentation lattices for a batch of ``words``, each prefixed with a space."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        offsets, data = to_utf8_buffers(words)
        self._nodes = np.diff(offsets) + 2
        self._first = offsets[:-1] + 2 * np.arange(len(words))
        self._last = self._first + self._nodes - 1
        word_bytes = np.full(self._nodes.sum(), _SENTINEL_BYTE, np.int32)
        word_bytes[self._first] = ord(" ")
        word_bytes[concat_ranges(self._first + 1, self._nodes - 2)] = np.frombuffer(
            data, np.uint8
        )

        starts, ends, piece_ids = _find_edges(word_bytes, vocabulary)
        depths = concat_ranges(np.zeros_like(self._nodes), self._nodes)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._layers = np.concatenate([[0], np.cumsum(np.bincount(depths))])

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._last]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        weights = log_probabilities[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        log_alpha -= np.repeat(log_alpha[self._last], self._nodes)
        posteriors = np.exp(log_alpha[self._starts] + weights + log_beta[self._ends])
        expected_counts = posteriors * np.repeat(word_counts, self._nodes)[self._starts]
        return np.bincount(self._pieces, expected_counts, len(log_probabilities))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self._nodes.sum(), -np.inf)
        log_alpha[self._first] = 0
        for low, high in pairwise(self._layers):
            # Edges starting at the same depth have distinct end nodes.
            starts = self._starts[low:high]
            ends = self._ends[low:high]
            log_alpha[ends] = np.logaddexp(
                log_alpha[ends], log_alpha[starts] + weights[low:high]
            )
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        log_beta = np.full(self._nodes.sum(), -np.inf)
        log_beta[self._last] = 0
        for high, low in pairwise(self._layers[::-1]):
            starts = self._starts[low:high]
            ends = self._ends[low:high]
            np.logaddexp.at(log_beta, starts, log_beta[ends] + weights[low:high])
        return log_beta


def _find_edges(word_bytes: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return each matching piece's start, end and ID by traversing the trie from every offset."""
    starts = np.flatnonzero(word_bytes != _SENTINEL_BYTE)
    nodes, edges = np.zeros(len(starts), np.int32), []
    while len(starts):
        transitions = nodes * _TRIE_FANOUT + word_bytes[starts + len(edges)]
        indices = np.searchsorted(vocabulary.steps[:-1], transitions)
        has_transition = vocabulary.steps[indices] == transitions
        starts = starts[has_transition]
        indices = indices[has_transition]
        nodes = vocabulary.targets[indices]
        piece_ids = vocabulary.completed[indices]
        is_piece = piece_ids >= 0
        edges.append(
            (starts[is_piece], starts[is_piece] + len(edges) + 1, piece_ids[is_piece])
        )
    return [np.concatenate(arrays) for arrays in zip(*edges)]
