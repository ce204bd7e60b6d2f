"""A unigram model over subword pieces, and the lattice of all possible word segmentations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import sentencepiece

from petalworks.llm.blocks import (
    find_equal_runs,
    sizes_to_offsets,
    positions_within_groups,
)

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A sentinel outside the byte range terminates every word, so no piece can match across words.
_WORD_END, _SYMBOLS = 256, 257


@dataclass(frozen=True)
class PieceModel:
    """A byte trie of pieces, with the natural log of each node's probability as a piece.

    Node 0 is the root. `steps` lists the transitions as `node * _SYMBOLS + byte` in ascending
    order, and transition `i` leads to node `i + 1`. Word-initial pieces start with a space.
    """

    steps: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a model from each piece's natural-log weight, normalizing weights to sum to 1."""
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        nodes = {
            p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = np.array([nodes[p[:-1]] * _SYMBOLS + p[-1] for p in nodes if p])
        log_weights = np.array([scores.get(prefix, -np.inf) for prefix in nodes])
        return cls(transitions, log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> PieceModel:
        """Load the pieces and scores from a SentencePiece model file.

        A unigram file stores log probabilities, which are used directly. A BPE file stores
        integers that only order its pieces; those are treated as ranks under Zipf's law. Every
        single byte gets at least the lowest score, so that any text can be segmented.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            processor.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for i in ids
        )
        byte_fallback = {bytes([byte]): scores.min() for byte in range(256)}
        return cls.from_scores(byte_fallback | dict(zip(pieces, scores, strict=True)))

    def blended(self, counts: np.ndarray, weight: float) -> PieceModel:
        """Interpolate the model with the normalized per-node `counts`, weighted by `weight`."""
        if not counts.any():
            return self
        mixture = (1 - weight) * np.exp(
            self.log_probabilities
        ) + weight * counts / counts.sum()
        with np.errstate(divide="ignore"):
            return replace(self, log_probabilities=np.log(mixture))


class Lattice:
    """A segmentation lattice for a batch of words, with piece matches as edges between bytes.

    A position that no edge spans lies on every segmentation, so a word's probability factorizes
    over the segments between such positions. Edges are grouped by their start offset within the
    segment. Edges in a group are independent and have distinct end states, so the forward and
    backward passes take one vectorized step per offset across all segments. Text without spaces
    therefore needs few more steps than short words do.
    """

    def __init__(self, model: PieceModel, words: Sequence[bytes]) -> None:
        word_bounds = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 2)
        padded_words = b"".join(b" " + word + b" " for word in words)
        symbols = np.frombuffer(padded_words, dtype=np.uint8).astype(np.int16)
        symbols[word_bounds[1:] - 1] = _WORD_END
        edges = _match_pieces(model, symbols)
        cuts = _find_unspanned_positions(*edges[:2], len(symbols))
        sizes = np.diff(cuts)
        offsets = positions_within_groups(sizes).astype(
            np.min_scalar_type(sizes.max())
        )[edges[0]]
        order = np.argsort(offsets, kind="stable")
        starts, ends, self._nodes = edges.take(order, axis=1)
        self._weights = model.log_probabilities[self._nodes]
        self._groups = find_equal_runs(offsets[order])
        self._model_size = len(model.log_probabilities)

        # Shift segment `i` by `i` states, so its end state is not the next segment's start state.
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)[starts]
        self._starts = starts + segment_ids
        self._ends = ends + segment_ids
        word_segments = np.flatnonzero(symbols[cuts[:-1]] != _WORD_END)
        self._firsts = cuts[word_segments] + word_segments
        self._lasts = cuts[word_segments + 1] + word_segments
        self._words = (
            np.searchsorted(word_bounds, cuts[word_segments], side="right") - 1
        )
        self._states = len(symbols) + len(sizes)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over segmentations."""
        return np.bincount(self._words, self._forward()[self._lasts])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece given `word_counts`, indexed by trie node."""
        forward = self._forward()
        backward = self._backward()
        segment_scale = np.log(word_counts)[self._words] - forward[self._lasts]
        state_scale = np.repeat(
            segment_scale, np.diff(self._firsts, append=self._states)
        )
        log_counts = (
            (forward + state_scale)[self._starts] + self._weights + backward[self._ends]
        )
        return np.bincount(self._nodes, np.exp(log_counts), minlength=self._model_size)

    def _forward(self) -> np.ndarray:
        log_alpha = np.full(self._states, -np.inf)
        log_alpha[self._firsts] = 0.0
        for group in self._groups:
            ends = self._ends[group]
            incoming = log_alpha[self._starts[group]] + self._weights[group]
            log_alpha[ends] = np.logaddexp(log_alpha[ends], incoming)
        return log_alpha

    def _backward(self) -> np.ndarray:
        log_beta = np.full(self._states, -np.inf)
        log_beta[self._lasts] = 0.0
        for group in reversed(self._groups):
            outgoing = self._weights[group] + log_beta[self._ends[group]]
            np.logaddexp.at(log_beta, self._starts[group], outgoing)
        return log_beta


def _find_unspanned_positions(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions from 0 to `length` that are not strictly inside any edge."""
    start_counts, end_counts = (
        np.bincount(x, minlength=length + 1) for x in (starts + 1, ends)
    )
    return np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)


def _match_pieces(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """Traverse the trie from all positions at once and return rows of starts, ends and nodes."""
    starts = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), dtype=np.int64)
    edges, depth = [], 0
    while len(starts):
        transitions = nodes * _SYMBOLS + symbols[starts + depth]
        indices = np.minimum(
            np.searchsorted(model.steps, transitions), len(model.steps) - 1
        )
        has_transition = model.steps[indices] == transitions
        starts = starts[has_transition]
        nodes = indices[has_transition] + 1
        depth = depth + 1
        is_piece = np.isfinite(model.log_probabilities[nodes])
        edges.append(
            np.array([starts, starts + depth, nodes], dtype=np.int32)[:, is_piece]
        )
    return np.hstack(edges)
