"""Lattices of all possible segmentations of words into subword pieces.

Nodes are byte offsets within each word, which is prefixed with a space. An edge is a vocabulary
piece that matches between two offsets. Every single byte is a piece, so every word has a path.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallygate.llm.words import texts_to_bytes, concat_ranges

_NO_PIECE = -1
_ROOT = 0
# Sentinel appended to each word. It is outside the byte range, so no piece can match it.
_END_OF_WORD = 256


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces with their log probabilities and a byte-level trie."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> Vocabulary:
        """Build a normalised vocabulary from log weights. Missing bytes get the minimum weight."""
        min_score = min(scores.values())
        scores = {**{bytes([code]): min_score for code in range(256)}, **scores}
        prefixes = {piece[:size] for piece in scores for size in range(len(piece) + 1)}
        nodes = {prefix: node_id for node_id, prefix in enumerate(sorted(prefixes))}
        children = np.zeros(
            (len(nodes), _END_OF_WORD + 1), np.min_scalar_type(len(nodes))
        )
        for prefix, node in nodes.items():
            if prefix:
                children[nodes[prefix[:-1]], prefix[-1]] = node
        piece_at = np.full(len(nodes), _NO_PIECE, np.int32)
        piece_at[[nodes[piece] for piece in scores]] = np.arange(len(scores))
        weights = np.array(list(scores.values()))
        return cls(
            list(scores), weights - np.logaddexp.reduce(weights), children, piece_at
        )


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """Load the pieces of a SentencePiece model that can occur within a single word.

    Unigram model scores are log probabilities and are used as is. BPE model scores are integers
    that only rank the pieces, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    scores = np.array([model.get_score(id_) for id_ in ids])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = (model.id_to_piece(id_).replace("▁", " ").encode() for id_ in ids)
    return Vocabulary.of(
        {p: score for p, score in zip(pieces, scores) if b" " not in p[1:]}
    )


class Lattice:
    """Lattices for a batch of words, with edges sorted by start offset for vectorised passes."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        content, offsets = texts_to_bytes(words)
        sizes = np.diff(offsets)
        self._firsts = offsets[:-1] + 2 * np.arange(len(sizes))
        self._lasts = self._firsts + sizes + 1
        self._word_at = np.repeat(np.arange(len(sizes)), sizes + 2)
        symbols = np.full(len(self._word_at), _END_OF_WORD, np.int16)
        symbols[self._firsts] = ord(" ")
        symbols[concat_ranges(self._firsts + 1, sizes)] = content

        sources, targets, pieces = map(
            np.concatenate, zip(*_iter_edges(symbols, vocabulary))
        )
        depths = concat_ranges(0, sizes + 2).astype(
            np.min_scalar_type(sizes.max(initial=0) + 1)
        )[sources]
        order = np.argsort(depths, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._step_bounds = [0, *np.bincount(depths).cumsum().tolist()]

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        return self._forward(log_weights[self._pieces])[self._lasts]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts using forward-backward, weighted by ``word_counts``."""
        weights = log_weights[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        word_indices = self._word_at[self._sources]
        log_joint = log_alpha[self._sources] + weights + log_beta[self._targets]
        posteriors = np.exp(log_joint - log_alpha[self._lasts][word_indices])
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(log_weights)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = self._certain_at(self._firsts)
        for start, stop in pairwise(self._step_bounds):
            incoming_scores = log_alpha[self._sources[start:stop]] + weights[start:stop]
            np.logaddexp.at(log_alpha, self._targets[start:stop], incoming_scores)
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        log_beta = self._certain_at(self._lasts)
        for stop, start in pairwise(reversed(self._step_bounds)):
            outgoing_scores = log_beta[self._targets[start:stop]] + weights[start:stop]
            np.logaddexp.at(log_beta, self._sources[start:stop], outgoing_scores)
        return log_beta

    def _certain_at(self, nodes: np.ndarray) -> np.ndarray:
        log_probabilities = np.full(len(self._word_at), -np.inf)
        log_probabilities[nodes] = 0
        return log_probabilities


def _iter_edges(
    symbols: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, ...]]:
    """Traverse the trie from all offsets at once, yielding edges grouped by piece length."""
    sources = np.arange(len(symbols))
    nodes = np.full(len(symbols), _ROOT)
    length = 0
    while len(sources) or not length:
        nodes = vocabulary.children[nodes, symbols[sources + length]]
        length += 1
        active = np.flatnonzero(nodes != _ROOT)
        sources, nodes = sources[active], nodes[active]
        pieces = vocabulary.piece_at[nodes]
        matched = np.flatnonzero(pieces != _NO_PIECE)
        yield sources[matched], sources[matched] + length, pieces[matched]
