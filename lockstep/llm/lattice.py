"""Word probabilities under a unigram subword model, marginalized over all segmentations.

The pieces that occur in a word form a lattice over its byte positions, and the forward algorithm
sums over all paths through it in log space (Kudo, "Subword Regularization", 2018). The computation
is vectorized across words, one position at a time.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from lockstep.llm.batches import flatten_strings, sizes_to_segment_ids, concat_ranges

_WORD_BOUNDARY_MARKER = "▁"
_END_PROBABILITY = 0.001


@dataclass(frozen=True)
class PieceModel:
    """A unigram distribution over subword pieces and end of text, stored as natural-log probabilities.

    Words are encoded with a leading space. Every byte is a piece, so every word has a probability.
    ``trie`` lists the transitions ``node << 8 | byte``; the one at index ``i`` leads to node ``i + 1``.
    """

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    log_end: float
    trie: pd.Index
    piece_at: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalizing log scores.

        Pieces that cannot occur in a word are dropped; missing bytes get the lowest score.
        """
        min_score = min(scores.values(), default=0.0)
        candidates = {**{bytes([byte]): min_score for byte in range(256)}, **scores}
        vocab = {
            piece: score for piece, score in candidates.items() if _fits_in_word(piece)
        }
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocab:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        log_probs = np.array(list(vocab.values()), float)
        log_probs += math.log1p(-_END_PROBABILITY) - np.logaddexp.reduce(log_probs)
        return cls(
            tuple(vocab),
            log_probs,
            math.log(_END_PROBABILITY),
            pd.Index(list(transitions)),
            piece_at,
        )

    @classmethod
    def from_log_probabilities(
        cls, log_probs: Mapping[bytes, float], log_end: float
    ) -> PieceModel:
        """Build a model with exactly these log probabilities, which must cover another model's full vocabulary."""
        model = cls.from_scores(log_probs)
        return replace(
            model,
            log_probabilities=np.array([log_probs[piece] for piece in model.pieces]),
            log_end=log_end,
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load the vocabulary and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are negated merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(sp))
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p((-scores).argsort(kind="stable").argsort())
        pieces = (
            sp.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode() for i in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the log probability of each word, marginalized over all its segmentations."""
        lattice = _Lattice(self, words)
        return lattice.forward()[lattice.last]

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        lattice = _Lattice(self, words)
        forward = lattice.forward()
        backward = lattice.backward()
        word_ids = lattice.word[lattice.source]
        log_joint = forward[lattice.source] + lattice.weight + backward[lattice.target]
        posterior = np.exp(log_joint - forward[lattice.last][word_ids])
        return np.bincount(
            lattice.piece, posterior * counts[word_ids], len(self.pieces)
        )

    def updated(self, counts: np.ndarray, num_texts: int) -> PieceModel:
        """Return a model re-estimated from piece counts over ``num_texts`` texts, using this model as the prior."""
        prior = np.exp(np.append(self.log_probabilities, self.log_end)) * len(
            self.pieces
        )
        smoothed = np.append(counts, num_texts) + prior
        log_probs = np.log(smoothed / smoothed.sum())
        return replace(
            self, log_probabilities=log_probs[:-1], log_end=float(log_probs[-1])
        )


def _fits_in_word(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return piece == b" " or stripped.split() == [stripped]


class _Lattice:
    """A segmentation lattice over a batch of words, with a ``source`` to ``target`` edge per ``piece`` occurrence."""

    def __init__(self, model: PieceModel, words: pa.Array):
        # No piece contains a newline, so the one after each word stops trie traversal and is the word's final state.
        data, offsets = flatten_strings(
            pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"\n", b"")
        )
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self.word = sizes_to_segment_ids(np.diff(offsets))
        depth = concat_ranges(0, np.diff(offsets))
        self.depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))
        source = target = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        edges = [(source[:0],) * 3]
        while len(source):
            node = model.trie.get_indexer(node << 8 | data[target]) + 1
            active = node.nonzero()[0]
            source = source[active]
            target = target[active] + 1
            node = node[active]
            piece = model.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            edges.append((source[matched], target[matched], piece[matched]))
        self.source, self.target, self.piece = map(np.concatenate, zip(*edges))
        self.weight = model.log_probabilities[self.piece]

    def forward(self) -> np.ndarray:
        return self._sum_paths(self.first, self.source, self.target, 1)

    def backward(self) -> np.ndarray:
        return self._sum_paths(self.last, self.target, self.source, -1)

    def _sum_paths(
        self, start_states: np.ndarray, src: np.ndarray, dst: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the log-sum-exp of the weights of all paths from ``start_states`` to each state.

        Edges leaving the same depth never share a destination, so each layer can be updated at once.
        """
        log_sums = np.full(len(self.depth), -np.inf)
        log_sums[start_states] = 0.0
        depth = self.depth[src]
        layers = np.split(depth.argsort(kind="stable"), np.cumsum(np.bincount(depth)))
        for edges in layers[::direction]:
            next_states = dst[edges]
            log_sums[next_states] = np.logaddexp(
                log_sums[next_states], log_sums[src[edges]] + self.weight[edges]
            )
        return log_sums
