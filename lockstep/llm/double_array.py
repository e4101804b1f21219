"""A double-array trie of byte sequences with vectorized state transitions.

The child of state ``s`` for label ``c`` is ``base[s] + c``, provided that ``check[base[s] + c] == s``
(Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure", 1989).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lockstep.llm.batches import run_lengths, run_starts

ROOT = 0

_LABELS = 256
_FIT_WINDOW = 4 * _LABELS


@dataclass(frozen=True)
class DoubleArray:
    """A double-array trie. The first 256 slots never hold a child, so a state with base 0 is a leaf."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def build(
        cls, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[DoubleArray, np.ndarray]:
        """Return a trie of the sequences ``labels[offsets[i]:offsets[i + 1]]`` and the final state of each."""
        lengths = np.diff(offsets)
        node = np.zeros(len(lengths), np.int64)
        edges = np.empty(0, np.int64)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            new_edges, inverse = np.unique(
                node[active] * _LABELS + labels[offsets[active] + depth],
                return_inverse=True,
            )
            node[active], edges = len(edges) + 1 + inverse, np.concatenate(
                [edges, new_edges]
            )
        parent, label = np.divmod(edges, _LABELS)
        node_base = _assign_bases(parent, label)
        slot = np.append(ROOT, node_base[parent] + label)
        base = np.zeros(slot.max() + _LABELS, np.int32)
        check = np.full(slot.max() + _LABELS, -1, np.int32)
        base[slot], check[slot[1:]] = node_base, slot[parent]
        return cls(base, check), slot[node]

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target slot for each (state, label) pair and a mask of the valid transitions."""
        children = self.base[states] + labels
        return children, self.check[children] == states


def _assign_bases(parent: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Assign each node a base such that no child slots collide. The edges must be sorted.

    Branching nodes are placed first, in descending order of degree, using first fit near the end of
    the array. Single-child nodes then fill the gaps.
    """
    starts = run_starts(parent)
    degrees = run_lengths(starts, len(parent))
    node_base = np.zeros(len(parent) + 1, np.int64)
    branch_order = np.argsort(-degrees, kind="stable")[: np.count_nonzero(degrees > 1)]
    labels, first_slots = label.tolist(), []
    # Bit i of ``occupied`` is set if slot ``window_start + i`` is in use.
    occupied, window_start = 0, _LABELS
    for start, degree in zip(
        starts[branch_order].tolist(), degrees[branch_order].tolist()
    ):
        conflicts = child_mask = 0
        for child_label in labels[start : start + degree]:
            conflicts |= occupied >> (child_label - labels[start])
            child_mask |= 1 << (child_label - labels[start])
        first_fit = (~conflicts & (conflicts + 1)).bit_length() - 1
        first_slots.append(window_start + first_fit)
        occupied |= child_mask << first_fit
        shift = max(occupied.bit_length() - _FIT_WINDOW, 0)
        occupied = occupied >> shift
        window_start = window_start + shift
    node_base[parent[starts[branch_order]]] = first_slots - label[starts[branch_order]]

    unary_edges = starts[degrees == 1]
    is_free = np.arange(window_start + _FIT_WINDOW + len(unary_edges)) >= _LABELS
    is_free[node_base[parent] + label] = False
    node_base[parent[unary_edges]] = (
        np.flatnonzero(is_free)[: len(unary_edges)] - label[unary_edges]
    )
    return node_base
