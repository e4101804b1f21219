"""A bidirectional FM-index over a word list, for finding words within one edit of each other.

The words are concatenated with delimiters. A pattern is represented by two suffix array intervals, one in
that text and one in its reverse, and can be extended by a symbol in either direction (Lam et al., "High
Throughput Short Read Alignment via Bi-directional BWT", 2009). A search scheme starts in the middle of a
word, matches one side exactly up to its delimiter, and then reverses direction to match the other side
allowing one error (Kucherov, Salikhov and Tsur, "Approximate String Matching Using a Bidirectional
Index", 2014). The search is vectorized with NumPy across all query words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lockstep.llm.batches import sizes_to_offsets, concat_ranges, run_starts

LEFT, RIGHT = -1, 1

_DELIMITER = 0
# Row indices of a partial-match array: query index, next text position, and the two intervals' size and starts.
_SEARCH, _CURSOR, _SIZE, _FORWARD, _BACKWARD = range(5)


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the cyclic rotations of ``text`` by their first ``depth`` symbols, using prefix doubling."""
    rank, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if rank.max() >= 1 << 31:
            distinct, rank = np.unique(rank, return_inverse=True)
            if len(distinct) == len(text):
                break
        rank = rank * (rank.max() + 1) + np.roll(rank, -prefix_length)
        prefix_length = 2 * prefix_length
    return rank.argsort()


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a text, stored as a wavelet matrix."""

    def __init__(self, text: np.ndarray, order: np.ndarray):
        symbols, self._levels = text[order - 1], []
        for shift in reversed(range(int(text.max()).bit_length())):
            is_zero = (symbols >> shift) & 1 == 0
            self._levels.append((shift, sizes_to_offsets(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        starts = run_starts(symbols)
        self._to_rank = sizes_to_offsets(np.bincount(symbols))
        self._to_rank[symbols[starts]] -= starts

    def prepend(
        self, start: np.ndarray, size: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend ``symbol`` to each pattern with one backward-search step.

        Return the new interval's start and size, and the number of occurrences preceded by a smaller symbol.
        """
        num_smaller = np.zeros_like(size)
        for shift, zeros in self._levels:
            before = zeros[start]
            is_one = (symbol >> shift) & 1 == 1
            within = zeros[start + size] - before
            num_smaller += within * is_one
            start = np.where(is_one, zeros[-1] + start - before, before)
            size = np.where(is_one, size - within, within)
        return start + self._to_rank[symbol], size, num_smaller

    def preceding(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and symbol for each distinct symbol that precedes a pattern in the text."""
        nodes = np.stack([np.arange(len(start)), np.zeros_like(start), start, size])
        for shift, zeros in self._levels:
            pattern, symbol, start, size = nodes
            before = zeros[start]
            within = zeros[start + size] - before
            ones = [
                pattern,
                symbol | 1 << shift,
                zeros[-1] + start - before,
                size - within,
            ]
            nodes = np.hstack([[pattern, symbol, before, within], ones])
            nodes = nodes[:, nodes[3] > 0]
        return nodes[0], nodes[1]


class WordIndex:
    """A bidirectional FM-index over distinct, non-empty words."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = sizes_to_offsets(self.lengths + 1) + 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._text = np.full(self._starts[-1], _DELIMITER, np.int32)
        self._text[concat_ranges(self._starts[:-1], self.lengths)] = np.cumsum(
            np.bincount(code_points) > 0
        )[code_points]
        # The longest possible pattern is a word plus one inserted character and both delimiters.
        depth = self.lengths.max() + 3
        reversed_text = self._text[::-1]
        order = _sort_rotations(self._text, depth)
        self._word_at_rank = self._starts.searchsorted(order[: len(self._starts)] + 1)
        self._sides = {
            LEFT: (_BurrowsWheelerTransform(self._text, order), _FORWARD, _BACKWARD),
            RIGHT: (
                _BurrowsWheelerTransform(
                    reversed_text, _sort_rotations(reversed_text, depth)
                ),
                _BACKWARD,
                _FORWARD,
            ),
        }

    def neighbours(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of ``words`` with the indexed words that are one substitution or insertion away.

        A pair is returned only if its first mismatch is at a position in ``[low, high)``, so searches
        over disjoint ranges never return the same pair twice.
        """
        pairs = []
        match_prefix_first = low >= self.lengths[words] - high
        for direction, mask in (
            (RIGHT, match_prefix_first),
            (LEFT, ~match_prefix_first),
        ):
            start = self._starts[words[mask]]
            matches = self._search(start + low[mask], start + high[mask], direction)
            pairs.append(
                [words[mask][matches[_SEARCH]], self._word_at_rank[matches[_FORWARD]]]
            )
        return tuple(np.hstack(pairs))

    def _search(self, low: np.ndarray, high: np.ndarray, direction: int) -> np.ndarray:
        """Match exactly on the side opposite ``direction``, then extend in ``direction`` with an edit in ``[low, high)``."""
        text = self._text
        matches = np.zeros((5, len(low)), np.int64)
        exact_start, edit_start = (
            (low - 1, low) if direction == RIGHT else (high, high - 1)
        )
        matches[_SEARCH], matches[_CURSOR], matches[_SIZE] = (
            np.arange(len(low)),
            exact_start,
            len(text),
        )
        # A word always matches itself, so a pattern that occurs only once cannot match another word.
        matches = self._to_delimiter(matches, -direction, at_least=2)
        matches[_CURSOR] = edit_start[matches[_SEARCH]]
        results = [matches[:, :0]]
        while matches.size:
            bwt, start_row, _ = self._sides[direction]
            pattern, symbol = bwt.preceding(matches[start_row], matches[_SIZE])
            is_letter = symbol != _DELIMITER
            symbol = symbol[is_letter]
            branches = self._extended(matches[:, pattern[is_letter]], symbol, direction)
            query, cursor = branches[_SEARCH], branches[_CURSOR].copy()
            can_substitute, can_insert = (
                (symbol != text[pos]) & (low[query] <= pos) & (pos < high[query])
                for pos in (cursor, cursor + (direction == LEFT))
            )
            insertions = branches[:, can_insert]
            branches[_CURSOR] += direction
            substitutions = branches[:, can_substitute & (text[cursor] != _DELIMITER)]
            if insertions.size or substitutions.size:
                results.append(
                    self._to_delimiter(
                        np.hstack([insertions, substitutions]), direction
                    )
                )
            in_range = (low[query] <= cursor) & (cursor < high[query])
            matches = branches[
                :, (symbol == text[cursor]) & (branches[_SIZE] > 1) & in_range
            ]
        return np.hstack(results)

    def _to_delimiter(
        self, matches: np.ndarray, direction: int, at_least: int = 1
    ) -> np.ndarray:
        """Extend ``matches`` exactly through the next delimiter, keeping those with ``at_least`` occurrences or more."""
        completed = [matches[:, :0]]
        while matches.size:
            symbol = self._text[matches[_CURSOR]]
            matches = self._extended(matches, symbol, direction)
            matches[_CURSOR] += direction
            meets_min_count = matches[_SIZE] >= at_least
            at_delimiter = symbol == _DELIMITER
            if at_delimiter.any():
                completed.append(matches[:, meets_min_count & at_delimiter])
            matches = matches[:, meets_min_count & ~at_delimiter]
        return np.hstack(completed)

    def _extended(
        self, matches: np.ndarray, symbol: np.ndarray, direction: int
    ) -> np.ndarray:
        """Extend ``matches`` in place: apply a backward-search step to one interval and narrow the other to match."""
        bwt, start_row, opposite_row = self._sides[direction]
        matches[start_row], matches[_SIZE], num_smaller = bwt.prepend(
            matches[start_row], matches[_SIZE], symbol
        )
        matches[opposite_row] += num_smaller
        return matches
