"""Streaming byte-pair encoding (BPE) that emits tokens from a fixed-size buffer once they are stable.

Unread input can only affect tokens within a bounded distance of the end of the buffer, and the merge
list determines that distance (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A word of any length can therefore be encoded in constant working memory. Short words that fit entirely
in the buffer are encoded together in a vectorized batch.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from lockstep.llm.batches import (
    flatten_strings,
    list_array,
    sizes_to_segment_ids,
    concat_ranges,
    run_lengths,
    run_starts,
)


def _build_byte_alphabet() -> str:
    """Build the byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    )


BYTE_ALPHABET = _build_byte_alphabet()

# The vectorized path takes one pass per merge, so longer words are faster to encode individually.
_MAX_VECTORIZED_BYTES = 128


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    Instability starts at the end of the buffer and propagates one token to the left whenever a merge
    might join that token to the next. Propagating further requires a later merge whose right side
    starts with that token. The lookahead is the length of the longest such chain, in bytes.
    """
    max_distance: dict[str, int] = defaultdict(int)
    for left, right in reversed(merges):
        distance = len(left) + max_distance[left]
        for end in range(1, len(right) + 1):
            max_distance[right[:end]] = max(max_distance[right[:end]], distance)
    return max(max_distance.values(), default=0)


class Transducer:
    """Encodes words using a byte-level vocabulary and a list of merges in priority order.

    ``word_end`` is the suffix appended to the last byte of a word. Each step reads ``stride`` bytes
    more than are needed to emit the longest token.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        word_end: str = "",
        stride: int = 2048,
    ):
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, merge in enumerate(merges)
            for token in merge
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead is certain to suffice"
            )
        self._stop = max(vocabulary.values()) + 1
        self._inner = np.array([vocabulary[c] for c in BYTE_ALPHABET], np.int32)
        self._final = np.array(
            [vocabulary[c + word_end] for c in BYTE_ALPHABET], np.int32
        )
        self._pairs = pd.Index(
            [
                vocabulary[left] * (self._stop + 1) + vocabulary[right]
                for left, right in merges
            ],
            int,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self.lookahead = sufficient_lookahead(merges)
        self.buffer = self.lookahead + max(map(len, vocabulary)) + stride

    def advance(self, pending: bytes, ends_word: bool) -> tuple[list[int], bytes]:
        """Encode a word's pending bytes, returning the stable tokens and at most ``buffer`` bytes to carry over."""
        emitted, offset = [], 0
        while len(pending) - offset > self.buffer:
            positions, tokens = self._merge_one(
                pending[offset : offset + self.buffer], ends_word=False
            )
            # The next step re-encodes everything from the token in which the lookahead region begins.
            num_stable = (
                bisect_right(positions, self.buffer - max(self.lookahead, 1)) - 1
            )
            emitted += tokens[:num_stable]
            offset += positions[num_stable]
        if ends_word and offset < len(pending):
            return emitted + self._merge_one(pending[offset:], ends_word=True)[1], b""
        return emitted, pending[offset:]

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each complete word in ``words``."""
        data, offsets = flatten_strings(words)
        sizes = np.diff(offsets)
        limit = min(self.buffer, _MAX_VECTORIZED_BYTES)
        short_words = np.flatnonzero((sizes > 0) & (sizes <= limit))
        parts = [self._merge(data, offsets[short_words], offsets[short_words + 1])]
        for word in np.flatnonzero(sizes > limit):
            tokens, _ = self.advance(
                data[offsets[word] : offsets[word + 1]].tobytes(), ends_word=True
            )
            parts.append(
                (np.full(len(tokens), offsets[word]), np.array(tokens, np.int32))
            )
        positions, tokens = map(np.concatenate, zip(*parts))
        order = positions.argsort(kind="stable")
        return list_array(positions[order].searchsorted(offsets), tokens[order])

    @cached_property
    def _merge_of_pair(self) -> dict[int, tuple[int, int]]:
        """Lookup from each encoded token pair to its merge rank and merged token id."""
        return dict(zip(self._pairs.tolist(), enumerate(self._merged.tolist())))

    def _merge_one(self, buffer: bytes, ends_word: bool) -> tuple[list[int], list[int]]:
        """Return the token positions and ids for one buffer, using a heap of merges over a linked list."""
        size = len(buffer)
        base = self._stop + 1
        merges = self._merge_of_pair
        symbols = [*self._inner[np.frombuffer(buffer, np.uint8)].tolist(), self._stop]
        if ends_word:
            symbols[size - 1] = int(self._final[buffer[-1]])
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        candidates = [
            merges.get(left * base + right)
            for left, right in zip(symbols, [*symbols[1:], self._stop])
        ]
        heap = [merge[0] * size + pos for pos, merge in enumerate(candidates) if merge]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if candidates[pos] and candidates[pos][0] == rank:
                removed = next_pos[pos]
                symbols[pos], symbols[removed], candidates[removed] = (
                    candidates[pos][1],
                    self._stop,
                    None,
                )
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                for left in (prev_pos[pos], pos) if pos else (pos,):
                    candidates[left] = merges.get(
                        symbols[left] * base + symbols[next_pos[left]]
                    )
                    if candidates[left]:
                        heapq.heappush(heap, candidates[left][0] * size + left)
        positions = [pos for pos in range(size) if symbols[pos] != self._stop]
        return positions, [symbols[pos] for pos in positions]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. For pairs with no merge, -1 wraps around to the maximum uint32."""
        return self._pairs.get_indexer(
            left.astype(np.int64) * (self._stop + 1) + right
        ).astype(np.uint32)

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to a batch of complete words and return the token positions (ascending) and ids."""
        sizes = ends - starts
        byte_offsets = concat_ranges(starts, sizes + 1)
        symbols = self._inner[data.take(byte_offsets, mode="clip")]
        stops = np.cumsum(sizes + 1) - 1
        symbols[stops] = self._stop
        symbols[stops - 1] = self._final[data[ends - 1]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        slots = np.arange(len(symbols), dtype=np.int32)
        tokens = np.full(len(symbols), self._stop, np.int32)
        while len(symbols):
            min_ranks = np.minimum.reduceat(ranks, np.cumsum(sizes + 1) - sizes - 1)
            mergeable = min_ranks < len(self._merged)
            word_ids = sizes_to_segment_ids(sizes + 1)
            keep_mask = mergeable.repeat(sizes + 1)
            finished = np.flatnonzero(~keep_mask)
            tokens[slots[finished]] = symbols[finished]
            hits = np.flatnonzero((ranks == min_ranks.repeat(sizes + 1)) & keep_mask)
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            hits = hits[
                concat_ranges(
                    0, run_lengths(run_starts(hits - np.arange(len(hits))), len(hits))
                )
                & 1
                == 0
            ]
            symbols[hits] = self._merged[ranks[hits]]
            ranks[hits - 1] = self._ranks(symbols[hits - 1], symbols[hits])
            ranks[hits] = self._ranks(symbols[hits], symbols[hits + 2])
            keep_mask[hits + 1] = False
            sizes = (sizes - np.bincount(word_ids[hits], minlength=len(sizes)))[
                mergeable
            ]
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            slots = slots[remaining]
        token_indices = np.flatnonzero(tokens != self._stop)
        return byte_offsets[token_indices], tokens[token_indices]
