"""Hashed text features: every word, plus the character n-grams at every position of every word.

Each text is a bag of lower-cased words weighted by ``log2(1 + count)``. A word is a run of letters, digits and
pictographs, so scripts without spaces produce long words. A text's feature value is the sum of that feature
over its words, so n-grams only need to be computed once per distinct word in a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lockstep.llm.batches import (
    EncodedWords,
    flatten_strings,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

MAX_GRAM = 5

# Features that depend on a word boundary are slightly down-weighted. Given two equally predictive
# features, a sparse model then prefers the one that also matches inside compound words.
BOUNDARY_WEIGHT = 0.875

# The 64-bit golden ratio constant, used as the odd base of the polynomial n-gram hash.
NGRAM_HASH_BASE = 0x9E3779B97F4A7C15

_POSITIONS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class WordCounts:
    """A sparse document-term matrix of ``rows`` by distinct ``words``, in COO format (``row``, ``word``, ``value``)."""

    rows: int
    words: pa.Array
    row: np.ndarray
    word: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordCounts:
        tokens = EncodedWords.of(texts)
        words = EncodedWords.of(
            pc.replace_substring_regex(
                pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN\p{So}]+", " "
            )
        )
        word_ids = tokens.expand(list_array(words.offsets, words.codes))
        cells = (
            sizes_to_segment_ids(word_ids.value_lengths().to_numpy()) << 32
            | word_ids.flatten().to_numpy()
        )
        cells, counts = np.unique(cells, return_counts=True)
        return cls(
            len(texts),
            words.distinct,
            cells >> 32,
            cells & 0xFFFFFFFF,
            np.log2(1 + counts),
        )

    @classmethod
    def of_differences(cls, texts: pa.Array, other_texts: pa.Array) -> WordCounts:
        counts = cls.of(pa.concat_arrays([texts, other_texts]))
        n = len(texts)
        return cls(
            n,
            counts.words,
            counts.row % n,
            counts.word,
            np.where(counts.row < n, counts.value, -counts.value),
        )

    def times(self, features: pd.Index, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row's values for ``features`` with ``weights``."""
        word_scores = np.zeros(len(self.words))
        for word, column, value in self._occurrences(features):
            word_scores += np.bincount(word, value * weights[column], len(word_scores))
        return np.bincount(self.row, self.value * word_scores[self.word], self.rows)

    def sums(self, *factors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield feature hashes, their sums over rows weighted by each of ``factors``, and approximate cell counts.

        A feature may appear in more than one batch.
        """
        word_totals = [
            np.bincount(self.word, factor[self.row] * self.value, len(self.words))
            for factor in factors
        ]
        word_totals.append(np.bincount(self.word, minlength=len(self.words)))
        for word, feature, value in _extract_features(self.words):
            codes, unique_features = pd.factorize(feature)
            yield [
                unique_features,
                *(np.bincount(codes, value * total[word]) for total in word_totals),
            ]

    def columns(self, features: pd.Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix for ``features`` as COO arrays of row, column and value."""
        matches = [
            (word << 32 | column, value)
            for word, column, value in self._occurrences(features)
        ]
        cells, value = _sum_by_cell(*map(np.concatenate, zip(*matches)))
        starts = sizes_to_offsets(np.bincount(cells >> 32, minlength=len(self.words)))
        sizes = np.diff(starts)[self.word]
        indices = concat_ranges(starts[self.word], sizes)
        cells = self.row.repeat(sizes) << 32 | cells[indices] & 0xFFFFFFFF
        cells, value = _sum_by_cell(cells, self.value.repeat(sizes) * value[indices])
        return cells >> 32, cells & 0xFFFFFFFF, value

    def _occurrences(
        self, features: pd.Index
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for word, feature, value in _extract_features(self.words):
            column = features.get_indexer(feature)
            hits = np.flatnonzero(column >= 0)
            yield word[hits].astype(np.int64), column[hits], value[hits]


def _sum_by_cell(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cells, inverse = np.unique(cells, return_inverse=True)
    return cells, np.bincount(inverse, values, len(cells))


def _extract_features(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each feature's word index, 64-bit hash and value in bounded batches. Spaces mark word boundaries."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    yield np.arange(len(words)), word_hashes.view(np.int64), np.full(
        len(words), BOUNDARY_WEIGHT
    )

    joined = (
        flatten_strings(pc.binary_join_element_wise("", words.cast(pa.string()), " "))[
            0
        ]
        .tobytes()
        .decode()
    )
    code_points = np.frombuffer(
        f"{joined}{' ' * MAX_GRAM}".encode("utf-32-le"), np.uint32
    )
    is_space = code_points == ord(" ")
    word_ids = np.cumsum(is_space, dtype=np.int32) - 1
    for start in range(0, len(joined), _POSITIONS_PER_BATCH):
        end = min(start + _POSITIONS_PER_BATCH, len(joined))
        hashes = np.ones(end - start, np.uint64)
        can_extend = np.ones(end - start, bool)
        for offset in range(MAX_GRAM):
            hashes = (
                hashes * np.uint64(NGRAM_HASH_BASE)
                + code_points[start + offset : end + offset]
            )
            ends_word = is_space[start + offset : end + offset]
            indices = np.flatnonzero(can_extend if offset else ~ends_word)
            is_boundary = (is_space[start:end] | ends_word)[indices]
            yield word_ids[start:end][indices], hashes[indices].view(np.int64), 1 - (
                1 - BOUNDARY_WEIGHT
            ) * is_boundary
            if offset:
                can_extend &= ~ends_word
