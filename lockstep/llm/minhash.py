"""Compact MinHash fingerprints for estimating the Jaccard similarity of two documents.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin is filled from the
first non-empty bin in its own probe sequence (Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing", 2017). Only a few low-order bits of each bin are stored (Li and König,
"b-Bit Minwise Hashing", 2010). Everything is a column expression, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.llm.documents import SHINGLE_WORDS, ascii_lower, words

_DIRECT_PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if the optimizer would inline it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _build_array(
    length: int | Column, element_fn: Callable[[Column], Column]
) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(length) - 1), lambda index: element_fn(index)
    )


@dataclass(frozen=True)
class MinHash:
    """Builds fingerprints of ``bins`` values of ``bits`` bits each. Only compare those built with the same settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins a power of two that fills 64-bit words"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text``, packed into an array of 64-bit words.

        ASCII case and the type of whitespace are ignored. A text shorter than one shingle is treated
        as a single shingle, so null, empty and blank texts share a fingerprint. The result depends only on
        the text, so duplicate rows match and an empty table stays empty. Very long texts are not
        truncated and need about ten times their size in memory.
        """
        hashes = _let(
            words(ascii_lower(F.coalesce(text, F.lit("")))), self._shingle_hashes
        )
        return _let(_let(self._bin_minima(hashes), self._densify), self._pack)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two fingerprints, from 0 to 1, corrected for chance collisions."""
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True)).cast("long")

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    @staticmethod
    def to_hex(fingerprint: Column) -> Column:
        return F.lower(
            F.array_join(
                F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
            )
        )

    @property
    def _bits_within_bin(self) -> int:
        return 64 - self.bins.bit_length()

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._bits_within_bin)

    def _shingle_hashes(self, tokens: Column) -> Column:
        """Hash each shingle to an even, non-negative value. Odd values are reserved as sentinels for empty bins."""

        def hash_shingle(start: Column) -> Column:
            shingle_tokens = (
                F.get(tokens, start + offset) for offset in range(self.shingle_words)
            )
            return F.xxhash64(*shingle_tokens).bitwiseAND((1 << 63) - 2)

        return _build_array(
            F.greatest(F.size(tokens) - self.shingle_words + 1, F.lit(1)), hash_shingle
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty, by sorting with each bin's upper bound as a sentinel."""
        bin_width = 1 << self._bits_within_bin
        sentinels = _build_array(
            self.bins, lambda index: index.cast("long") * bin_width + (bin_width - 1)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, index: ~self._bin(value).eqNullSafe(
                    self._bin(F.get(sorted_hashes, index - 1))
                ),
            )

        minima = _let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(1) == 0, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        After a few independent probes, each bin falls back to its own permutation of all bins. The first hit
        in that order is the non-empty bin with the lowest rank, which avoids a long search for short texts.
        """

        def fill_empty_bins(non_empty: Column) -> Column:
            def fill_bin(value: Column, index: Column) -> Column:
                probes = (
                    minima[F.pmod(F.hash(index, F.lit(attempt)), self.bins)]
                    for attempt in range(_DIRECT_PROBES)
                )
                ranked = F.transform(
                    non_empty,
                    lambda candidate: F.struct(
                        F.xxhash64(index, self._bin(candidate)),
                        candidate.alias("value"),
                    ),
                )
                return F.coalesce(value, *probes, F.array_min(ranked)["value"])

            return F.transform(minima, fill_bin)

        return _let(F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins)

    def _pack(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bin(packed: Column, index: Column) -> Column:
            # Hash in the bin index so that chance collisions stay independent across bins filled with the same value.
            low_bits = F.xxhash64(index, values[index]).bitwiseAND((1 << self.bits) - 1)
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        def pack_word(word_index: Column) -> Column:
            bin_indices = F.sequence(
                word_index * bins_per_word, (word_index + 1) * bins_per_word - 1
            )
            return F.aggregate(bin_indices, F.lit(0).cast("long"), append_bin)

        return _build_array(self.bins // bins_per_word, pack_word)
