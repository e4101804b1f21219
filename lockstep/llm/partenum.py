"""PartEnum signatures: two sets that meet a Jaccard threshold are guaranteed to share at least one.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006. Set sizes are
grouped into *bands* that end at powers of two. A pair is compared in the band of its larger set,
where the threshold bounds its Hamming distance. Each band hash-partitions the shingle domain into
*parts*, and each part into three *cells*. A set has one signature for each pair of cells in a
part: a hash of its shingles in those cells. Changing all three signatures of a part takes two
differences, and each band has enough parts that a similar pair cannot differ on every signature.

Prefix filtering avoids joining on every signature. With signatures sorted by ascending frequency, a
set needs only the shortest prefix that cannot be changed entirely within its maximum distance.
Boilerplate is frequent and so sorts last, and a set with enough unique signatures needs no join at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lockstep.llm.batches import (
    Columns,
    EncodedWords,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_starts,
    splitmix64_mix,
)

SETS_SCHEMA = "node bigint, size bigint, oddness double, signatures array<bigint>, shingles array<bigint>"

_CELLS = 3
_SPARE_PARTS = 8
_UNCOUNTED = 1 << 32
# The 64-bit golden ratio constant, used as an odd multiplier.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit word shingle hashes, and the number of hashes per text.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that shingles do not cross document boundaries.
    starts = sizes_to_offsets(words.sizes + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = word_hashes[words.codes]
    hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        hashes *= _STEP
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    for start, count in zip(starts.tolist(), counts.tolist()):
        hashes[start : start + count].sort()
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    set_ids = sizes_to_segment_ids(counts)
    unique_indices = run_starts(hashes + set_ids.view(np.uint64))
    return splitmix64_mix(hashes[unique_indices]), np.bincount(
        set_ids[unique_indices], minlength=len(counts)
    )


def get_size_bands(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than or equal to each size."""
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


class SetSignatures:
    """PartEnum signatures for a batch of texts, for a Jaccard threshold of ``percent`` above 50.

    Each set has an *entry* in its own size band, and another in the next band if a match could be that large.
    """

    def __init__(self, batch: pa.RecordBatch, percent: int, width: int):
        self.nodes = batch["node"]
        self.shingles, self.sizes = build_shingle_sets(batch["text"], width)
        max_match_size = self.sizes * 100 // percent
        entry_counts = (
            get_size_bands(max_match_size) - get_size_bands(self.sizes) + 1
        ) * (self.sizes > 0)
        self.set_of_entry = sizes_to_segment_ids(entry_counts)
        bands = concat_ranges(get_size_bands(self.sizes), entry_counts)
        sizes = self.sizes[self.set_of_entry]

        def max_hamming_distance(sum_of_sizes: np.ndarray) -> np.ndarray:
            return sum_of_sizes * (100 - percent) // (100 + percent)

        self.tolerance = max_hamming_distance(
            sizes + np.minimum(max_match_size[self.set_of_entry], 1 << bands)
        )
        # Use twice as many parts as the guarantee requires, so that there are rare signatures to choose from.
        part_counts = max_hamming_distance(2 << bands) + _SPARE_PARTS
        self.entry_of_part = sizes_to_segment_ids(part_counts)

        entry_shingles = self.shingles[
            concat_ranges(sizes_to_offsets(self.sizes)[self.set_of_entry], sizes)
        ]
        cell_ids = (entry_shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            part_counts * _CELLS, sizes
        ) >> 31
        cell_sums = np.zeros((len(self.entry_of_part), _CELLS), np.uint64)
        np.add.at(
            cell_sums.reshape(-1),
            cell_ids + np.repeat(sizes_to_offsets(part_counts)[:-1] * _CELLS, sizes),
            entry_shingles,
        )
        subset_sums = (cell_sums[:, 0] + cell_sums[:, 1] + cell_sums[:, 2])[
            :, None
        ] - cell_sums
        subset_keys = (
            concat_ranges(bands << 40, part_counts * _CELLS)
            .view(np.uint64)
            .reshape(-1, _CELLS)
        )
        self.signatures = splitmix64_mix(subset_sums + subset_keys * _STEP)
        # Nearly every set has some empty subsets, so rank them last without counting them.
        self.counted = subset_sums != 0
        self.hashes = self.signatures[self.counted]

    def report(self, global_counts: np.ndarray) -> Columns:
        """Return one row per set with the signatures to join on and, if there are any, its shingles.

        ``oddness`` is a lower bound on the set's distance from every other set, divided by its size.
        """
        frequency = np.full(self.signatures.shape, _UNCOUNTED)
        frequency[self.counted] = global_counts
        is_unique = (frequency == 1).view(np.int8)
        unique_counts = is_unique[:, 0] + is_unique[:, 1] + is_unique[:, 2]
        min_diffs = np.bincount(
            self.entry_of_part, (unique_counts + 1) // 2, len(self.tolerance)
        ).astype(np.int64)

        candidate_parts = np.flatnonzero(
            (min_diffs <= self.tolerance)[self.entry_of_part]
        )
        part_ids, subset_ids = np.nonzero(frequency[candidate_parts] > 1)
        part_ids = candidate_parts[part_ids]
        signatures = self.signatures[part_ids, subset_ids]
        order = np.lexsort(
            (
                signatures,
                self.entry_of_part[part_ids] * (2 * _UNCOUNTED)
                + frequency[part_ids, subset_ids],
            )
        )
        part_ids = part_ids[order]
        signatures = signatures[order]
        entry_ids = self.entry_of_part[part_ids]

        # One difference can change two signatures of a part, so only the first and third add to the distance.
        part_order = np.argsort(part_ids, kind="stable")
        rank_in_part = np.empty_like(part_ids)
        rank_in_part[part_order] = concat_ranges(
            unique_counts[candidate_parts].astype(np.int64),
            _CELLS - unique_counts[candidate_parts].astype(np.int64),
        )
        cumulative_diffs = sizes_to_offsets(rank_in_part != 1)
        in_prefix = (
            min_diffs[entry_ids]
            + cumulative_diffs[:-1]
            - cumulative_diffs[entry_ids.searchsorted(entry_ids)]
            <= self.tolerance[entry_ids]
        )

        prefix_sizes = np.bincount(
            self.set_of_entry[entry_ids[in_prefix]], minlength=len(self.sizes)
        )
        distance = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(distance, self.set_of_entry, min_diffs)
        shingles = self.shingles[np.repeat(prefix_sizes > 0, self.sizes)]
        return {
            "node": self.nodes,
            "size": self.sizes,
            "oddness": distance / np.maximum(self.sizes, 1),
            "signatures": list_array(
                sizes_to_offsets(prefix_sizes), signatures[in_prefix].view(np.int64)
            ),
            "shingles": list_array(
                sizes_to_offsets(self.sizes * (prefix_sizes > 0)),
                shingles.view(np.int64),
            ),
        }
