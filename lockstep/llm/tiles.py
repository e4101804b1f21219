"""Multi-level signatures for oversized buckets, such as those of pages generated from one template.

Hash-based parts discriminate poorly between such sets because they mix common and rare shingles. Within a
*tile* of bounded size, the shingle domain is therefore repartitioned: a part holds all shingles that occur in
exactly the same sets, such as those around one value of a template field. Parts are ordered rarest first. A
level-``t`` signature is a subset of ``t`` parts that could be the first ``t`` a set shares with a similar set, so
similar sets share a signature at every level. Buckets are split into next-level buckets for as long as that
reduces the number of candidate pairs, and only the remaining pairs are verified.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from lockstep.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_lengths,
    run_starts,
    splitmix64_mix,
)

_SIGNATURES_PER_BATCH = 1 << 19
_WORTHWHILE_SHARE = 0.9
# Row indices of an entries array: signature bucket, set id, the set's next cell, and the signature's shingle count.
_BUCKET, _SET, _NEXT, _SHARED = range(4)


class Tile:
    """Shingle sets sorted by ascending ``sizes``, each labelled with its known connected component.

    After ``link``, ``root`` maps each set to the lowest set id in its component, and ``verified`` is the
    number of pairs compared.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        components: np.ndarray,
        percent: int,
    ):
        self.sizes = sizes.astype(np.int64)
        self.percent = percent
        self.verified = 0
        _, first_indices, codes = np.unique(
            components, return_index=True, return_inverse=True
        )
        self.root = first_indices[codes]
        self._compared = np.zeros((len(sizes), len(sizes)), bool)

        set_ids, (codes, distinct) = sizes_to_segment_ids(sizes), pd.factorize(shingles)
        membership_hashes = np.zeros(len(distinct), np.uint64)
        part_ids = np.empty(len(distinct), np.int64)
        np.add.at(
            membership_hashes,
            codes,
            splitmix64_mix(set_ids.view(np.uint64) + np.uint64(1)),
        )
        order = np.lexsort((membership_hashes, np.bincount(codes)))
        weights = run_lengths(run_starts(membership_hashes[order]), len(order))
        part_ids[order] = sizes_to_segment_ids(weights)
        # A cell is a (set, part) pair. ``_before`` is the exclusive prefix sum of the cells' shingle counts.
        self._cells = np.unique(set_ids << 32 | part_ids[codes])
        self._part = self._cells & 0xFFFFFFFF
        self._weight, self._before = weights[self._part], sizes_to_offsets(
            weights[self._part]
        )
        self._first = self._cells.searchsorted(np.arange(len(sizes) + 1) << 32)

    def link(self) -> Tile:
        set_ids = np.arange(len(self.sizes))
        pending = [np.stack([0 * set_ids, set_ids, self._first[:-1], 0 * set_ids])]
        while pending:
            if (entries := self._undecided(pending.pop())).size:
                pending += self._split(entries)
        return self

    def _needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return -(
            -self.percent
            * (self.sizes[left] + self.sizes[right])
            // (100 + self.percent)
        )

    def _undecided(self, entries: np.ndarray) -> np.ndarray:
        """Return the entries whose bucket spans multiple components."""
        starts = run_starts(entries[_BUCKET])
        roots = self.root[entries[_SET]]
        has_multiple_roots = np.minimum.reduceat(roots, starts) != np.maximum.reduceat(
            roots, starts
        )
        return entries[:, has_multiple_roots.repeat(run_lengths(starts, len(roots)))]

    def _split(self, entries: np.ndarray) -> list[np.ndarray]:
        """Verify buckets where splitting would prune too few pairs, and return next-level entries for the rest."""
        starts, (_, set_ids, cells, overlap) = run_starts(entries[_BUCKET]), entries
        bucket_sizes = run_lengths(starts, len(set_ids))
        bucket_ids = sizes_to_segment_ids(bucket_sizes)
        cell_ends = self._first[set_ids + 1]
        smallest_ids = set_ids[starts][bucket_ids]
        missing_overlap = self._needed(set_ids, smallest_ids) - overlap
        num_children = np.maximum(
            self._before.searchsorted(
                self._before[cell_ends] - np.maximum(missing_overlap, 1), "right"
            )
            - cells,
            0,
        )
        if num_children.sum() > _SIGNATURES_PER_BATCH and len(starts) > 1:
            return np.split(entries, [starts[len(starts) // 2]], axis=1)
        # If the signature alone makes two sets similar, both are also similar to the bucket's smallest set.
        self._join(set_ids[missing_overlap <= 0], smallest_ids[missing_overlap <= 0])

        parents = sizes_to_segment_ids(num_children)
        cells = concat_ranges(cells, num_children)
        signatures = bucket_ids[parents] << 32 | self._part[cells]
        children = np.stack(
            [
                signatures,
                set_ids[parents],
                cells + 1,
                overlap[parents] + self._weight[cells],
            ]
        )
        children = self._undecided(children[:, signatures.argsort(kind="stable")])
        child_starts = run_starts(children[_BUCKET])
        child_sizes = run_lengths(child_starts, children.shape[1])
        pair_counts = np.bincount(
            children[_BUCKET, child_starts] >> 32,
            child_sizes * (child_sizes - 1),
            len(starts),
        )
        should_split = pair_counts < _WORTHWHILE_SHARE * bucket_sizes * (
            bucket_sizes - 1
        )
        self._verify(entries[:, ~should_split[bucket_ids]])
        return [children[:, should_split[children[_BUCKET] >> 32]]]

    def _verify(self, entries: np.ndarray) -> None:
        """Compare each bucket's first set with the rest and drop it, until no bucket spans multiple components."""
        while (entries := self._undecided(entries)).size:
            starts = run_starts(entries[_BUCKET])
            right = entries[_SET]
            first_indices = starts.repeat(run_lengths(starts, len(right)))
            max_overlap = (
                entries[_SHARED]
                + self._before[self._first[right + 1]]
                - self._before[entries[_NEXT]]
            )
            left = right[first_indices]
            is_candidate = (self.root[left] != self.root[right]) & ~self._compared[
                left, right
            ]
            is_candidate &= np.minimum(
                max_overlap, max_overlap[first_indices]
            ) >= self._needed(left, right)
            left, right = np.divmod(
                np.unique(left[is_candidate] << 32 | right[is_candidate]), 1 << 32
            )
            self._compared[left, right], self.verified = True, self.verified + len(left)
            counts = self._first[left + 1] - self._first[left]
            for batch in np.split(
                np.arange(len(left)),
                run_starts(sizes_to_offsets(counts)[:-1] // _SIGNATURES_PER_BATCH),
            )[1:]:
                matches = batch[
                    self._overlap(left[batch], right[batch])
                    >= self._needed(left[batch], right[batch])
                ]
                self._join(left[matches], right[matches])
            entries = np.delete(entries, starts, axis=1)

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        counts = self._first[left + 1] - self._first[left]
        cells = concat_ranges(self._first[left], counts)
        lookup_keys = right.repeat(counts) << 32 | self._part[cells]
        is_shared = (
            self._cells.take(self._cells.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(
            sizes_to_segment_ids(counts), self._weight[cells] * is_shared, len(left)
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        edges = self.root[np.stack([left, right])]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(self.root, edges.max(axis=0), edges.min(axis=0))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents
            edges = self.root[edges]
