"""Build suffix arrays by grouping (GSACA), without recursion or lexicographic renaming.

Implements Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction",
2016. Phase 1 sorts the suffixes into groups with a common Lyndon prefix, and phase 2 sorts the
suffixes within each group. Both phases are sequential within a text, so the work is vectorized
across many short texts, with each NumPy operation advancing all of them by one step.

Each text is preceded by a sentinel, which also terminates the previous text. A text's output *slots*
span the same index range as its input positions, and a group's id is its lowest slot.
"""

from __future__ import annotations

import numpy as np

from lockstep.llm.batches import (
    sizes_to_segment_ids,
    concat_ranges,
    run_lengths,
    run_starts,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Each array holds the positions in ``data`` of its text's suffixes, in ascending bytewise order.
    """
    sizes = np.diff(offsets)
    sentinels = offsets + np.arange(len(offsets))
    text_ids = sizes_to_segment_ids(sizes)
    positions = np.arange(len(data)) + text_ids + 1
    symbols = np.empty(sentinels[-1] + 1, np.int64)
    symbols[sentinels] = np.arange(len(sentinels)) * 257
    symbols[positions] = text_ids * 257 + data + 1
    group_ids, prev_smaller = _group_by_lyndon_prefix(_Groups(symbols), sentinels)
    return (
        _order_within_groups(group_ids, prev_smaller, sentinels)[positions]
        - text_ids
        - 1
    )


class _Groups:
    """Ordered groups of positions, initially one per distinct symbol.

    Each group stores its members in ascending order in a slice of ``pool``. Deletion is lazy: a moved
    member stays in the old slice and is filtered out by its new ``group``. Each processed suffix moves
    at most one member, so a pool of twice the number of positions is sufficient.
    """

    def __init__(self, symbols: np.ndarray):
        num_positions = len(symbols)
        self.group, self.size, self.listed_at, self.listed, self.ending_at = np.zeros(
            (5, num_positions), np.int64
        )
        self.pool = np.empty(2 * num_positions, np.int64)
        self.pool_used = 0
        sorted_keys = np.sort(symbols << 32 | np.arange(num_positions))
        starts = run_starts(sorted_keys >> 32)
        self._create(starts, sorted_keys & 0xFFFFFFFF, starts)

    def members(self, groups: np.ndarray) -> np.ndarray:
        counts = self.listed[groups]
        candidates = self.pool[concat_ranges(self.listed_at[groups], counts)]
        return candidates[self.group[candidates] == groups.repeat(counts)]

    def raise_by(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Move positions into new groups directly above their current ones, one per rank in ascending order."""
        keys = self.group[positions] << 32 | ranks
        order = keys.argsort(kind="stable")
        keys = keys[order]
        group_starts = run_starts(keys >> 32)
        old_groups = keys[group_starts] >> 32
        num_moved = run_lengths(group_starts, len(keys))
        num_remaining = self.size[old_groups] - num_moved
        self.size[old_groups] = num_remaining
        self.ending_at[old_groups + np.maximum(num_remaining - 1, 0)] = old_groups
        starts = run_starts(keys)
        self._create(
            concat_ranges(old_groups + num_remaining, num_moved)[starts],
            positions[order],
            starts,
        )

    def _create(
        self, group_ids: np.ndarray, positions: np.ndarray, starts: np.ndarray
    ) -> None:
        counts = run_lengths(starts, len(positions))
        self.group[positions] = group_ids.repeat(counts)
        self.size[group_ids] = self.listed[group_ids] = counts
        self.listed_at[group_ids] = self.pool_used + starts
        self.ending_at[group_ids + counts - 1] = group_ids
        self.pool[self.pool_used : self.pool_used + len(positions)] = positions
        self.pool_used += len(positions)


def _group_by_lyndon_prefix(
    groups: _Groups, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's final group id and the position of its previous smaller suffix (phase 1).

    Groups are processed in descending order, and their members are removed from a linked list of positions.
    The node before a run of members is their previous smaller suffix. Its prefix is extended by theirs,
    which moves it above the rest of its group, with longer runs ranking higher.
    """
    num_positions = len(groups.group)
    prev_pos = np.arange(-1, num_positions - 1)
    next_pos = np.arange(1, num_positions + 1)
    low, high = sentinels[:-1], sentinels[1:] - 1
    while (is_active := high > low).any():
        low = low[is_active]
        current_groups = groups.ending_at[high[is_active]]
        members = groups.members(current_groups)
        predecessors = prev_pos[members]
        is_run_start = np.ones(len(members), bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_run_start[1:])
        starts = is_run_start.nonzero()[0]
        lengths = run_lengths(starts, len(members))
        prev_smaller = predecessors[starts]
        successors = next_pos[members[starts + lengths - 1]]
        prev_pos[members] = prev_smaller.repeat(lengths)
        next_pos[prev_smaller], prev_pos[successors] = successors, prev_smaller
        groups.raise_by(prev_smaller, lengths)
        high = current_groups - 1
    return groups.group, prev_pos


def _order_within_groups(
    group_ids: np.ndarray, prev_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Sort the suffixes within each group, filling slots in ascending order (phase 2).

    For each suffix in turn, the suffixes whose Lyndon prefix ends just before it go into the first free
    slot of their groups. These are its predecessor and the chain of previous smaller suffixes, up to the
    first one already placed. A text of n bytes takes n steps to place suffixes and n to advance the slot.
    """
    longest_first = np.argsort(-np.diff(sentinels))
    steps = 2 * (np.diff(sentinels)[longest_first] - 1)
    slot = sentinels[:-1][longest_first]
    position = sentinels[1:][longest_first] - 1
    suffix_array = np.zeros(len(group_ids), np.int64)
    next_free = np.arange(len(group_ids))
    # Group 0 belongs to the first sentinel. It marks placed suffixes, and its slot absorbs writes from no-op steps.
    group_ids[sentinels] = 0
    for num_active in np.searchsorted(
        -steps, -np.arange(steps.max(initial=0))
    ).tolist():
        slot = slot[:num_active]
        position = position[:num_active]
        current_groups = group_ids[position]
        target = next_free[current_groups]
        is_unplaced = current_groups > 0
        suffix_array[target], next_free[current_groups], group_ids[position] = (
            position,
            target + is_unplaced,
            0,
        )
        slot += ~is_unplaced
        position = np.where(is_unplaced, prev_smaller[position], suffix_array[slot] - 1)
    return suffix_array
