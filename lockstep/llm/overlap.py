"""Positional filtering: an exact bound on set overlap that prunes most candidate pairs in a large bucket.

Each set's shingles are sorted by ascending frequency. The overlap of two sets is at most the length of either
suffix starting at their first common shingle (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each shingle therefore implies a maximum size for a matching set, stored as ``room``. For a copy
that is too heavily edited to match its group, that bound excludes every member by the first shared shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lockstep.llm.batches import Columns, sizes_to_segment_ids, concat_ranges

OVERLAP_BOUNDS_SCHEMA = "shingle bigint, node bigint, size bigint, room bigint"


class OverlapBounds:
    """Computes overlap bounds from the ``shingles`` of a batch of sets, for a Jaccard threshold of ``percent``."""

    def __init__(self, batch: pa.RecordBatch, percent: int):
        self.nodes, self.percent = batch["node"], percent
        self.sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        self.hashes = batch["shingles"].flatten().to_numpy().view(np.uint64)

    def report(self, global_counts: np.ndarray) -> Columns:
        """Return the shingles that could be the first shared with a similar set, each with its maximum match size."""
        set_ids = sizes_to_segment_ids(self.sizes)
        order = np.lexsort((self.hashes, set_ids << 32 | global_counts))
        set_size = self.sizes[set_ids]
        max_match_size = (set_size - concat_ranges(0, self.sizes)) * (
            100 + self.percent
        ) // self.percent - set_size
        is_candidate = (global_counts[order] > 1) & (
            100 * max_match_size >= self.percent * set_size
        )
        return {
            "shingle": self.hashes[order[is_candidate]].view(np.int64),
            "node": self.nodes.take(set_ids[is_candidate]),
            "size": set_size[is_candidate],
            "room": max_match_size[is_candidate],
        }
