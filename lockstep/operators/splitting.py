"""Bisect chunks until each scan fits a byte budget.

A range is split at the midpoint of its minimum and maximum keys, so split points follow the data
and the depth never exceeds 64. Ranges with many rows are bisected by Spark, one level per pass.
Once a range is known to be small, a single task completes its remaining levels in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.chunks import RANGE_COLUMNS
from lockstep.operators.ranges import join_ranges
from lockstep.operators.skew import salted_join
from lockstep.workspace import rows_per_block, stage

# Overlapping chunks can produce the same subrange, so a subchunk's key includes its original chunk.
_SUBCHUNK_KEY_COLUMNS = ["origin", *RANGE_COLUMNS]
_SIZED_RANGE_COLUMNS = [*RANGE_COLUMNS, "row_count", "size_bytes"]


def split_oversized(row_sizes: DataFrame, chunks: DataFrame, budget: int) -> DataFrame:
    """Bisect ``chunks`` until each fits ``budget`` or holds one row, and return the distinct ranges.

    ``row_sizes`` has one row per ``key`` with its size in ``bytes``. Key coverage is unchanged.
    """
    ranges = stage(
        chunks.where("chunk_min <= chunk_max").select(*RANGE_COLUMNS).distinct()
    )
    chunk_rows = stage(
        join_ranges(row_sizes, "key", ranges, *RANGE_COLUMNS).selectExpr(
            "*", "struct(chunk_min, chunk_max) as origin"
        )
    )
    subchunks = _measure_subchunks(chunk_rows)
    results = [
        ranges.join(subchunks, RANGE_COLUMNS, "left_anti").selectExpr(
            *RANGE_COLUMNS, "0L as row_count", "0L as size_bytes"
        )
    ]

    max_local_rows = rows_per_block(row_sizes.sparkSession)
    stop_condition = f"size_bytes <= {budget} or row_count = 1"
    while True:
        oversized = subchunks.where(f"not ({stop_condition})")
        small_subchunks, large_subchunks = (
            oversized.where(f"row_count {comparison} {max_local_rows}")
            for comparison in ("<=", ">")
        )
        in_memory_splits = _split_in_memory(
            salted_join(
                chunk_rows, small_subchunks, _SUBCHUNK_KEY_COLUMNS, spread_by=["key"]
            ),
            budget,
        )
        results += [
            subchunks.where(stop_condition).select(*_SIZED_RANGE_COLUMNS),
            in_memory_splits,
        ]
        if large_subchunks.isEmpty():
            return reduce(DataFrame.union, results).distinct()
        chunk_rows = stage(
            salted_join(
                chunk_rows, large_subchunks, _SUBCHUNK_KEY_COLUMNS, spread_by=["key"]
            ).selectExpr(
                "if(key <= middle, chunk_min, middle + 1) as chunk_min",
                "if(key <= middle, middle, chunk_max) as chunk_max",
                *("key", "bytes", "origin"),
            )
        )
        subchunks = _measure_subchunks(chunk_rows)


def _measure_subchunks(chunk_rows: DataFrame) -> DataFrame:
    """Compute each subchunk's size and the overflow-safe midpoint of its minimum and maximum keys, rounded down."""
    return stage(
        chunk_rows.groupBy(*_SUBCHUNK_KEY_COLUMNS).agg(
            F.expr("count(*) as row_count"),
            F.expr("sum(bytes) as size_bytes"),
            F.expr(
                "(min(key) & max(key)) + shiftright(min(key) ^ max(key), 1) as middle"
            ),
        )
    )


def _split_in_memory(chunk_rows: DataFrame, budget: int) -> DataFrame:
    columns = list(_SIZED_RANGE_COLUMNS)

    def bisect_range(
        low: int, high: int, keys: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        total_bytes = int(sizes.sum())
        if total_bytes <= budget or len(keys) == 1:
            yield low, high, len(keys), total_bytes
            return
        midpoint = (int(keys[0]) + int(keys[-1])) // 2
        split_index = keys.searchsorted(midpoint, side="right")
        yield from bisect_range(low, midpoint, keys[:split_index], sizes[:split_index])
        yield from bisect_range(
            midpoint + 1, high, keys[split_index:], sizes[split_index:]
        )

    def split_subchunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            subranges = [
                subrange
                for subchunk in batch.itertuples(index=False)
                for subrange in bisect_range(*subchunk)
            ]
            yield pd.DataFrame(subranges, columns=columns, dtype="int64")

    return (
        chunk_rows.groupBy(*_SUBCHUNK_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_list(struct(key, bytes))) as rows"))
        .selectExpr(*RANGE_COLUMNS, "rows.key as keys", "rows.bytes as sizes")
        .mapInPandas(
            split_subchunks,
            "chunk_min bigint, chunk_max bigint, row_count bigint, size_bytes bigint",
        )
    )
