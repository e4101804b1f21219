"""Look up a small set of keys in a large table using predicate pushdown.

A join alone would require a full table scan, so the keys are also converted to a filter that Spark
pushes down to the source. A database can then use its index, and Parquet files sorted by key can
skip pages that contain none of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys (1 MiB) to collect to the driver for scan planning.
MAX_LISTED_KEYS = 131_072

# A longer filter would prevent the JVM from compiling the scan, which matters if little data can be skipped.
SPANS_PER_SCAN = 32


@dataclass(frozen=True)
class KeySet:
    """A ``table`` of distinct ``key`` values. ``listed`` holds them in ascending order, or None if there are too many."""

    table: DataFrame
    listed: np.ndarray | None

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        non_null_keys = keys.select("key").filter("key is not null")
        collected_keys = (
            non_null_keys.limit(MAX_LISTED_KEYS + 1).toArrow()["key"].to_numpy()
        )
        return cls(
            non_null_keys,
            (
                np.unique(collected_keys)
                if len(collected_keys) <= MAX_LISTED_KEYS
                else None
            ),
        )

    def pick(self, rows: DataFrame, key: str) -> DataFrame:
        """Filter ``rows`` to these keys with a semi-join, which scans the whole input."""
        return rows.join(
            self.table.select(F.col("key").alias(key)), key, "left_semi"
        ).select(*rows.columns)


class IndexedTable(Protocol):
    """A table that supports indexed lookups by key."""

    def fetch(self, keys: KeySet) -> DataFrame: ...


def fetch(table: DataFrame | IndexedTable, key: str, keys: KeySet) -> DataFrame:
    """Return the rows of ``table`` that match ``keys``, skipping as much data as its layout allows."""
    if not isinstance(table, DataFrame):
        return table.fetch(keys)
    return keys.pick(
        table if keys.listed is None else table.filter(near(key, keys.listed)), key
    )


def near(key: str, sorted_keys: np.ndarray, spans: int = SPANS_PER_SCAN) -> str:
    """Build a SQL predicate covering ``sorted_keys`` with at most ``spans`` ranges, split at the largest gaps."""
    if not len(sorted_keys):
        return "false"
    # Use unsigned integers because the gap between two keys can overflow int64.
    gaps = np.diff(sorted_keys.astype(np.uint64))
    largest_gap_indices = np.argsort(gaps, kind="stable")[::-1][: spans - 1]
    split_indices = np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1])
    bounds = zip(
        sorted_keys[np.append(0, split_indices + 1)].tolist(),
        sorted_keys[np.append(split_indices, -1)].tolist(),
    )
    comparisons = (
        f"= {low}L" if low == high else f"between {low}L and {high}L"
        for low, high in bounds
    )
    return _any_of([f"`{key}` {comparison}" for comparison in comparisons])


def _any_of(conditions: Sequence[str]) -> str:
    """Combine ``conditions`` with OR in a balanced tree to limit recursion depth during traversal."""
    mid = len(conditions) // 2
    return (
        f"({_any_of(conditions[:mid])} or {_any_of(conditions[mid:])})"
        if mid
        else conditions[0]
    )
