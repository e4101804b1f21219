"""Range-partitioned tables, where the cost of reading or writing a few keys depends only on the ranges they touch.

Rows are stored as Parquet, partitioned by key range and sorted by key within each file. Patches are
copy-on-write: they write new directories for the affected ranges and publish them in place of the old
ones, leaving all other files untouched. Unlike an in-place partition overwrite, this is atomic for
readers, is crash-safe, and can leave a range empty.

Inserts tend to concentrate in a few ranges (only the last one if keys are increasing), so each patch would
rewrite more and more data. Oversized ranges can therefore be split. A range number is only an identifier,
so a split does not affect the files of other ranges.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import DestinationNotEmpty, NotReady, StaleWriter, UnsupportedTable
from lockstep.model import MAX_KEY
from lockstep.operators.chunks import key_pages
from lockstep.operators.compare import require_same_schema
from lockstep.operators.keys import require_primary_key
from lockstep.operators.lookup import SPANS_PER_SCAN, KeySet, fetch, near
from lockstep.operators.merge import apply_edits
from lockstep.sources.versions import PARTS_DIR, VERSIONS_DIR, Parts, Version
from lockstep.workspace import (
    input_bytes,
    stage_with_metrics,
    create_literal_table,
    stage,
)

RANGE_BYTES_KEY = "spark.lockstep.rangeBytes"
RANGE_NO_COLUMN = "range-no"
MAX_RANGES = 131_072

# A range is split once its row count exceeds this multiple of the target size.
SPLIT_THRESHOLD_FACTOR = 2

# A fetch plans at most _MAX_SCANS scans. A scan of up to _KEYS_PER_SCAN keys filters on each key individually.
_MAX_SCANS = 512
_KEYS_PER_SCAN = 256


def ranges_for(rows: DataFrame) -> int:
    """Return the number of ``spark.lockstep.rangeBytes`` ranges needed for the input size of ``rows``, or 1 if unknown."""
    size_bytes = input_bytes(rows)
    bytes_per_range = int(rows.sparkSession.conf.get(RANGE_BYTES_KEY, str(256 << 20)))
    return (
        1
        if size_bytes >= MAX_KEY
        else min(max(math.ceil(size_bytes / bytes_per_range), 1), MAX_RANGES)
    )


def range_number(key: Column, bounds: np.ndarray) -> Column:
    """Count the ascending ``bounds`` that are less than ``key``, using a binary search with full 64-bit precision."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds.tolist())), "array<bigint>")
    strides = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(bounds_array, idx + stride - 1) < key, idx + stride
        ).otherwise(idx),
    )


@dataclass(frozen=True)
class _RangeLayout:
    """Range ``numbers`` in key order, with the inclusive upper ``bounds`` of all ranges except the last."""

    numbers: np.ndarray
    bounds: np.ndarray

    def number_of(self, key: Column) -> Column:
        numbers_array = F.from_json(
            F.lit(json.dumps(self.numbers.tolist())), "array<int>"
        )
        return F.get(numbers_array, range_number(key, self.bounds))

    def ranges_of(self, keys: DataFrame) -> set[int]:
        return {
            range_no
            for (range_no,) in keys.select(self.number_of(F.col("key")))
            .distinct()
            .collect()
        }

    def cut_after(self, split_keys: np.ndarray) -> _RangeLayout:
        """Add a range ending at each of the ascending ``split_keys``. The remainder of a split range keeps its number."""
        indices = self.bounds.searchsorted(split_keys)
        new_numbers = len(self.numbers) + np.arange(len(split_keys))
        return _RangeLayout(
            np.insert(self.numbers, indices, new_numbers),
            np.insert(self.bounds, indices, split_keys),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        ranges = zip(self.numbers.tolist(), [*self.bounds.tolist(), MAX_KEY])
        rows = [{"range_no": range_no, "max_key": bound} for range_no, bound in ranges]
        return create_literal_table(
            spark, rows, "range_no int, max_key bigint"
        ).coalesce(1)


class RangePartitionedRows(Version):
    """A version whose ``rows`` table may be partitioned by the key ranges in its ``range_bounds`` table."""

    @property
    def key(self) -> str:
        return self.facts["key"]

    @property
    def is_in_ranges(self) -> bool:
        parts = self.tables["rows"]
        return (
            self.holds("range_bounds")
            and parts.unwritten is None
            and all(f"/{RANGE_NO_COLUMN}=" in p for p in parts.paths)
        )

    @property
    def range_folders(self) -> dict[int, str]:
        """The partition directory of each non-empty range, keyed by range number."""
        return {
            int(path.rpartition("=")[2]): path for path in self.tables["rows"].paths
        }

    @property
    def numbered_rows(self) -> DataFrame:
        """Each stored ``row`` with the ``range_no`` of its partition directory."""
        file_path = F.col("_metadata.file_path") if self.holds("rows") else F.lit(None)
        return self.read("rows").select(
            F.struct("*").alias("row"), _parse_range_number(file_path)
        )

    def laid_out(self, rows: DataFrame, ranges: int) -> Self:
        """Write ``rows`` in ``ranges`` key ranges of equal row count. The last range may be smaller.

        A key belongs to the first range whose upper bound covers it, or else to the last. Edits never change the bounds.
        """
        if not 1 <= ranges <= MAX_RANGES:
            raise ValueError(f"a table has from 1 to {MAX_RANGES} ranges")
        keys, row_count = stage_with_metrics(
            rows.select(F.col(self.key).alias("key")), "count(*)"
        )
        pages = key_pages(keys, max(-(-row_count // ranges), 1))
        [bounds] = self.write(
            range_bounds=pages.selectExpr("int(page_no) as range_no", "max_key")
        )
        version = self.replace(range_bounds=bounds)
        return version._with_ranges(rows, version._layout(), kept={})

    def with_patch(self, edits: DataFrame) -> Self:
        """Apply staged edits, at most one ``(key, op, row)`` per key. Only affected ranges are read and rewritten."""
        layout = self._layout()
        range_paths = self.range_folders
        if not (affected := layout.ranges_of(edits)):
            return self
        patched = apply_edits(self._read_ranges(range_paths, affected), edits, self.key)
        return self._with_ranges(
            patched,
            layout,
            {
                range_no: range_paths[range_no]
                for range_no in range_paths.keys() - affected
            },
        )

    def split_ranges(self, range_rows: int | None = None) -> Self:
        """Split each range with more than twice ``range_rows`` rows into ranges of ``range_rows``, and publish.

        ``range_rows`` defaults to the number of average-sized rows that fit in ``spark.lockstep.rangeBytes``.
        No rows change, and no column data is read from other ranges. A stream can keep appending edits, but
        the split raises ``StaleWriter`` if another job concurrently replaces the stored rows. This is a no-op
        for a table that is not range-partitioned.
        """
        if range_rows is not None and range_rows < 1:
            raise ValueError("a range has at least one row")
        current = self.reopened()
        split_version = (
            current._with_split(range_rows)
            if current.is_in_ranges and current.holds("rows")
            else current
        )

        def apply_split(latest: Self) -> Self:
            if latest.tables["rows"].paths != current.tables["rows"].paths:
                raise StaleWriter(
                    f"another job has replaced the rows of {self.folder.path}"
                )
            return latest.with_rows_of(split_version)

        return current if split_version is current else current.update(apply_split)

    def with_rows_of(self, other: RangePartitionedRows) -> Self:
        """Use the rows and range layout of ``other``. The files are shared, not copied."""
        shared_tables = {
            name: other.tables[name]
            for name in ("rows", "range_bounds")
            if name in other.tables
        }
        return self.replace(**shared_tables)

    def fetch(self, keys: KeySet) -> DataFrame:
        """Return the rows matching ``keys``, opening only their ranges and reading only the pages around them.

        The larger the matching ranges, the more scans the lookup is split into, each with its own filter.
        """
        if not self.is_in_ranges:
            return fetch(self.read("rows"), self.key, keys)
        layout = self._layout()
        range_paths = self.range_folders
        if keys.listed is None:
            return keys.pick(
                self._read_ranges(range_paths, layout.ranges_of(keys.table)), self.key
            )

        def scan_keys(key_batch: np.ndarray) -> DataFrame:
            max_spans = (
                _KEYS_PER_SCAN if len(key_batch) <= _KEYS_PER_SCAN else SPANS_PER_SCAN
            )
            range_numbers = layout.numbers[layout.bounds.searchsorted(key_batch)]
            return self._read_ranges(range_paths, range_numbers.tolist()).filter(
                near(self.key, key_batch, max_spans)
            )

        rows = scan_keys(keys.listed)
        if (
            num_scans := min(
                math.ceil(len(keys.listed) / _KEYS_PER_SCAN),
                ranges_for(rows),
                _MAX_SCANS,
            )
        ) > 1:
            rows = reduce(
                DataFrame.union, map(scan_keys, np.array_split(keys.listed, num_scans))
            )
        return keys.pick(rows, self.key)

    def _layout(self) -> _RangeLayout:
        """Load the range layout. A table that was empty when partitioned has a single range."""
        ranges = self.read("range_bounds").toArrow().sort_by("max_key")
        range_numbers = (
            ranges["range_no"].to_numpy() if len(ranges) else np.zeros(1, np.int32)
        )
        return _RangeLayout(range_numbers, ranges["max_key"].to_numpy()[:-1])

    def _with_split(self, range_rows: int | None) -> Self:
        stored_rows = self.read("rows")
        file_path = F.col("_metadata.file_path")
        range_paths = self.range_folders
        rows_per_file = stored_rows.groupBy(file_path.alias("file")).count()
        row_counts = dict(
            rows_per_file.groupBy(_parse_range_number(F.col("file")))
            .sum("count")
            .collect()
        )
        target_rows = range_rows or -(
            -sum(row_counts.values()) // ranges_for(stored_rows)
        )
        if not (
            oversized := {
                range_no
                for range_no, count in row_counts.items()
                if count > SPLIT_THRESHOLD_FACTOR * target_rows
            }
        ):
            return self
        layout = self._layout()
        rows = self._read_ranges(range_paths, oversized)
        if (
            len(layout.numbers)
            + sum((row_counts[range_no] - 1) // target_rows for range_no in oversized)
            > MAX_RANGES
        ):
            raise ValueError(
                f"ranges of {target_rows} rows would be more than {MAX_RANGES}"
            )
        keys = stage(
            rows.select(_parse_range_number(file_path), F.col(self.key).alias("key"))
        )
        pages = key_pages(keys, target_rows, ["range_no"]).toArrow().sort_by("max_key")
        has_next_page = np.diff(pages["range_no"].to_numpy()) == 0
        layout = layout.cut_after(pages["max_key"].to_numpy()[:-1][has_next_page])
        [bounds] = self.write(range_bounds=layout.table(self.spark))
        unchanged_paths = {
            range_no: range_paths[range_no]
            for range_no in range_paths.keys() - oversized
        }
        return self.replace(range_bounds=bounds)._with_ranges(
            rows, layout, unchanged_paths
        )

    def _read_ranges(
        self, range_paths: dict[int, str], range_numbers: Iterable[int]
    ) -> DataFrame:
        paths = tuple(
            range_paths[range_no]
            for range_no in sorted(set(range_numbers))
            if range_no in range_paths
        )
        return Parts(self.tables["rows"].schema, paths).read(self.spark)

    def _with_ranges(
        self, rows: DataFrame, layout: _RangeLayout, kept: dict[int, str]
    ) -> Self:
        # The rebalance hint spreads a skewed range across several tasks.
        partitioned = rows.withColumn(
            RANGE_NO_COLUMN, layout.number_of(F.col(self.key))
        ).hint("rebalance", F.col(RANGE_NO_COLUMN))
        new_parts = self.write_split(
            "rows",
            partitioned.sortWithinPartitions(RANGE_NO_COLUMN, self.key),
            RANGE_NO_COLUMN,
        )
        range_paths = kept | {
            range_no: parts.paths[0] for range_no, parts in new_parts.items()
        }
        return self.replace(
            rows=Parts(
                rows.schema,
                tuple(range_paths[range_no] for range_no in sorted(range_paths)),
            )
        )


class KeyedTable(RangePartitionedRows):
    """A destination table that applies upserts and deletes by rewriting only the affected ranges."""

    @classmethod
    def store(
        cls, rows: DataFrame, key: str, path: str, ranges: int | None = None
    ) -> Self:
        """Publish ``rows`` to an empty directory. By default, ``ranges`` is derived from the input size."""
        latest = cls.latest(rows.sparkSession, path)
        if latest.number or set(latest.folder.names()) - {VERSIONS_DIR, PARTS_DIR}:
            raise DestinationNotEmpty(f"{path} is not empty")
        if (key, "bigint") not in rows.dtypes:
            raise UnsupportedTable(f"the table needs {key!r} as a 64-bit key")
        require_primary_key(rows, key)
        return latest.note(key=key).laid_out(rows, ranges or ranges_for(rows)).publish()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        latest = cls.latest(spark, path)
        if "key" not in latest.facts:
            raise NotReady(f"{path} holds no table in key ranges")
        return latest

    @property
    def rows(self) -> DataFrame:
        return self.read("rows")

    def patch(self, upserts: DataFrame, deletes: DataFrame) -> Self:
        """Upsert the full rows in ``upserts``, delete the keys in ``deletes``, and publish the result.

        The operation is idempotent. Missing or duplicate delete keys are harmless. It rejects a
        mismatched schema, and any key that is null, upserted twice, or both upserted and deleted.
        """
        require_same_schema(upserts, Parts(self.tables["rows"].schema).read(self.spark))
        key = F.col(self.key).alias("key")
        upsert_edits = upserts.select(
            key, F.lit("update").alias("op"), F.struct("*").alias("row")
        )
        delete_edits = deletes.select(key, F.lit("delete").alias("op")).distinct()
        edits = stage(upsert_edits.unionByName(delete_edits, allowMissingColumns=True))
        require_primary_key(edits, "key")
        return self.update(lambda latest: latest.with_patch(edits))


def _parse_range_number(file_path: Column) -> Column:
    return (
        F.regexp_extract(file_path, f"/{RANGE_NO_COLUMN}=([0-9]+)/[^/]*$", 1)
        .cast("int")
        .alias("range_no")
    )
