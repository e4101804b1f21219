"""Utilities for running NumPy and Arrow code on size-bounded batches of a DataFrame."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lockstep.workspace import Folder, application_scratch

SLICE_BYTES = 4 << 20

Columns = Mapping[str, object]


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors, so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, application_scratch(spark))
    name = f"library-{folder.path.rpartition('-')[2]}.zip"
    folder.create(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting each to its type in ``schema``."""
    values = ((columns[field.name], field.type) for field in schema)
    arrays = [
        value.cast(dtype) if isinstance(value, pa.Array) else pa.array(value, dtype)
        for value, dtype in values
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the record batches of each partition through ``func``."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_batch(columns, output_schema) for columns in func(batches)),
        schema,
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices of about ``size`` bytes of column ``by``, exceeded by at most one row."""
    return map_partitions(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in slice_batch(batch, by, size)
        ),
        schema,
    )


def slice_batch(batch: pa.RecordBatch, by: str, size: int) -> Iterator[pa.RecordBatch]:
    starts = run_starts(flatten_strings(batch[by])[1][:-1] // size)
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``sizes[i]``."""
    shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return shifts + np.arange(len(shifts))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in an array of ``total`` values."""
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], total
    return ends - starts


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Arrow emits an empty word for leading or trailing whitespace.
        empty_code = pc.index(distinct, "").as_py()
        if empty_code < 0:
            return cls(distinct, codes, offsets)
        empty_indices = np.flatnonzero(codes == empty_code)
        distinct = pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]])
        return cls(
            distinct,
            np.delete(codes - (codes > empty_code), empty_indices),
            offsets - empty_indices.searchsorted(offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return np.bincount(
            sizes_to_segment_ids(self.sizes), values[self.codes], len(self.sizes)
        )

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``lists`` over the words of each text, given one list per distinct word."""
        gathered = lists.take(self.codes)
        return list_array(gathered.offsets.to_numpy()[self.offsets], gathered.values)
