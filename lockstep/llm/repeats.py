"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of the given length. Its *anchor* is its minimizer: the substring of a third
of that length with the smallest hash. Equal windows therefore have equal anchors at any position.
Consecutive windows that share an anchor form a *passage*, and all passages of an anchor form a shard.
Each shard is concatenated and suffix-sorted so that equal windows are adjacent, and all but the first
occurrence are marked as repeats. Passages whose anchor is unique in the corpus are never shuffled,
and identical passages are added to the suffix array only once.

Skewed anchors, which have too many passages for one shard, are not sampled. Their passages are
deduplicated before the shuffle and split into pieces with longer anchors, down to single windows if needed.

Long texts are read in overlapping chunks (*stretches*) to bound the block size. In a run with a short
period, each passage repeats the previous one. These periodic repeats are marked immediately and never copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    flatten_strings,
    list_array,
    map_partitions,
    map_slices,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_lengths,
    run_starts,
    splitmix64_mix,
)
from lockstep.llm.documents import materialize, text_or_empty
from lockstep.llm.suffix_array import build_suffix_arrays
from lockstep.llm.tally import with_corpus_totals
from lockstep.operators.skew import salted_join

# Document sort key: the id, plus a text hash that breaks ties between rows with the same id.
_DOCUMENT_KEY = ["rank", "tie"]
_CHAINS_SCHEMA = """rank bigint, tie bigint, start int, bytes binary,
    passages array<struct<anchor: bigint, crowd: bigint, skip: int, windows: int, lead: int>>"""
_MARKS_SCHEMA = "rank bigint, tie bigint, start int, windows int, verdict int"
_SPANS_FIELD = "spans array<struct<start: int, end: int>>"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, {_SPANS_FIELD}, kept binary"

# Window status codes for the ``verdict`` column. Higher values take precedence.
_CROWDED, _FIRST_COPY, _REPEAT = 1, 2, 3

_NARROW_WINDOWS = 8
_STRETCH_WINDOWS = 1 << 18
_CHAIN_PASSAGES = 16
_MARKS_PER_BATCH = 1 << 19
_SCAN_BYTES = 1 << 15
_SORT_BYTES = 2 << 20
# The 64-bit golden ratio constant, used as the odd base of the rolling hash.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_passages: int = 48
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per row.

    Text is processed as UTF-8 bytes. A byte is removed if it is part of a ``length``-byte substring that
    also starts earlier, either in a document with a smaller id or in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. Spans are maximal and
    end-exclusive, and may split a multibyte character. ``shard_passages`` limits the size of each suffix
    array and does not affect the result.

    Null text is treated as empty and null ids sort first. Different texts with the same id are ordered by
    hash. Duplicate rows count as one document and each receive its result. Other columns are ignored, and
    empty input returns no rows. A very long text, however repetitive, needs a few times its size in memory.
    """
    if length < 1 or shard_passages < 1:
        raise ValueError("length and shard_passages must be positive")
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("rank"),
        F.xxhash64(text_or_empty()).alias("tie"),
        text_or_empty().cast("binary").alias("text"),
    )
    last_window = f"length(text) - {length}"
    chunks = (
        texts.filter(f"{last_window} >= 0")
        .selectExpr(
            *_DOCUMENT_KEY,
            "text",
            f"explode(sequence(0, {last_window}, {_STRETCH_WINDOWS})) as start",
        )
        .withColumn(
            "text",
            F.expr(f"substring(text, start + 1, {_STRETCH_WINDOWS + length - 1})"),
        )
    )
    chains = materialize(
        with_corpus_totals(
            chunks,
            [*_DOCUMENT_KEY, "start"],
            partial(_Passages, length=length),
            _CHAINS_SCHEMA,
        )
    )
    passages = chains.selectExpr(*_DOCUMENT_KEY, "start", "bytes", "inline(passages)")
    periodic_marks = passages.filter("bytes is null").selectExpr(
        *_DOCUMENT_KEY, "start", "windows", f"{_REPEAT} as verdict"
    )
    bytes_expr = f"substring(bytes, skip + 1, windows + {length - 1}) as bytes"
    candidates = passages.filter("bytes is not null")
    candidates = candidates.selectExpr(
        "anchor", "crowd", *_DOCUMENT_KEY, "start + skip as start", "lead", bytes_expr
    )

    fits_in_shard = F.col("crowd") <= shard_passages
    skewed = candidates.filter(~fits_in_shard)
    subpassages = materialize(
        _get_first_occurrences(
            _split_passages(_get_first_occurrences(skewed), _NARROW_WINDOWS, length)
        )
    )
    anchor_counts = subpassages.groupBy("anchor").agg(F.count("*").alias("crowd"))
    subpassages = materialize(
        salted_join(subpassages, anchor_counts, ["anchor"], ["bytes"])
    )
    single_windows = _get_first_occurrences(
        _split_passages(subpassages.filter(~fits_in_shard), 1, length)
    )

    shards = (
        candidates.unionByName(subpassages)
        .filter(fits_in_shard & (F.col("crowd") > 1))
        .drop("lead")
    )
    # Suffix-sort shards of the same size together so that no shard becomes a straggler.
    sorted_shards = shards.repartition("anchor").sortWithinPartitions(
        "crowd", "anchor", *_DOCUMENT_KEY, "start"
    )
    marks = (
        map_partitions(
            sorted_shards,
            partial(_find_repeats_in_shards, length=length),
            _MARKS_SCHEMA,
        )
        .union(_mark_passages(skewed, _CROWDED, length))
        .union(_mark_passages(subpassages.filter(fits_in_shard), _FIRST_COPY, length))
        .union(_mark_passages(single_windows, _FIRST_COPY, length))
        .union(periodic_marks)
    )
    # There can be one mark per byte, so merge marks within each chunk before aggregating by document.
    chunk_marks = marks.groupBy(
        *_DOCUMENT_KEY, F.expr(f"start div {_STRETCH_WINDOWS}")
    ).agg(F.expr("collect_list(struct(start, windows, verdict)) as marks"))
    chunk_spans = map_partitions(
        chunk_marks,
        partial(_marks_to_spans, length=length),
        f"rank bigint, tie bigint, {_SPANS_FIELD}",
    )
    spans = materialize(
        chunk_spans.groupBy(*_DOCUMENT_KEY).agg(
            F.expr("flatten(sort_array(collect_list(spans))) as spans")
        )
    )
    return map_slices(
        texts.join(spans, _DOCUMENT_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _anchor_length(length: int) -> int:
    return max(length // 3, 1)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor position for each window of ``data`` and the rolling hash at each position."""
    anchor_length = _anchor_length(length)
    num_powers = _SCAN_BYTES + length
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_ROLLING_HASH_BASE, num_powers)[: len(data)], out=sums[1:])
    hashes = splitmix64_mix(
        (sums[anchor_length:] - sums[:-anchor_length])
        * _powers(pow(_ROLLING_HASH_BASE, -1, 1 << 64), num_powers)[
            : len(sums) - anchor_length
        ]
    )
    # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    num_candidates = length - anchor_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.view(np.int64) & 0xFFFFFFFF, hashes


class _Passages:
    """Passages extracted from a block of text chunks. Each chunk must be at least one window long."""

    def __init__(self, block: pa.RecordBatch, length: int):
        self.block, self.length = block, length
        self.data, self.offsets = flatten_strings(block["text"])
        passage_parts, periodic_runs = [], []
        for offset in range(0, len(self.data) - length + 1, _SCAN_BYTES):
            data = self.data[offset : offset + _SCAN_BYTES + length - 1]
            anchor_pos, hashes = _find_anchors(data, length)
            first, last = self.offsets.searchsorted(
                [offset + 1, offset + len(anchor_pos) + length]
            )
            for end in (self.offsets[first:last] - offset).tolist():
                anchor_pos[max(end - length + 1, 0) : end] = -1
            starts = run_starts(anchor_pos)
            windows = run_lengths(starts, len(anchor_pos))
            starts, windows = (
                starts[anchor_pos[starts] >= 0],
                windows[anchor_pos[starts] >= 0],
            )
            anchor_pos, chunk_ids = anchor_pos[starts], self._stretch_of(
                offset + starts
            )
            is_periodic = _flag_periodic_repeats(
                data, starts, windows, anchor_pos, hashes[anchor_pos], chunk_ids, length
            )
            periodic_runs.append(
                _merge_intervals(
                    offset + starts[is_periodic],
                    offset + (starts + windows)[is_periodic],
                )
            )
            passage_parts.append(
                [
                    values[~is_periodic]
                    for values in (
                        offset + starts,
                        windows,
                        anchor_pos - starts,
                        hashes[anchor_pos],
                    )
                ]
            )
        self.starts, self.windows, self.leads, anchors = map(
            np.concatenate, zip(*passage_parts)
        )
        self.echo_starts, self.echo_ends = map(np.concatenate, zip(*periodic_runs))
        # Anchor hashes are minima, so rehash them to remove the bias toward small values.
        self.hashes = splitmix64_mix(anchors)

    def report(self, totals: np.ndarray) -> Columns:
        """Return passages with non-unique anchors, packing adjacent ones into short chains to copy their bytes once.

        ``skip`` is a passage's byte offset in its chain, and ``lead`` is the anchor's byte offset in the
        passage. Runs of periodic repeats are appended as chains with null ``bytes``.
        """
        shared = np.flatnonzero(totals > 1)
        starts, windows = self.starts[shared], self.windows[shared]
        chain_heads = run_starts(
            starts
            - sizes_to_offsets(windows)[:-1]
            + self._stretch_of(starts)
            + shared // _CHAIN_PASSAGES
        )
        chain_sizes = run_lengths(chain_heads, len(shared))
        ends = (starts + windows)[chain_heads + chain_sizes - 1] + self.length - 1
        data = self.data.tobytes()
        chains = [
            data[start:end]
            for start, end in zip(starts[chain_heads].tolist(), ends.tolist())
        ]
        zeros = np.zeros_like(self.echo_starts)
        fields = {
            "anchor": (self.hashes[shared].view(np.int64), zeros),
            "crowd": (totals[shared], zeros),
            "skip": (starts - starts[chain_heads].repeat(chain_sizes), zeros),
            "windows": (windows, self.echo_ends - self.echo_starts),
            "lead": (self.leads[shared], zeros),
        }
        passages = pa.StructArray.from_arrays(
            [np.concatenate(parts) for parts in fields.values()], list(fields)
        )
        starts = np.concatenate([starts[chain_heads], self.echo_starts])
        chunk_ids = self._stretch_of(starts)
        return {
            **{name: self.block[name].take(chunk_ids) for name in _DOCUMENT_KEY},
            "start": starts
            - self.offsets[chunk_ids]
            + self.block["start"].to_numpy()[chunk_ids],
            "bytes": chains + [None] * len(zeros),
            "passages": list_array(
                sizes_to_offsets(np.concatenate([chain_sizes, zeros + 1])), passages
            ),
        }

    def _stretch_of(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, side="right") - 1


def _flag_periodic_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    anchor_pos: np.ndarray,
    anchors: np.ndarray,
    chunk_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag passages that share the previous passage's anchor and exactly match the bytes one period earlier.

    The period is the distance between the two anchors.
    """
    is_periodic = np.zeros(len(starts), bool)
    periods = np.diff(anchor_pos)
    is_candidate = (
        (anchors[1:] == anchors[:-1])
        & (chunk_ids[1:] == chunk_ids[:-1])
        & (periods <= windows[:-1])
    )
    for period in np.unique(periods[is_candidate]).tolist():
        candidates = np.flatnonzero(is_candidate & (periods == period)) + 1
        mismatches = sizes_to_offsets(data[period:] != data[:-period])
        shifted_starts = starts[candidates] - period
        is_periodic[candidates] = (
            mismatches[shifted_starts]
            == mismatches[shifted_starts + windows[candidates] + length - 1]
        )
    return is_periodic


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals. The input must be sorted in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _get_first_occurrences(passages: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("place")
    return (
        passages.groupBy("anchor", "lead", "bytes")
        .agg(first_occurrence)
        .select("anchor", "place.*", "lead", "bytes")
    )


def _split_passages(passages: DataFrame, width: int, length: int) -> DataFrame:
    """Split passages wherever the anchor's offset in the window crosses a multiple of ``width``.

    All windows in a piece share a longer substring around the original anchor, which becomes their new anchor.
    """
    last_window = f"length(bytes) - {length}"
    min_offset_expr = f"explode(sequence(int((lead - ({last_window})) div {width}) * {width}, lead, {width})) as lowest"
    return (
        passages.selectExpr("*", min_offset_expr)
        .selectExpr(
            "*",
            f"least(lowest + {width - 1}, {length - _anchor_length(length)}) as highest",
        )
        .selectExpr(
            "*",
            "greatest(lead - highest, 0) as first",
            f"least(lead - lowest, {last_window}) as last",
        )
        .selectExpr(
            f"xxhash64(lowest, substring(bytes, lead - lowest + 1, {length} - highest + lowest)) as anchor",
            *_DOCUMENT_KEY,
            "start + first as start",
            "lead - first as lead",
            f"substring(bytes, first + 1, last - first + {length}) as bytes",
        )
    )


def _mark_passages(passages: DataFrame, verdict: int, length: int) -> DataFrame:
    return passages.selectExpr(
        *_DOCUMENT_KEY,
        "start",
        f"length(bytes) - {length - 1} as windows",
        f"{verdict} as verdict",
    )


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for passages in _rebatch_by_anchor(batches):
        row_indices, starts, windows = _find_repeats(passages, length)
        doc_keys = {name: passages[name].take(row_indices) for name in _DOCUMENT_KEY}
        yield {
            **doc_keys,
            "start": starts,
            "windows": windows,
            "verdict": np.full(len(row_indices), _REPEAT),
        }


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into batches of a few megabytes, splitting only at anchor boundaries."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= _SORT_BYTES:
            passages = pa.concat_batches(buffered)
            last_shard_start = run_starts(passages["anchor"].to_numpy())[-1]
            yield passages.slice(0, last_shard_start)
            buffered = [passages.slice(last_shard_start)]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_repeats(
    passages: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, document offset and window count for each run of repeated windows in complete shards."""
    anchors = passages["anchor"].to_numpy()
    starts = passages["start"].to_numpy()
    sizes = np.diff(flatten_strings(passages["bytes"])[1])
    shard_ids = sizes_to_segment_ids(run_lengths(run_starts(anchors), len(anchors)))
    content_ids = passages["bytes"].dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(passages), bool)
    is_duplicate[np.unique(shard_ids << 32 | content_ids, return_index=True)[1]] = False
    # Windows in the same passage contain its anchor at different offsets, so they cannot be duplicates of each other.
    rows = np.flatnonzero(
        ~is_duplicate & (np.bincount(shard_ids, ~is_duplicate)[shard_ids] > 1)
    )

    data, offsets = flatten_strings(passages["bytes"].take(rows))
    repeat_pos = _find_repeated_windows(
        data,
        offsets,
        np.append(offsets[run_starts(shard_ids[rows])], len(data)),
        length,
    )
    passage_ids = offsets.searchsorted(repeat_pos, side="right") - 1
    runs = run_starts(repeat_pos + passage_ids - np.arange(len(repeat_pos)))
    passage_ids = passage_ids[runs]
    duplicate_rows = np.flatnonzero(is_duplicate)
    return (
        np.concatenate([rows[passage_ids], duplicate_rows]),
        np.concatenate(
            [
                starts[rows[passage_ids]] + repeat_pos[runs] - offsets[passage_ids],
                starts[duplicate_rows],
            ]
        ),
        np.concatenate(
            [run_lengths(runs, len(repeat_pos)), sizes[duplicate_rows] - length + 1]
        ),
    )


def _find_repeated_windows(
    data: np.ndarray, passages: np.ndarray, shard_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions of windows that duplicate an earlier window in the same shard."""
    if not len(data):
        return np.empty(0, np.int64)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(passages[:-1], np.diff(passages) - length + 1)] = True
    suffixes = build_suffix_arrays(data, shard_offsets)
    suffixes = suffixes[is_window_start[suffixes]]
    window_bytes = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=1)[
        suffixes
    ]
    group_starts = np.flatnonzero(
        np.concatenate([[True], window_bytes[1:] != window_bytes[:-1]])
    )
    first_occurrences = np.minimum.reduceat(suffixes, group_starts).repeat(
        run_lengths(group_starts, len(suffixes))
    )
    return np.sort(suffixes[suffixes > first_occurrences])


def _marks_to_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Convert each row's marks into byte spans to remove. Positions store the row index in their high 32 bits."""
    for batch in batches:
        slice_starts = run_starts(
            batch["marks"].offsets.to_numpy()[:-1] // _MARKS_PER_BATCH
        ).tolist()
        for rows in (
            batch[start:end]
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)])
        ):
            starts, windows, verdicts = (
                field.to_numpy() for field in rows["marks"].flatten().flatten()
            )
            starts = (
                sizes_to_segment_ids(rows["marks"].value_lengths().to_numpy()) << 32
                | starts
            )
            boundaries, boundary_ids = np.unique(
                np.stack([starts, starts + windows]), return_inverse=True
            )
            is_repeat = np.zeros(len(boundaries), bool)
            for verdict in (_CROWDED, _FIRST_COPY, _REPEAT):
                opened, closed = (
                    np.bincount(ids[verdicts == verdict], minlength=len(boundaries))
                    for ids in boundary_ids
                )
                is_repeat[np.cumsum(opened - closed) > 0] = verdict != _FIRST_COPY
            repeats = np.flatnonzero(is_repeat)
            begin, end = _merge_intervals(
                boundaries[repeats], boundaries[repeats + 1] + length - 1
            )
            yield {
                **{name: rows[name] for name in _DOCUMENT_KEY},
                "spans": _build_span_lists(begin, end, len(rows)),
            }


def _build_span_lists(begin: np.ndarray, end: np.ndarray, rows: int) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [begin & 0xFFFFFFFF, end & 0xFFFFFFFF], ["start", "end"]
    )
    return list_array((begin >> 32).searchsorted(np.arange(rows + 1)), spans)


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_strings(batch["text"])
    row_bits = (
        sizes_to_segment_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
        << 32
    )
    begin, end = _merge_intervals(
        *(row_bits | field.to_numpy() for field in batch["spans"].flatten().flatten())
    )
    spans = _build_span_lists(begin, end, len(batch))
    boundaries = np.stack([begin, end], axis=1).ravel()
    sizes = np.diff(
        offsets[boundaries >> 32] + (boundaries & 0xFFFFFFFF),
        prepend=0,
        append=len(data),
    )
    kept_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": spans,
        "kept": _to_binary_array(
            kept_bytes,
            offsets - sizes_to_offsets(end - begin)[spans.offsets.to_numpy()],
        ),
    }
