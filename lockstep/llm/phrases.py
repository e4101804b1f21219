"""Compute exact per-language counts of all frequent phrases without shuffling the corpus text.

Apriori-safe candidates are compiled into size-bounded double-array tries, which are broadcast one at a time.
Each task traverses the trie from all positions of a shard at once, one word per step, and counts visits
to accepting states. Spark then sums the partial counts across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    table_to_batch,
    list_array,
    map_partitions,
    sizes_to_offsets,
    concat_ranges,
)
from lockstep.llm.documents import materialize_with_row_ids, materialize
from lockstep.llm.double_array import ROOT, DoubleArray
from lockstep.llm.phrase_candidates import find_candidates, apply_bloom_filters
from lockstep.llm.phrase_text import Shard, encode_shards

TRIE_BYTES = 32 << 20
MAX_TRIES = 16

_BYTES_PER_CANDIDATE = 16
_COUNTS_PER_ROW = 4_096
_TRIE_SCHEMA = "trie bigint, symbols array<string>, base array<int>, check array<int>, ends array<int>, serials array<long>"


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    trie_bytes: int = TRIE_BYTES,
    max_tries: int = MAX_TRIES,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for each phrase that occurs at least ``min_count`` times.

    ASCII letters are lowercased. Text is split into segments on ``.,;:!?`` and line breaks, then into words
    on spaces and tabs. A phrase is up to ``max_words`` consecutive words of one segment, joined by single
    spaces. Occurrences may overlap. The empty phrase holds the total word count for its language.

    Each trie holds about ``trie_bytes`` of candidates and requires one pass over the corpus. If more than
    ``max_tries`` tries would be needed, counting falls back to a single shuffle with the same result.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are each counted, and other
    columns are ignored. Long texts are loaded in full and need about 25 times their size in memory. Empty
    input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    shards = encode_shards(docs)
    candidate_phrases, bloom_filters = find_candidates(shards, min_count, max_words)
    candidates = materialize_with_row_ids(
        candidate_phrases.union(shards.select("lang", F.lit("")).distinct())
    )
    total_bytes = (
        candidates.selectExpr(
            f"sum(octet_length(lang || phrase) + {_BYTES_PER_CANDIDATE})"
        ).first()[0]
        or 0
    )
    num_tries = math.ceil(total_bytes / trie_bytes)
    if 0 < num_tries <= max_tries:
        counts = candidates.join(
            _count_with_tries(shards.drop("counts"), candidates, num_tries), "serial"
        ).drop("serial")
    else:
        counts = _count_by_shuffle(shards.drop("counts"), bloom_filters)
    frequent = materialize(
        counts.filter((F.col("count") >= min_count) | (F.col("phrase") == ""))
    )
    for bloom_filter in bloom_filters:
        bloom_filter.unpersist()
    return frequent


def _count_with_tries(
    shards: DataFrame, candidates: DataFrame, num_tries: int
) -> DataFrame:
    """Return the ``count`` per candidate ``serial``. Tries are built on executors and broadcast one at a time."""
    bucketed = candidates.withColumn(
        "trie", F.pmod(F.xxhash64("lang", "phrase"), F.lit(num_tries))
    )
    tries = materialize(
        bucketed.groupBy("trie").applyInArrow(
            lambda group: _PhraseTrie.build(group), _TRIE_SCHEMA
        ),
        large_rows=True,
    )
    counts_per_trie = []
    for (trie_id,) in tries.select("trie").collect():
        row = tries.filter(F.col("trie") == trie_id).drop("trie").toArrow()
        trie = shards.sparkSession.sparkContext.broadcast(_PhraseTrie.of(row))
        partial_counts = map_partitions(
            shards, partial(_count_partition, trie=trie), "first int, counts binary"
        )
        totals = map_partitions(
            partial_counts.repartition("first"),
            partial(_sum_partial_counts, trie=trie),
            "serial long, count long",
        )
        counts_per_trie.append(materialize(totals))
        trie.unpersist()
    return reduce(DataFrame.union, counts_per_trie)


def _count_partition(
    batches: Iterator[pa.RecordBatch], trie: Broadcast
) -> Iterator[Columns]:
    """Yield the partition's candidate counts in chunks, each keyed by the index of its ``first`` candidate."""
    counts = sum(
        map(trie.value.count, Shard.all_of(batches)),
        np.zeros(len(trie.value.serials), np.int64),
    )
    chunk_starts = (
        np.unique(np.flatnonzero(counts) // _COUNTS_PER_ROW) * _COUNTS_PER_ROW
    )
    yield {
        "first": chunk_starts,
        "counts": [
            counts[i : i + _COUNTS_PER_ROW].astype("<i8").tobytes()
            for i in chunk_starts
        ],
    }


def _sum_partial_counts(
    batches: Iterator[pa.RecordBatch], trie: Broadcast
) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk_start, counts in zip(batch["first"].to_pylist(), batch["counts"]):
            totals[chunk_start] = totals.get(chunk_start, 0) + np.frombuffer(
                counts.as_buffer(), "<i8"
            )
    for chunk_start, counts in totals.items():
        yield {
            "serial": trie.value.serials[chunk_start : chunk_start + len(counts)],
            "count": counts,
        }


def _count_by_shuffle(shards: DataFrame, sieves: Sequence[Broadcast]) -> DataFrame:
    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in Shard.all_of(batches):
            words = pa.array(shard.words, pa.string())
            for length, (positions, _) in enumerate(
                apply_bloom_filters(shard, sieves), start=1
            ):
                sizes = np.full(len(positions), length)
                phrases = list_array(
                    sizes_to_offsets(sizes),
                    words.take(shard.word_at[concat_ranges(positions, sizes)]),
                )
                distinct_phrases, counts = (
                    pc.binary_join(phrases, " ").value_counts().flatten()
                )
                yield {
                    "lang": pa.repeat(shard.lang, len(distinct_phrases)),
                    "phrase": distinct_phrases,
                    "count": counts,
                }

    partial_counts = shards.selectExpr("lang", "'' as phrase", "size as count")
    if sieves:
        partial_counts = partial_counts.union(
            map_partitions(
                shards, count_candidates, "lang string, phrase string, count bigint"
            )
        )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _PhraseTrie:
    """Trie of candidates keyed by language, then words. Candidate ``serials[i]`` has accepting state ``ends[i]``.

    Each word is encoded as the bytes of its index in ``symbols``. This limits every state to 256 children,
    which keeps the arrays dense regardless of vocabulary size.
    """

    symbols: pa.Array
    states: DoubleArray
    ends: np.ndarray
    serials: np.ndarray

    @staticmethod
    def build(candidates: pa.Table) -> pa.Table:
        """Build a trie from the candidates and serialize it as a single row."""
        batch = table_to_batch(candidates)
        words = pc.split_pattern(batch["phrase"], " ")
        sizes = words.value_lengths().to_numpy() + (
            pc.binary_length(batch["phrase"]).to_numpy() > 0
        )
        nonempty_words = words.flatten().filter(pc.not_equal(words.flatten(), ""))
        symbols = pa.concat_arrays([batch["lang"], nonempty_words]).dictionary_encode()
        offsets = sizes_to_offsets(sizes)
        paths = np.empty(offsets[-1], np.int64)
        paths[
            np.concatenate([offsets[:-1], concat_ranges(offsets[:-1] + 1, sizes - 1)])
        ] = symbols.indices.to_numpy()
        symbol_bytes = list(_split_into_bytes(paths, len(symbols.dictionary)))
        states, ends = DoubleArray.build(
            np.stack(symbol_bytes, axis=1).ravel(), offsets * len(symbol_bytes)
        )
        arrays = {
            **vars(states),
            "ends": ends.astype(np.int32),
            "serials": batch["serial"],
        }
        list_columns = {
            name: list_array([0, len(values)], values)
            for name, values in arrays.items()
        }
        vocabulary = list_array([0, len(symbols.dictionary)], symbols.dictionary)
        return pa.table(
            {"trie": batch["trie"][:1], "symbols": vocabulary, **list_columns}
        )

    @classmethod
    def of(cls, row: pa.Table) -> _PhraseTrie:
        symbols, *arrays = (
            pc.list_flatten(column).combine_chunks() for column in row.columns
        )
        base, check, ends, serials = (values.to_numpy() for values in arrays)
        return cls(symbols.cast(pa.binary()), DoubleArray(base, check), ends, serials)

    def count(self, shard: Shard) -> np.ndarray:
        """Count the occurrences of each candidate in a shard."""
        vocabulary = pa.array([*shard.words, shard.lang.encode()], pa.binary())
        symbols = pc.index_in(vocabulary, self.symbols).fill_null(-1).to_numpy()
        [lang_state], [has_lang] = self._advance(np.array([ROOT]), symbols[-1:])
        positions = np.arange(len(shard.word_at) if has_lang else 0)
        token_symbols = symbols[shard.word_at]
        visited_states = [np.full(len(positions), lang_state)]
        for length in count():
            extendable = (
                np.flatnonzero(shard.continues[positions + length])
                if length
                else slice(None)
            )
            positions = positions[extendable]
            states, is_match = self._advance(
                visited_states[-1][extendable], token_symbols[positions + length]
            )
            match_indices = np.flatnonzero(is_match)
            positions = positions[match_indices]
            visited_states.append(states[match_indices])
            if not len(positions):
                return np.bincount(
                    np.concatenate(visited_states), minlength=len(self.states.base)
                )[self.ends]

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = symbols >= 0
        for symbol_byte in _split_into_bytes(symbols, len(self.symbols)):
            states, has_transition = self.states.step(states, symbol_byte)
            is_match &= has_transition
        return states, is_match


def _split_into_bytes(values: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    return (values >> shift & 255 for shift in range(0, limit.bit_length(), 8))
