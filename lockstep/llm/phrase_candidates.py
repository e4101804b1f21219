"""Generate a superset of the frequent phrases without enumerating word pairs or shuffling text.

Candidates are generated one length at a time. A phrase can be frequent only if both subphrases that are one word
shorter are frequent (Agrawal and Srikant's Apriori, 1994), and only if its hash *bucket* is frequent (Park, Chen
and Yu, 1995). A bucket key is a short hash of all but the last word, followed by a short hash of the last word. Two
joins with shorter candidates therefore recover a frequent bucket's phrases, and collisions only add false positives.

The frequent buckets of each length are broadcast as a Bloom filter of bounded size (``sieves``). A saturated
filter gives more false positives but no false negatives, so no frequent phrase is missed at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import (
    Columns,
    flatten_strings,
    map_partitions,
    run_starts,
    splitmix64_mix,
)
from lockstep.llm.documents import materialize
from lockstep.llm.phrase_text import Shard
from lockstep.operators.skew import salted_join

# Bloom filters are capped at 32 MB. A hash's low bits select a 64-bit word, and these shifts select three bits in it.
_MAX_SIEVE_WORDS = 1 << 22
_BLOOM_SHIFTS = (22, 28, 34)

_WORD_BITS = 28
_WORD_MASK = np.uint64((1 << _WORD_BITS) - 1)
_MAX_BUFFERED_BUCKETS = 2 << 20


def find_candidates(
    shards: DataFrame, min_count: int, max_words: int
) -> tuple[DataFrame, list[Broadcast]]:
    """Return distinct (``lang``, ``phrase``) rows covering every frequent phrase, and one Bloom filter per length."""
    sc = shards.sparkSession.sparkContext
    positions = shards.select("lang", "words", "positions")
    groups = max(
        math.ceil((shards.agg(F.sum("size")).first()[0] or 0) / _MAX_BUFFERED_BUCKETS),
        sc.defaultParallelism,
    )
    levels = [_find_frequent_words(shards, min_count)]
    bloom_filters = []
    while count := levels[-1].count():
        bloom_filters.append(sc.broadcast(_build_bloom_filter(levels[-1], count)))
        if len(levels) == max_words:
            break
        buckets = _find_frequent_buckets(
            positions, tuple(bloom_filters), groups, min_count
        )
        levels.append(_resolve_bucket_phrases(buckets, levels[-1], levels[0]))
    return reduce(DataFrame.union, levels).drop("hash"), bloom_filters


def apply_bloom_filters(
    shard: Shard, sieves: Sequence[Broadcast]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length n starting at 1, yield the start positions of the n-grams that pass its Bloom filter.

    Each result also includes the bucket keys of the (n + 1)-grams whose prefix and suffix n-grams both passed.
    """
    word_hashes = _hash_words(repeat(_language_seed(shard.lang)), shard.words)
    positions = np.flatnonzero(
        _might_contain(sieves[0].value, word_hashes)[shard.word_at]
    )
    hashes = word_hashes[shard.word_at[positions]]
    for length in range(1, len(sieves) + 1):
        extendable = np.flatnonzero(
            (positions[1:] == positions[:-1] + 1) & shard.continues[positions[1:]]
        )
        extended_positions = positions[extendable]
        buckets = (
            hashes[extendable] & ~_WORD_MASK
            | word_hashes[shard.word_at[extended_positions + length]] & _WORD_MASK
        )
        yield positions, buckets
        if length < len(sieves):
            hashes = splitmix64_mix(buckets)
            matches = np.flatnonzero(_might_contain(sieves[length].value, hashes))
            positions = extended_positions[matches]
            hashes = hashes[matches]


def _language_seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


def _hash_words(seeds: Iterable[int], words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, seeds), np.uint64, len(words))


def _find_frequent_words(shards: DataFrame, min_count: int) -> DataFrame:
    def with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = _hash_words(
                map(_language_seed, batch["lang"].to_pylist()),
                batch["phrase"].cast(pa.binary()).to_pylist(),
            )
            yield {
                "lang": batch["lang"],
                "phrase": batch["phrase"],
                "hash": hashes.view(np.int64),
            }

    words = shards.selectExpr(
        "lang", "inline(arrays_zip(split(words, ' '), counts)) as (phrase, count)"
    )
    frequent = (
        words.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    return materialize(
        map_partitions(frequent, with_hashes, "lang string, phrase string, hash bigint")
    )


def _build_bloom_filter(candidates: DataFrame, count: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(1 << (count // 2).bit_length(), _MAX_SIEVE_WORDS), np.int64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    words = candidates.groupBy(
        F.expr(f"int(hash & {len(bloom_filter) - 1}) as word")
    ).agg(F.expr(f"bit_or({mask_expr}) as bits"))
    nonzero_words = words.toArrow()
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    words = bloom_filter[hashes & (len(bloom_filter) - 1)]
    return (
        reduce(
            np.bitwise_and, (words >> (hashes >> shift & 63) for shift in _BLOOM_SHIFTS)
        )
        & 1
        == 1
    )


def _find_frequent_buckets(
    shards: DataFrame, sieves: Sequence[Broadcast], groups: int, min_count: int
) -> DataFrame:
    """Find frequent buckets by counting map-side, then shuffling packed arrays into ``groups`` groups of bounded size."""

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        buckets, counts = (
            flatten_strings(partial_counts[name].combine_chunks())[0]
            for name in ("buckets", "counts")
        )
        buckets, inverse = np.unique(buckets.view("<u8"), return_inverse=True)
        frequent = buckets[np.bincount(inverse, counts.view("<u4")) >= min_count]
        return pa.table(
            {
                "bucket": frequent.view(np.int64),
                "hash": splitmix64_mix(frequent).view(np.int64),
            }
        )

    count_partition = partial(_count_buckets, sieves=sieves, groups=groups)
    partial_counts = map_partitions(
        shards, count_partition, "group bigint, buckets binary, counts binary"
    )
    return materialize(
        partial_counts.groupBy("group").applyInArrow(
            merge_counts, "bucket bigint, hash bigint"
        )
    )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], sieves: Sequence[Broadcast], groups: int
) -> Iterator[Columns]:
    def count_and_pack(buffer: list[np.ndarray]) -> Columns:
        buckets, counts = np.unique(np.concatenate(buffer), return_counts=True)
        group_ids = (splitmix64_mix(buckets) % np.uint64(groups)).astype(
            np.min_scalar_type(groups)
        )
        order = group_ids.argsort(kind="stable")
        starts = run_starts(group_ids[order])
        arrays = {
            "buckets": buckets[order].astype("<u8"),
            "counts": counts[order].astype("<u4"),
        }
        payloads = {
            name: [chunk.tobytes() for chunk in np.split(array, starts)[1:]]
            for name, array in arrays.items()
        }
        return {"group": group_ids[order[starts]], **payloads}

    buffer, buffer_size = [], 0
    for shard in Shard.all_of(batches):
        *_, (_, buckets) = apply_bloom_filters(shard, sieves)
        buffer.append(buckets)
        if (buffer_size := buffer_size + len(buckets)) >= _MAX_BUFFERED_BUCKETS:
            yield count_and_pack(buffer)
            buffer, buffer_size = [], 0
    if buffer_size:
        yield count_and_pack(buffer)


def _resolve_bucket_phrases(
    buckets: DataFrame, prefixes: DataFrame, words: DataFrame
) -> DataFrame:
    prefix_expr = f"shiftright({{}}, {_WORD_BITS}) as head"
    last_word_expr = f"{{}} & {_WORD_MASK} as last"
    bucket_keys = buckets.selectExpr(
        "hash", prefix_expr.format("bucket"), last_word_expr.format("bucket")
    )
    with_prefixes = salted_join(
        bucket_keys,
        prefixes.selectExpr("lang", "phrase", prefix_expr.format("hash")),
        ["head"],
        ["hash"],
    )
    last_words = words.selectExpr(
        "lang as lang_of_word", "phrase as word", last_word_expr.format("hash")
    )
    phrases = salted_join(
        with_prefixes, last_words, ["last"], ["hash"], like=bucket_keys
    ).filter("lang = lang_of_word")
    return materialize(
        phrases.selectExpr("lang", "concat(phrase, ' ', word) as phrase", "hash")
    )
