"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Two words are *near* if they differ by one code point insertion, deletion or substitution. The edit falls
in one half of the shorter word, so the other half matches exactly. Each word is assigned to the *shards*
that its halves hash to, and each shard is searched with its own FM-index. This avoids both a global
index of the vocabulary and direct pairwise comparisons.

Oversized groups that share a half are split rather than truncated. The range that may contain the edit
is bisected again, so that words must share three quarters, and so on until every group fits in a shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import arrow_schema, table_to_batch, ship_library, to_batch
from lockstep.llm.documents import ascii_lower, materialize, valid_utf8_text
from lockstep.llm.fm_index import WordIndex
from lockstep.operators.skew import salted_join
from lockstep.workspace import stage_with_metrics, parallelism

LETTERS = "A-Za-z\u00c0-\u00ff"
MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5
SHARD_WORDS = 50_000

_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"
_LETTERS_PER_WORD = 12
_SEARCH_BATCH_SIZE = 8_192


def find_spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = FORM_RATIO,
) -> DataFrame:
    """Run ``group_variants`` on the corpus words that meet ``min_length`` and ``min_count``."""
    return group_variants(
        count_words(extract_words(docs, min_length), min_length, min_count), ratio
    )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null or empty text yields no words, and long text is never truncated. Rows are not deduplicated,
    even if they share an id. Other columns are ignored.
    """
    words = F.regexp_extract_all(
        ascii_lower(valid_utf8_text()),
        F.lit(f"[{letters}]{{{max(min_length, 1)},}}"),
        0,
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the row count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows."""
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, ratio: float = FORM_RATIO, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` in a word count table.

    ``form`` is the most frequent near word (ties broken by code point order) if it is at least ``ratio``
    times as frequent as the word, and null otherwise. ``root`` is the last word in the chain of forms.

    Counts of duplicate words are summed. Null and empty words, and words without a positive count, are
    dropped. Empty input returns an empty result, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    words = _deduplicate_words(vocabulary)
    symmetric_pairs = _find_near_pairs(words, shard_words).selectExpr(
        "stack(2, word, other, other_n, other, word, n) as (word, other, other_n)"
    )
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        F.expr("count(*) as n_near"),
        F.expr("min(struct(-other_n as rarity, other)) as best"),
    )
    meets_ratio = -F.col("best.rarity") >= F.col("n") * ratio
    forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(meets_ratio, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_ratio, -F.col("best.rarity")).alias("form_n"),
        )
    )
    roots = _find_roots(
        forms.filter("form is not null").selectExpr("word", "form as root")
    )
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n"
    )


def find_near_pairs(vocabulary: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``shard_words`` bounds the index size and does not affect the result. Invalid and duplicate rows are
    handled as in ``group_variants``. Words may have any length; a search takes one step per character.
    """
    return _find_near_pairs(_deduplicate_words(vocabulary), shard_words)


def _deduplicate_words(vocabulary: DataFrame) -> DataFrame:
    word_counts = vocabulary.groupBy(valid_utf8_text("word").alias("word")).agg(
        F.sum("n").cast("long").alias("n")
    )
    return materialize(word_counts.filter("word != '' and n > 0"))


def _find_near_pairs(words: DataFrame, shard_words: int) -> DataFrame:
    """Find near pairs, sharding each word as both the shorter side (the query) and the longer side (indexed only)."""
    spark = words.sparkSession
    ship_library(spark)
    pair_sides = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) as shorter"
    ).filter("shorter > 0")
    entries = _split_large_groups(
        _bisect_entries(pair_sides.selectExpr("*", "0 as low", "shorter + 1 as high")),
        shard_words,
    )
    total_chars = entries.selectExpr("sum(length(word))").first()[0] or 0
    num_shards = max(
        math.ceil(total_chars / (shard_words * _LETTERS_PER_WORD)), parallelism(spark)
    )
    sharded = entries.withColumn("shard", F.pmod("anchor", F.lit(num_shards))).drop(
        "anchor"
    )
    num_partitions = max(
        math.ceil(total_chars / (SHARD_WORDS * _LETTERS_PER_WORD)), parallelism(spark)
    )
    schema = arrow_schema(_PAIRS_SCHEMA)
    return (
        sharded.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _search(shard, schema), _PAIRS_SCHEMA)
    )


def _bisect_entries(entries: DataFrame) -> DataFrame:
    """Emit one entry per half of the edit range ``low`` to ``high``. ``anchor`` hashes the text outside that half."""
    midpoint = "int((low + high) div 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "shorter",
        f"stack(2, low, {midpoint}, {midpoint}, high) as (low, high)",
    )
    anchor = (
        "xxhash64(shorter, low, high, left(word, low), right(word, shorter - high))"
    )
    return halves.withColumn("anchor", F.expr(anchor))


def _split_large_groups(entries: DataFrame, limit: int) -> DataFrame:
    """Recursively bisect anchor groups larger than ``limit``. Single-position groups are bounded by alphabet size."""
    group_sizes = (
        entries.filter("high - low > 1")
        .groupBy("anchor")
        .agg(F.count("*").alias("crowd"))
    )
    large_groups = materialize(group_sizes.filter(F.col("crowd") > limit))
    if large_groups.isEmpty():
        return entries
    flagged = materialize(
        salted_join(entries, large_groups, ["anchor"], ["word"], "left")
    )
    split_entries = _split_large_groups(
        _bisect_entries(flagged.filter("crowd is not null")), limit
    )
    return flagged.filter("crowd is null").drop("crowd").unionByName(split_entries)


def _search(shard: pa.Table, schema: pa.Schema) -> pa.Table:
    entries = table_to_batch(shard)
    encoded = entries["word"].dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    index = WordIndex(words.to_numpy(zero_copy_only=False))
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = entries["n"].to_numpy()
    queries = np.stack(
        [word_ids, entries["low"].to_numpy(), entries["high"].to_numpy()]
    )
    queries = queries[:, index.lengths[word_ids] == entries["shorter"].to_numpy()]
    batches = []
    for start in range(0, queries.shape[1], _SEARCH_BATCH_SIZE):
        left, right = index.neighbours(*queries[:, start : start + _SEARCH_BATCH_SIZE])
        # Equal-length words match in both directions, so keep only one of the two.
        keep_mask = (left < right) | (index.lengths[left] < index.lengths[right])
        left, right = left[keep_mask], right[keep_mask]
        pairs = {
            "word": words.take(left),
            "n": counts[left],
            "other": words.take(right),
            "other_n": counts[right],
        }
        batches.append(to_batch(pairs, schema))
    return pa.Table.from_batches(batches, schema)


def _find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its root by pointer jumping. Chains are short because counts grow along them."""
    while True:
        joined = salted_join(
            edges, edges.toDF("root", "onward"), ["root"], ["word"], "left"
        )
        joined, num_updated = stage_with_metrics(joined, "count(onward)")
        edges = joined.selectExpr("word", "coalesce(onward, root) as root")
        if not num_updated:
            return edges
