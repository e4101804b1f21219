"""Tests comparing distributed operators with brute-force results on sparse keys spanning the 64-bit range."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators.ordered import (
    BLOCK_COLUMN,
    Blocks,
    first_after,
    last_before,
    max_before,
    scan,
    sum_before,
    with_rank,
)
from lockstep.operators.ranges import join_ranges, sum_over_ranges
from lockstep.operators.skew import find_hot_values, salted_join
from lockstep.workspace import settings
from tests.builders import row_multiset, table

KEYS = [
    MIN_KEY,
    MIN_KEY + 1,
    *range(-50, 150, 3),
    *range(2**62, 2**62 + 20),
    MAX_KEY - 1,
    MAX_KEY,
]


def random_ranges():
    rng = random.Random(1)
    candidate_bounds = [key + step for key in KEYS[2:-2] for step in (0, 1)]
    sampled_ranges = {
        (rng.choice(candidate_bounds), rng.choice(candidate_bounds)) for _ in range(60)
    }
    return sorted(
        sampled_ranges
        | {
            (MIN_KEY, MAX_KEY),
            (MIN_KEY, MIN_KEY),
            (MAX_KEY, MAX_KEY),
            (1, 1),
            (1, 4),
            (2, 3),
        }
    )


def test_running_aggregates_match_sequential_results(spark, either_scale):
    rng = random.Random(0)
    rows = [
        (group, key, rng.choice([None, None, None, rng.randrange(100)]))
        for group in "ab"
        for key in KEYS
    ]
    expected = Counter()
    for group, key, value in rows:
        before = [v for g, k, v in rows if g == group and k < key and v is not None]
        after = [v for g, k, v in rows if g == group and k > key and v is not None]
        aggregates = (
            sum(before),
            max(before, default=None),
            (before or [None])[-1],
            (after or [None])[0],
        )
        expected[group, key, value, *aggregates] += 1
    rng.shuffle(rows)
    result_df = scan(
        table(spark, rows, "team string, key bigint, value bigint"),
        "key",
        within=["team"],
        total=sum_before("value"),
        peak=max_before("value"),
        previous=last_before("value"),
        following=first_after("value"),
    )
    assert row_multiset(result_df) == expected


def test_ranks_are_exact_for_keys_beyond_double_precision(spark, at_scale):
    ranked_df = with_rank(
        table(spark, [(key,) for key in reversed(KEYS)], "key bigint"), "key", "rank"
    )
    assert sorted(row_multiset(ranked_df)) == [
        (key, rank) for rank, key in enumerate(KEYS)
    ]


def test_blocks_distribute_clustered_values_evenly(spark, at_scale):
    clustered_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, id, id * 1000000007) as key"
    )
    block_sizes_df = (
        Blocks.of(clustered_df, "key")
        .assign(clustered_df, "key")
        .groupBy(BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.selectExpr("max(count)").first()[0] < 1_000


def test_range_join_matches_all_containing_ranges(spark, either_scale):
    ranges = random_ranges()
    points_df = table(spark, [(key,) for key in KEYS], "key bigint")
    joined_df = join_ranges(
        points_df, "key", table(spark, ranges, "low bigint, high bigint"), "low", "high"
    )
    assert row_multiset(joined_df) == Counter(
        (low, high, key) for low, high in ranges for key in KEYS if low <= key <= high
    )


def test_range_sums_include_empty_and_inverted_ranges(spark, either_scale):
    ranges = random_ranges()
    weights = [(key, key % 7) for key in KEYS * 2]
    points_df = table(spark, weights, "key bigint, weight bigint")
    ranges_df = table(spark, ranges, "low bigint, high bigint")
    expected = Counter(
        (low, high, sum(w for key, w in weights if low <= key <= high))
        for low, high in ranges
    )
    assert (
        row_multiset(
            sum_over_ranges(points_df, "key", ranges_df, "low", "high", total="weight")
        )
        == expected
    )


def test_finds_hot_values_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(300_000).selectExpr(
        "case when id % 3 = 0 then -1 when id % 300 = 1 then -2 else id end as v"
    )
    estimates = {
        row.value: row.estimate for row in find_hot_values(values_df, "v").collect()
    }
    assert estimates.keys() == {-1, -2}
    assert abs(estimates[-1] - 100_000) <= 300 and abs(estimates[-2] - 1_000) <= 300


def test_salted_join_preserves_rows_and_spreads_hot_key_across_partitions(
    spark, at_scale
):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) as key")
    lookup_df = spark.range(0, 30_000, 3).selectExpr("id as key", "id + 1 as value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        assert row_multiset(joined_df) == row_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert (
            max(row_multiset(joined_df.select(F.spark_partition_id())).values())
            < 15_000
        )
