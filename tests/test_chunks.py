"""Tests for key-range chunking with sparse keys, empty tables and boundary values."""

import random

import pytest

from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators import chunks, manifests
from lockstep.operators.splitting import split_oversized
from lockstep.plans.planning import plan_backfill, resume_discovery
from lockstep.queries.warehouse import ACCOUNTS
from lockstep.sources import schemas
from lockstep.sources.replica import CHUNKS_SCHEMA
from tests.builders import JOB, make_accounts, row_multiset, table


def make_key_table(spark, keys):
    return table(spark, [(key,) for key in keys], "key bigint")


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([], [(MIN_KEY, 0, 0)]),
        (
            [MIN_KEY, 5, MAX_KEY],
            [(MIN_KEY, MIN_KEY, 1), (MIN_KEY + 1, 5, 1), (6, MAX_KEY, 1)],
        ),
    ],
)
def test_plan_covers_all_keys_up_to_upper_bound(spark, folder, keys, expected):
    plan = plan_backfill(
        JOB,
        ACCOUNTS,
        make_accounts(spark, dict.fromkeys(keys, "x")),
        folder,
        chunk_rows=1,
    )
    assert (
        sorted(row_multiset(plan.chunks.select("chunk_min", "chunk_max", "row_count")))
        == expected
    )
    assert (plan.job.upper_bound, plan.job.discovery_complete) == (
        expected[-1][1],
        True,
    )


def test_discovery_resumes_from_each_cursor_and_is_idempotent(spark, folder):
    interrupted_jobs = [
        {
            "job_id": job_id,
            "discovery_cursor": cursor,
            "upper_bound": bound,
            "discovery_complete": False,
        }
        for job_id, cursor, bound in [
            ("a", 5, 150),
            ("b", None, 120),
            ("c", 150, 900),
            ("d", MAX_KEY, MAX_KEY),
        ]
    ]
    jobs = table(spark, interrupted_jobs, schemas.JOBS)
    keys = make_key_table(spark, [5, 100, 150])
    version = resume_discovery(jobs, keys, folder, chunk_rows=1)
    assert sorted(
        row_multiset(
            version.read("chunks").select(
                "job_id", "chunk_min", "chunk_max", "row_count"
            )
        )
    ) == [
        *[("a", 6, 100, 1), ("a", 101, 150, 1)],
        *[("b", MIN_KEY, 5, 1), ("b", 6, 100, 1), ("b", 101, 120, 0)],
        ("c", 151, 900, 0),
    ]
    assert (
        version.read("jobs")
        .filter("discovery_complete and discovery_cursor = upper_bound")
        .count()
        == 4
    )
    assert resume_discovery(jobs, keys, folder).number == version.number


def test_reports_all_coverage_violation_types(spark, either_scale):
    ranges = {
        "sound": [(MIN_KEY, 10), (11, 100)],
        "wrong_start": [(1, 100)],
        "gap": [(MIN_KEY, 10), (12, 100)],
        "overlap": [(MIN_KEY, MAX_KEY), (10, 100)],
        "inverted": [(MIN_KEY, 200), (201, 100)],
        "wrong_end": [(MIN_KEY, 99)],
        "empty": [],
    }
    rows = [
        (job, attempt, *chunk, "pending")
        for job in ranges
        for chunk in ranges[job]
        for attempt in "01"
    ]
    jobs = table(
        spark, [(job, 100) for job in ranges], "job_id string, upper_bound bigint"
    )
    violations_df = manifests.find_coverage_violations(
        table(spark, rows, CHUNKS_SCHEMA), jobs
    ).select("job_id", "rule")
    assert sorted(row_multiset(violations_df).elements()) == sorted(
        (job, job) for job in ranges if job != "sound"
    )


def test_frontier_stops_before_first_incomplete_chunk(spark):
    rows = [
        ("j", "0", 1, 2, "completed"),
        ("j", "1", 3, 4, "scanning"),
        ("j", "1", 5, 6, "completed"),
    ]
    jobs = table(
        spark, [("j", "1", 6)], "job_id string, attempt string, upper_bound bigint"
    )
    assert manifests.compute_completed_frontier(
        table(spark, rows, CHUNKS_SCHEMA), jobs
    ).first() == ("j", 3, 2, 1, 2, False)


def test_fixed_width_ranges_do_not_overflow(spark):
    keys = [MIN_KEY, MIN_KEY + 999, 0, MAX_KEY]
    starts = [key - (key - MIN_KEY) % 1000 for key in keys]
    expected = sorted(
        {(start, min(start + 999, MAX_KEY), starts.count(start)) for start in starts}
    )
    assert (
        sorted(
            row_multiset(
                chunks.plan_fixed_width_chunks(make_key_table(spark, keys), 1000)
            )
        )
        == expected
    )


@pytest.mark.parametrize("total", [0, 3, 65, 200_000])
def test_balanced_chunk_bounds_preserve_64_bit_precision(spark, total):
    planned_chunks = sorted(
        chunks.plan_balanced_chunks(
            spark.range(total).selectExpr(f"{MAX_KEY} - id as key"), 64
        ).collect()
    )
    assert len(planned_chunks) == min(64, total)
    assert sum(chunk.row_count for chunk in planned_chunks) == total
    for chunk in planned_chunks:
        rank = total - (MAX_KEY - chunk.chunk_max)
        assert (
            abs(rank - (chunk.chunk_no + 1) * total / len(planned_chunks))
            <= 0.002 * total + 1
        )


def test_split_oversized_matches_recursive_bisection(spark, either_scale):
    rng = random.Random(4)
    sizes = {
        key: rng.choice([10, 40, 150])
        for key in [MIN_KEY, MAX_KEY, *rng.sample(range(-21, 20), 14)]
    }
    ranges = [(MIN_KEY, MAX_KEY), (MIN_KEY, -1), (-9, 9), (100, 200), (5, 4)]

    def bisect_range(low, high):
        keys = sorted(key for key in sizes if low <= key <= high)
        total_bytes = sum(sizes[key] for key in keys)
        if total_bytes <= 100 or len(keys) == 1:
            return {(low, high, len(keys), total_bytes)}
        midpoint = (keys[0] + keys[-1]) // 2
        return bisect_range(low, midpoint) | bisect_range(midpoint + 1, high)

    sizes_df = table(spark, sizes.items(), "key bigint, bytes bigint")
    result_df = split_oversized(
        sizes_df, table(spark, ranges, "chunk_min bigint, chunk_max bigint"), budget=100
    )
    assert sorted(row_multiset(result_df).elements()) == sorted(
        set().union(*(bisect_range(*chunk) for chunk in ranges[:-1]))
    )
