"""Tests for key pagination in the source database, which runs in-process with synthetic data."""

import re

import pytest
from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators.manifests import exact_coverage_sql
from tests.builders import row_multiset, make_manifest, table

KEYS = [MIN_KEY, *range(10, 200, 10), MAX_KEY - 1]


def collect_chunks(plan):
    return sorted(
        row_multiset(
            plan.chunks.select(
                "chunk_no", "chunk_min", "chunk_max", "min_key", "row_count", "run_no"
            )
        )
    )


@pytest.mark.parametrize(
    ("ranges", "bound", "is_whole"),
    [
        ([(MIN_KEY, 3), (4, 9)], 9, True),
        ([(MIN_KEY, MIN_KEY), (MIN_KEY + 1, MAX_KEY)], MAX_KEY, True),
        ([(MIN_KEY, 3), (5, 9)], 9, False),
        ([(MIN_KEY, 3), (3, 5), (7, 9)], 9, False),
        ([(MIN_KEY, 5), (6, 3), (4, 9)], 9, False),
        ([(MIN_KEY, 3), (4, 8)], 9, False),
        ([], 0, False),
    ],
)
def test_checks_exact_coverage_without_sorting(spark, ranges, bound, is_whole):
    assert (
        make_manifest(spark, ranges).selectExpr(exact_coverage_sql(bound)).first()[0]
        is is_whole
    )
