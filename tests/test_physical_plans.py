"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from lockstep.operators.changes import get_latest_changes
from lockstep.queries import capture, changes, chunks, reports
from tests.builders import archive, commits, replica, write
from tests.metrics import get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        chunks.scan_chunks,
        chunks.chunk_sizes,
        changes.touched_keys,
        reports.lag_report,
        capture.frame_transactions,
    ],
    ids=lambda query: query.__name__,
)
def test_large_inputs_avoid_nested_loop_joins_and_single_partition_shuffles(
    spark, data_dir, at_scale, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[_block#\d+\]", exchange_child)


def test_key_range_filter_is_pushed_down_to_file_scan(spark, data_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,-12\)",
        get_executed_plan(chunks.scan_range(spark, data_dir)),
    )


def test_frame_transactions_prunes_cell_columns(spark, data_dir):
    assert "cells" not in get_executed_plan(capture.frame_transactions(spark, data_dir))


def test_small_update_does_not_shuffle_stored_table(spark, folder):
    stored = replica(spark, folder, {1: "a"}).publish()
    edited = (
        stored.next_step()
        .with_edits(get_latest_changes(archive(spark, commits(write(2)))))
        .publish()
    )
    assert "hashpartitioning" not in get_executed_plan(edited.rows)
