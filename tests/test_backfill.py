"""Tests that a backfill scan never overwrites a newer change or resurrects a deleted row."""

from dataclasses import replace

import pytest
from lockstep.operators import windows
from lockstep.operators.changes import drop_replays
from tests.builders import (
    archive,
    row_multiset,
    commits,
    delete,
    envelope,
    marker,
    collect_owners,
    records,
    scans,
    write,
)
from tests.histories import random_history

A, B = (1, 5), (6, 9)
LOW, HIGH = marker("low", A), marker("high", A)
SCANNED_ROWS = {1: "scan", 2: "scan"}

RACE_CASES = {
    "no writes": (commits(LOW, HIGH), SCANNED_ROWS),
    "update in the window": (
        commits(LOW, write(2, "new"), HIGH),
        {1: "scan", 2: "new"},
    ),
    "delete in the window": (commits(LOW, delete(2), HIGH), {1: "scan"}),
    "insert in a gap": (
        commits(LOW, write(3, "new"), HIGH),
        {**SCANNED_ROWS, 3: "new"},
    ),
    "delete before the window": (commits(delete(2), LOW, HIGH), SCANNED_ROWS),
    "update after the window": (
        commits(LOW, HIGH, write(1, "new")),
        {1: "new", 2: "scan"},
    ),
    "write in the transaction of low": (
        [envelope("a", delete(1), LOW), envelope("b", HIGH)],
        {2: "scan"},
    ),
    "replayed low": (
        [envelope("a", LOW), envelope("a", LOW), envelope("b", HIGH)],
        SCANNED_ROWS,
    ),
    "second low": (commits(LOW, LOW, HIGH), {}),
    "window still open": (commits(LOW, write(3, "new")), {3: "new"}),
    "high of another attempt": (
        commits(LOW, marker("high", A, attempt="gen:0:attempt:9")),
        {},
    ),
    "late replay": (
        [envelope(lsn, write(7, lsn)) for lsn in ("old", "new", "old")],
        {7: "new"},
    ),
}


def merged(spark, log, scanned_chunks):
    changes = drop_replays(archive(spark, log))
    closed_windows = windows.pair_markers(changes).filter("state = 'closed'")
    reconciled_df = windows.reconcile(
        changes, windows.get_candidates(scans(spark, scanned_chunks), closed_windows)
    )
    return collect_owners(reconciled_df.filter("op != 'delete'").select("row.*"))


@pytest.mark.parametrize("race", RACE_CASES)
def test_merge_resolves_races_between_changes_and_scans(spark, race):
    log, expected = RACE_CASES[race]
    assert (
        merged(spark, log, {A: {**SCANNED_ROWS, 99: "outside its range"}}) == expected
    )


def test_nested_windows_use_latest_scan_without_concurrent_write(spark):
    inner = (1, 2)
    log = commits(
        LOW, write(2, "new"), marker("low", inner), marker("high", inner), HIGH
    )
    assert merged(spark, log, {A: SCANNED_ROWS, inner: {1: "inner", 2: "inner"}}) == {
        1: "scan",
        2: "inner",
    }


@pytest.mark.parametrize("seed", range(4))
def test_merge_matches_source_after_random_history(spark, at_scale, seed):
    history = random_history(seed)
    assert merged(spark, history.log, history.seen) == history.source


def test_detects_rows_that_would_be_corrupted_without_eviction(spark, at_scale):
    changes = archive(
        spark,
        commits(
            LOW, write(1, "new"), delete(2), write(3, "scan"), HIGH, write(1, "later")
        ),
    )
    candidates_df = windows.get_candidates(
        scans(spark, {A: {**SCANNED_ROWS, 3: "scan", 4: "scan"}}),
        windows.pair_markers(changes),
    )
    races_df = windows.find_races(changes, candidates_df).select(
        "key", "harm", "healed"
    )
    assert sorted(row_multiset(races_df)) == [
        (1, "stale_overwrite", True),
        (2, "revived_delete", False),
    ]
    assert [
        row.key
        for row in windows.flag_evictions(changes, candidates_df)
        .filter("not evicted")
        .collect()
    ] == [4]


def test_windows_with_overlapping_key_ranges_join_only_concurrent_writes(spark):
    range_df = spark.range(3000)
    writes = range_df.selectExpr(
        "id as key", "10 * id + 2 as log_offset", "0 as seq", "'update' as op"
    )
    overlapping_windows = range_df.selectExpr(
        *(
            "'job' as job_id",
            "'attempt' as attempt",
            "-id as chunk_min",
            "3000L as chunk_max",
        ),
        *("10 * id as low_offset", "if(id = 2990, null, 10 * id + 5) as high_offset"),
    )
    assert (
        windows.join_keys_by_period(writes, overlapping_windows, 30_000).count()
        < 5 * 3000
    )
    assert (
        windows.find_keys_changed_in_windows(writes, overlapping_windows).count()
        == 3000 + 9
    )
