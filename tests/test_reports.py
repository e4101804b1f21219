"""Tests for latency, cost and restart reports on small inputs with nulls, duplicates and clock skew."""

from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from lockstep.operators.fleet import audit_ledgers, check_restart_eligibility
from lockstep.operators.scan_cost import (
    ScanCost,
    suggest_chunk_rows,
    get_chunk_durations,
)
from lockstep.operators.skew import find_hot_values
from lockstep.operators.traffic import compute_apply_latency
from lockstep.queries.warehouse import ACCOUNTS
from lockstep.sources import schemas
from tests.builders import (
    JOB,
    SOURCE,
    archive,
    row_multiset,
    commits,
    scans,
    table,
    write,
)

EXAMPLES_SCHEMA = "row_count bigint, seconds double"


def at(seconds):
    return datetime(2030, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def test_latency_is_measured_from_first_row_of_first_delivery(spark):
    log_rows = [
        (0, 1, "a", at(-9)),
        (0, 0, "a", at(0)),
        (0, 0, "a", at(0)),
        (1, 0, "b", at(5)),
        (2, 0, "c", at(6)),
    ]
    changes = table(
        spark,
        [*log_rows, (3, 0, "a", at(-99))],
        "log_offset bigint, seq int, lsn string, appended_at timestamp",
    )
    ledger_rows = [
        ("j", "g", lsn, 7, at(seconds))
        for lsn, seconds in [("a", 1), ("b", 3), ("c", 16), ("unlogged", 99)]
    ]
    ledgers = table(
        spark,
        [*ledger_rows, ("other", "another generation", "a", 7, at(1))],
        schemas.LEDGERS,
    )
    result = compute_apply_latency(
        ledgers, changes.withColumn("generation", F.lit("g"))
    )
    assert result.collect() == [("j", 3, 1_000_000, 10_000_000, 10_000_000, 10_000_000)]


def test_hot_values_and_totals_exclude_null_keys(spark):
    keys = table(spark, [(None,)] * 5 + [(1,), (1,), (2,)], "key bigint")
    assert sorted(row_multiset(find_hot_values(keys, "key"))) == [(1, 2, 3), (2, 1, 3)]
    assert find_hot_values(keys.filter("key is null"), "key").isEmpty()


def test_durations_include_only_completed_nonempty_chunks_with_valid_timestamps(spark):
    timings = {
        (0, 9): ("completed", at(0), at(2.5)),
        (10, 19): ("scanning", at(0), at(1)),
        (20, 29): ("completed", None, at(1)),
        (30, 39): ("completed", at(2), at(1)),
        (40, 49): ("completed", at(0), at(1)),
    }
    rows = [
        (JOB.job_id, JOB.attempt, *chunk, status, None, *timestamps)
        for chunk, (status, *timestamps) in timings.items()
    ]
    scanned_df = scans(
        spark,
        {
            **{chunk: {chunk[0]: "x", chunk[1]: "x"} for chunk in timings},
            (40, 49): {99: "outside"},
        },
    )
    durations_df = get_chunk_durations(
        table(spark, rows, schemas.CHUNKS), scanned_df.union(scanned_df)
    )
    assert durations_df.select("chunk_min", "row_count", "seconds").collect() == [
        (0, 2, 2.5)
    ]


@pytest.mark.parametrize(
    ("examples", "held_out"),
    [
        ([(10, 1.5), (20, 2.5), (40, 4.5)], 100.5),
        ([(10, 1.0), (10, 3.0)], 2.0),
        ([], None),
    ],
    ids=["a line", "one row count", "no examples"],
)
def test_predicts_scan_cost_for_unseen_chunk_size(spark, examples, held_out):
    cost_model = ScanCost.fit(table(spark, examples, EXAMPLES_SCHEMA))
    assert spark.range(1).select(cost_model.seconds(F.lit(1_000))).first()[
        0
    ] == pytest.approx(held_out)


def test_suggested_chunk_size_adapts_gradually_to_recent_durations(spark):
    durations_by_job = {
        "too few": [9.0] * 2,
        "slow": [9.0] * 3,
        "near": [0.8, 0.8, 50.0],
        "recovered": [9.0] * 40 + [0.1] * 17,
    }
    rows = [
        (job_id, "a", n, n, at(n), 100, duration)
        for job_id in durations_by_job
        for n, duration in enumerate(durations_by_job[job_id])
    ]
    schema = f"job_id string, attempt string, chunk_min bigint, chunk_max bigint, finished_at timestamp, {EXAMPLES_SCHEMA}"
    suggest = partial(
        suggest_chunk_rows,
        table(spark, rows, schema),
        target_seconds=1,
        smallest=1,
        largest=150,
    )
    assert dict(suggest().select("job_id", "chunks").collect()) == {
        job_id: len(durations) for job_id, durations in durations_by_job.items()
    }
    suggestions_df = suggest(recent_chunks=32, warm_up_chunks=3)
    assert dict(suggestions_df.select("job_id", "suggested_rows").collect()) == {
        "too few": 100,
        "slow": 50,
        "near": 125,
        "recovered": 150,
    }


def test_restart_eligibility_returns_first_matching_verdict(spark):
    healthy_job = replace(
        JOB,
        discovery_complete=True,
        upper_bound=9,
        next_offset=5,
        attempt="gen:00:attempt:09",
    )
    cases = {
        "schema_drift": ({"schema_id": "other", "active": False}, "completed"),
        "source_changed": ({"system_id": "other"}, "completed"),
        "inactive": ({"active": False, "next_offset": 4}, "completed"),
        "history_lost": ({"next_offset": 4}, "completed"),
        "discover": ({"discovery_complete": False}, "pending"),
        "short_manifest": ({"upper_bound": 10}, "completed"),
        "resume": ({}, "completed"),
        "bad_attempt": ({"attempt": "gen:0:attempt:1\n"}, "failed"),
        "new_attempt": ({}, "failed"),
    }
    jobs = [
        replace(healthy_job, job_id=name, **overrides)
        for name, (overrides, _) in cases.items()
    ]
    chunks = table(
        spark,
        [(job.job_id, job.attempt, 0, 9, cases[job.job_id][1]) for job in jobs],
        schemas.CHUNKS,
    )
    verdicts = check_restart_eligibility(
        table(spark, map(asdict, jobs), schemas.JOBS),
        chunks,
        ACCOUNTS,
        SOURCE,
        oldest_offset=5,
    )
    expected_attempts = {
        "resume": healthy_job.attempt,
        "new_attempt": "gen:0:attempt:10",
    }
    assert set(row_multiset(verdicts.drop("unfinished"))) == {
        (name, name, expected_attempts.get(name)) for name in cases
    }


def test_ledger_audit_starts_at_oldest_entry_present_in_log(spark):
    changes = archive(spark, commits(*[write(1)] * 6))
    ledgers = table(
        spark,
        [("j", SOURCE.generation, lsn) for lsn in ("pruned", "0/1", "0/3", "0/4")],
        schemas.LEDGERS,
    )
    findings_df = audit_ledgers(
        ledgers, changes, table(spark, [("j", 4)], "job_id string, next_offset bigint")
    )
    assert sorted(row_multiset(findings_df.select("first_offset", "finding"))) == [
        (2, "unrecorded"),
        (4, "ahead"),
    ]
