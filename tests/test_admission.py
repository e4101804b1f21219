"""Tests that a backlog is processed and published in bounded steps, and that limits do not affect the result."""

import json

import pytest

from lockstep import Fault
from lockstep.cli import main
from lockstep.errors import HistoryLost, Inactive
from lockstep.plans.gates import clear_gate
from lockstep.sources.versions import Version
from lockstep.streaming import admission
from lockstep.streaming.feeds import drain, iter_published_steps
from lockstep.streaming.log import ChangeApplier
from tests.builders import (
    commits,
    delete,
    envelope,
    collect_owners,
    records,
    replica,
    write,
)

LONG_TX_FRAGMENTS = [
    envelope("long", write(10 + n), index=n, final=n == 4, total=5) for n in range(5)
]
FIRST_TX = envelope("a", write(1))
ORDERED_RECORDS = [
    FIRST_TX,
    *LONG_TX_FRAGMENTS,
    FIRST_TX,
    *commits(delete(1), write(2)),
    "unreadable",
    LONG_TX_FRAGMENTS[0],
]
LOG = dict(zip([0, 1, 2, 3, 4, 5, 9, 20, 21, 30, 31], ORDERED_RECORDS))
EXPECTED_ROWS = dict.fromkeys([2, 10, 11, 12, 13, 14], "x")

# Five transactions. The second and fourth are each larger than ``MAX_BYTES`` but smaller than twice that.
MAX_BYTES = 10_000
SKEWED_ROWS = {key: "x" * (MAX_BYTES if key % 2 else 1) for key in range(5)}
SKEWED_LOG = commits(*(write(key, owner) for key, owner in SKEWED_ROWS.items()))


def write_unordered_log(spark, folder):
    """Write the log as Parquet files with records out of order, and return its path."""
    records(spark, LOG).repartition(3, "record_value").write.parquet(f"{folder}/log")
    return f"{folder}/log"


def collect_step_stats(target):
    return [
        (
            delta["records"],
            delta["applied"],
            delta["skipped"],
            version.job.next_offset,
            len(collect_owners(version.rows)),
        )
        for version, delta in iter_published_steps(target)
    ]


def test_steps_respect_size_limit_and_keep_same_position_rows_together(
    spark, either_scale, monkeypatch
):
    monkeypatch.setattr(admission, "STEPS_PER_PASS", 2)
    positions = [-(2**63), -5, *range(0, 70, 7), 2**63 - 1]
    admitted = []
    backlog = spark.createDataFrame(
        [(position,) for position in positions * 2], "at bigint"
    ).repartition(4)

    def record_step(df, last_position):
        admitted.append((sorted(row.at for row in df.collect()), last_position))

    admission.admit_in_steps(spark, backlog, "at", record_step, size=3, first_new=0)
    expected = [positions[:5], positions[5:8], positions[8:11], positions[11:]]
    assert admitted == [(sorted(step * 2), step[-1]) for step in expected]


def test_publishes_each_step_and_applies_multi_step_transaction_atomically(
    spark, folder
):
    log_path = write_unordered_log(spark, folder)
    drained = drain(
        replica(spark, f"{folder}/copy"), log_path, f"{folder}/progress", max_records=2
    )
    assert collect_step_stats(drained) == [
        (2, 1, 0, 1, 1),
        (2, 0, 0, 1, 1),
        (2, 1, 0, 6, 6),
        (2, 1, 1, 21, 5),
        (1, 1, 0, 22, 6),
    ]
    assert (collect_owners(drained.rows), drained.fault) == (
        EXPECTED_ROWS,
        Fault(30, "malformed"),
    )
    for checkpoint in ("progress", "afresh"):
        assert (
            drain(drained, log_path, f"{folder}/{checkpoint}", max_records=2).number
            == drained.number
        )

    single_step = drain(replica(spark, f"{folder}/other"), log_path, f"{folder}/once")
    assert (collect_step_stats(single_step), collect_owners(single_step.rows)) == (
        [(9, 4, 1, 22, 6)],
        EXPECTED_ROWS,
    )


def test_resumes_from_last_published_step_after_failure(spark, folder, monkeypatch):
    Version.latest(spark, f"{folder}/log").append(
        records=records(spark, LOG).filter("log_offset < 30")
    ).publish()
    target = replica(spark, f"{folder}/copy", {1: "x"}).with_job(next_offset=3)
    original_step = ChangeApplier.step

    def fail_on_second_step(applier, state, batch, last_position):
        if state.totals["records"]:
            raise ConnectionError
        return original_step(applier, state, batch, last_position)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ConnectionError"
    ):
        patch.setattr(ChangeApplier, "step", fail_on_second_step)
        drain(target, f"{folder}/log", f"{folder}/progress", max_records=3)
    drained = drain(target, f"{folder}/log", f"{folder}/progress", max_records=3)
    # The starting offset is inside the long transaction, so its earlier fragments are read but not counted.
    assert (collect_step_stats(drained), collect_owners(drained.rows)) == (
        [(3, 1, 0, 6, 6), (3, 3, 0, 22, 6)],
        EXPECTED_ROWS,
    )


def test_gated_backlog_is_released_in_bounded_steps(spark, folder):
    log = records(spark, LOG).filter("log_offset < 30")
    applier = ChangeApplier(
        replica(spark, folder).with_job(gate=1).publish(), max_records=4
    )
    applier(log)
    clear_gate([applier.state])
    applier(log.limit(0))
    assert collect_step_stats(applier.state) == [
        (1, 1, 0, 1, 1),
        (4, 0, 0, 1, 1),
        (4, 3, 1, 22, 6),
    ]
    assert (
        collect_owners(applier.state.rows),
        applier.state.read("pending").count(),
    ) == (EXPECTED_ROWS, 1)


def test_step_ends_at_record_or_byte_limit_and_admits_oversized_record(
    spark, either_scale, monkeypatch
):
    monkeypatch.setattr(admission, "STEPS_PER_PASS", 2)
    values = {
        -9: "uncounted" * 9,
        0: "ééé",
        1: "abcd",
        5: "x" * 95,
        6: None,
        7: "",
        8: "abcd",
        9: "ab",
        2**63 - 1: "a",
    }
    backlog = records(spark, values).repartition(4)
    admitted = []

    def record_step(df, last_position):
        admitted.append((sorted(row.log_offset for row in df.collect()), last_position))

    admission.admit_in_steps(
        spark, backlog, "log_offset", record_step, size=4, first_new=0, max_bytes=10
    )
    assert admitted == [
        (step, step[-1]) for step in ([-9, 0, 1], [5], [6], [7, 8, 9], [2**63 - 1])
    ]
    admission.admit_in_steps(
        spark, backlog.limit(0), "log_offset", record_step, size=4, max_bytes=10
    )
    assert admitted[5:] == [([], None)]


def test_follow_with_max_bytes_ends_steps_at_large_records(spark, folder, capsys):
    records(spark, SKEWED_LOG).write.parquet(f"{folder}/log")
    target = replica(spark, f"{folder}/replica").publish()
    path_args = (
        f"--{name}={folder}/{name}" for name in ("replica", "log", "checkpoint")
    )
    assert main(["follow", *path_args, f"--max-bytes={MAX_BYTES}"]) == 0
    assert json.loads(capsys.readouterr().out)["totals"]["bytes"] == sum(
        len(json.dumps(value)) for value in SKEWED_LOG
    )
    assert collect_step_stats(target) == [
        (2, 2, 0, 2, 2),
        (2, 2, 0, 4, 4),
        (1, 1, 0, 5, 5),
    ]
    assert collect_owners(target.reopened().rows) == SKEWED_ROWS
    with pytest.raises(ValueError):
        ChangeApplier(target).limit_bytes(0)


def test_gated_backlog_uses_byte_limit_without_recomputing_sizes_per_step(
    spark, folder, monkeypatch
):
    log = records(spark, SKEWED_LOG)
    sized_row_counts = []
    original_step_ends = admission.step_ends
    applier = ChangeApplier(replica(spark, folder).with_job(gate=1).publish())
    applier(log)
    clear_gate([applier.state])

    def spy_step_ends(session, df, *limits):
        sized_row_counts.append(df.count())
        return original_step_ends(session, df, *limits)

    monkeypatch.setattr(admission, "step_ends", spy_step_ends)
    applier.limit_bytes(MAX_BYTES)(log.limit(0))
    assert collect_step_stats(applier.state) == [
        (1, 1, 0, 1, 1),
        (1, 1, 0, 2, 2),
        (2, 2, 0, 4, 4),
        (1, 1, 0, 5, 5),
    ]
    assert (collect_owners(applier.state.rows), sized_row_counts) == (
        SKEWED_ROWS,
        [4, 1],
    )


def test_drain_raises_on_inactive_job_or_lost_history(spark, folder):
    log_path = write_unordered_log(spark, folder)
    target = replica(spark, f"{folder}/copy")
    with pytest.raises(Inactive):
        drain(target.with_job(active=False), log_path, f"{folder}/progress")
    with pytest.raises(HistoryLost):
        drain(
            target.note(job={**target.facts["job"], "next_offset": -1}),
            log_path,
            f"{folder}/progress",
        )
    assert not target.reopened().number
