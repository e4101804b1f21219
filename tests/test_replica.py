"""Test that a replica's rows, ledger and checkpoint are updated atomically."""

from dataclasses import replace

import pytest

from lockstep import Replica
from lockstep.errors import (
    DestinationNotEmpty,
    HistoryLost,
    Inactive,
    KeyViolation,
    SchemaMismatch,
    StaleWriter,
)
from lockstep.operators.changes import get_latest_changes, build_lsn_range_filter
from lockstep.operators.merge import delete_keys, upsert_rows
from lockstep.plans.history import publish_at_barriers, summarize_versions
from lockstep.plans.replicate import apply_changes, catch_up, compact_stream
from lockstep.workspace import Folder, run_concurrently
from tests.builders import (
    JOB,
    make_accounts,
    archive,
    row_multiset,
    commits,
    delete,
    envelope,
    marker,
    collect_owners,
    records,
    replica,
    table,
    write,
)


def apply_edits(state, *changes):
    next_state = state.next_step().with_job(next_offset=state.job.next_offset + 1)
    return next_state.with_edits(
        get_latest_changes(archive(state.spark, commits(*changes)))
    )


def test_transactions_apply_atomically_and_exactly_once_across_runs(spark, folder):
    log = records(
        spark,
        [
            envelope("0/1", write(1, "old"), delete(2)),
            envelope("0/2", write(1, "abandoned"), final=False, total=2),
            envelope("0/2", write(1, "new"), final=False, total=2),
            envelope("0/2", write(3, "new"), index=1, total=2),
            envelope("0/1", write(1, "old"), delete(2)),
        ],
    )
    gated = catch_up(replica(spark, folder, {2: "stored", 4: "stored"}), log, gate=3)
    assert (collect_owners(gated.rows), gated.job.next_offset) == (
        {1: "old", 4: "stored"},
        1,
    )

    current = catch_up(Replica.open(spark, folder), log)
    assert collect_owners(current.rows) == {1: "new", 3: "new", 4: "stored"}
    assert (current.job.next_offset, current.job.last_lsn, current.ledger.count()) == (
        5,
        "0/2",
        2,
    )
    assert collect_owners(
        spark.read.parquet(*current.tables["rows"].paths)
    ) == collect_owners(current.rows)
    assert catch_up(current, log).number == current.number
    with pytest.raises(HistoryLost):
        catch_up(gated, log.filter("log_offset > 1"))
    with pytest.raises(Inactive):
        catch_up(gated.with_job(active=False), log)


def test_readers_ignore_publish_that_failed_before_writing_version_file(
    spark, folder, monkeypatch
):
    initial = replica(spark, folder, {1: "stored"}).publish()
    staged = apply_changes(initial, archive(spark, commits(write(1, "new"))))

    def raise_os_error(*args):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create", raise_os_error)
        staged.publish()
    reopened = Replica.open(spark, folder)
    assert (
        collect_owners(reopened.rows),
        reopened.job.next_offset,
        reopened.ledger.count(),
    ) == ({1: "stored"}, 0, 0)
    staged.publish()
    reopened = Replica.open(spark, folder)
    assert (
        collect_owners(reopened.rows),
        reopened.job.next_offset,
        reopened.ledger.count(),
    ) == ({1: "new"}, 1, 1)


def test_stored_gate_applies_to_log_and_archive(spark, folder):
    gated = replica(spark, folder).with_job(gate=1)
    log = commits(write(1), write(2))
    assert collect_owners(apply_changes(gated, archive(spark, log)).rows) == {1: "x"}
    assert collect_owners(catch_up(gated, records(spark, log)).rows) == {1: "x"}


def test_concurrent_updates_are_not_lost(spark, folder):
    initial = replica(spark, folder).publish()
    run_concurrently(spark, lambda _: initial.update(Replica.next_step), range(12))
    assert (initial.reopened().step, initial.reopened().number) == (12, 13)


def test_rejects_stale_writer_and_checkpoint_rewind(spark, folder):
    initial = replica(spark, folder).publish()
    latest = initial.with_job(next_offset=9).publish()
    with pytest.raises(StaleWriter):
        initial.with_job(next_offset=5).publish()
    with pytest.raises(StaleWriter):
        latest.with_job(next_offset=5)
    with pytest.raises(DestinationNotEmpty):
        replica(spark, folder, job=replace(JOB, job_id="another"))
    assert Replica.open(spark, folder).job.next_offset == 9


def test_compaction_preserves_version_history_and_concurrent_appends(spark, folder):
    current = replica(spark, folder, {1: "a", 2: "a"}).publish()
    for changes in ([delete(1), write(3, "b")], [write(1, "c"), delete(3)]):
        current = apply_edits(current, *changes).publish()
    apply_edits(current, write(2, "d")).publish()
    compacted = compact_stream(current)
    assert (
        collect_owners(compacted.read("rows")),
        len(compacted.tables["edits"].paths),
    ) == ({1: "c", 2: "a"}, 1)
    assert [
        collect_owners(version.rows) for version in Replica.history(spark, folder)
    ] == [
        {1: "a", 2: "a"},
        {2: "a", 3: "b"},
        {1: "c", 2: "a"},
        *[{1: "c", 2: "d"}] * 3,
    ]
    with pytest.raises(StaleWriter):
        compact_stream(current)


def test_late_replay_does_not_widen_ledger_lookup(spark):
    ledger = spark.range(100_000).selectExpr("'0/' || hex(268435456 + id * 97) as lsn")
    batch = table(
        spark,
        [(f"0/{268435456 + i * 97:X}",) for i in [5, *range(99_000, 101_000)]],
        "lsn string",
    )
    assert ledger.filter(build_lsn_range_filter(batch)).count() == 1001


def test_each_barrier_version_contains_exactly_the_preceding_changes(spark, folder):
    first_barrier, second_barrier = (
        marker("barrier", attempt=name) for name in ("first", "second")
    )
    changes = archive(
        spark,
        commits(
            write(10), first_barrier, delete(1), write(20), second_barrier, delete(10)
        ),
    )
    publish_at_barriers(
        replica(spark, folder, {1: "x"}), changes.filter("log_offset < 2")
    )
    publish_at_barriers(Replica.open(spark, folder), changes, versions_per_pass=1)
    assert [
        set(collect_owners(version.rows)) for version in Replica.history(spark, folder)
    ] == [{1}, {1, 10}, {10, 20}, {20}]
    assert sorted(
        row_multiset(summarize_versions(spark, folder, "id").drop("version"))
    ) == [
        (0, 1, 1, 0, None),
        (2, 2, 11, 2, "0/1"),
        (5, 2, 30, 5, "0/4"),
        (6, 1, 20, 6, "0/5"),
    ]


def test_upserts_and_deletes_are_idempotent(spark):
    target_df = make_accounts(spark, {1: "a", 2: "a"})
    updates_df = make_accounts(spark, {2: None, 3: "b"})
    assert collect_owners(
        upsert_rows(upsert_rows(target_df, updates_df, "id"), updates_df, "id")
    ) == {1: "a", 2: None, 3: "b"}
    assert collect_owners(
        delete_keys(
            delete_keys(target_df, updates_df.union(updates_df), "id"), updates_df, "id"
        )
    ) == {1: "a"}
    with pytest.raises(KeyViolation):
        upsert_rows(target_df, updates_df.union(updates_df), "id")
    with pytest.raises(SchemaMismatch):
        upsert_rows(target_df, updates_df.drop("owner"), "id")
