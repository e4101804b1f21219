"""Test that streaming matches batch results regardless of micro-batch boundaries, duplicates and restarts."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from lockstep import Fault, Replica
from lockstep.errors import HistoryLost, StoppedAtFault
from lockstep.plans.capture import CapturedLog, capture
from lockstep.plans.gates import clear_gate, set_gate
from lockstep.queries.warehouse import ACCOUNTS
from lockstep.sources.versions import Parts, Version
from lockstep.streaming.backfill import Backfill, FrontierTracker
from lockstep.streaming.changes import Deduplicator
from lockstep.streaming.feeds import follow_log, replay
from lockstep.streaming.log import ChangeApplier, TransactionAssembler, Capture
from tests.builders import (
    JOB,
    SOURCE,
    archive,
    row_multiset,
    commits,
    delete,
    envelope,
    insert,
    make_manifest,
    marker,
    messages,
    collect_owners,
    records,
    relation,
    replica,
    scans,
    transaction,
    write,
)
from tests.histories import RANGES, random_history


def feed_with_restarts(consumer_factory, state, input_df, *end_positions):
    """Restart the consumer for each batch and pass all rows before its end position, redelivering earlier rows."""
    for end_position in end_positions:
        consumer = consumer_factory(state.reopened())
        consumer(input_df.filter(f"{consumer.position} < {end_position}"))
    return state.reopened()


def test_transaction_is_not_visible_until_final_fragment(spark, folder):
    log = records(
        spark,
        [envelope("0/1", write(n), index=n, final=n == 2, total=3) for n in range(3)],
    )
    pending = feed_with_restarts(ChangeApplier, replica(spark, folder), log, 1, 2)
    assert (collect_owners(pending.rows), pending.job.next_offset) == ({}, 0)
    applied = feed_with_restarts(ChangeApplier, pending, log, 3)
    assert (set(collect_owners(applied.rows)), applied.job.next_offset) == (
        {0, 1, 2},
        3,
    )
    assert feed_with_restarts(ChangeApplier, applied, log, 3).number == applied.number


def test_fault_spanning_batches_stops_stream_on_every_restart(spark, folder):
    incomplete = envelope("0/2", write(2), final=False, total=2)
    interrupting = envelope("0/3", write(3), Version=1)
    log = records(spark, {0: envelope("0/1", write(1)), 1: incomplete, 7: interrupting})
    state = feed_with_restarts(ChangeApplier, replica(spark, folder), log, 2)
    for _ in range(2):
        with pytest.raises(StoppedAtFault):
            feed_with_restarts(ChangeApplier, state, log, 8)
    assert (collect_owners(state.reopened().rows), state.reopened().fault) == (
        {1: "x"},
        Fault(7, "interrupted"),
    )

    recovered = feed_with_restarts(
        ChangeApplier, state, records(spark, {7: envelope("0/3", write(3))}), 8
    )
    assert (set(collect_owners(recovered.rows)), recovered.fault) == ({1, 3}, None)


def test_all_entry_points_reject_log_trimmed_past_checkpoint(spark, folder):
    state = feed_with_restarts(
        ChangeApplier,
        replica(spark, f"{folder}/copy"),
        records(spark, commits(write(1))),
        1,
    )
    trimmed_log = records(spark, {500: envelope("0/500", write(2))})
    Version.latest(spark, f"{folder}/log").append(records=trimmed_log).publish()
    entry_points = [
        lambda: ChangeApplier(state)(trimmed_log, 0),
        lambda: replay(trimmed_log, [lambda: ChangeApplier(state)], f"{folder}/replay"),
        lambda: follow_log(f"{folder}/log", ChangeApplier(state), f"{folder}/progress"),
    ]
    for entry_point in entry_points:
        with pytest.raises(HistoryLost):
            entry_point()
    assert state.reopened() is state


def test_records_past_gate_are_buffered_until_it_is_cleared(spark, folder):
    log = records(
        spark, dict(zip((0, 1, 5, 6), commits(*(write(n) for n in range(4)))))
    )
    consumer = ChangeApplier(replica(spark, folder).publish())
    set_gate([consumer.state], 3)
    for end_offset in (6, 7):
        consumer(log.filter(f"log_offset < {end_offset}"))
    assert (
        set(collect_owners(consumer.state.rows)),
        consumer.state.job.next_offset,
    ) == ({0, 1}, 3)
    clear_gate([consumer.state])
    consumer(log.limit(0))
    assert set(collect_owners(consumer.state.rows)) == {0, 1, 2, 3}


def test_stopped_job_does_not_block_other_consumers_of_same_log(spark, folder):
    log = records(spark, commits(write(1), write(2)))
    replicas = [
        replica(spark, f"{folder}/foreign", job=replace(JOB, system_id="another")),
        replica(spark, f"{folder}/own"),
    ]
    stopped, running = replay(
        log,
        [lambda state=state: ChangeApplier(state.reopened()) for state in replicas],
        folder,
        batches=2,
    )
    assert (stopped.state.fault, collect_owners(stopped.state.rows)) == (
        Fault(0, "system"),
        {},
    )
    assert (running.stopped_by, set(collect_owners(running.state.rows))) == (
        None,
        {1, 2},
    )


def test_invalid_records_are_quarantined_once(spark, folder):
    log = records(
        spark,
        ["unreadable", envelope("0/1", write(1), index=1), envelope("0/2", write(2))],
    )
    assembled = feed_with_restarts(
        TransactionAssembler, Version.latest(spark, folder), log, 2, 3
    )
    quarantined_df = assembled.read("quarantine").select("log_offset", "rule")
    assert sorted(row_multiset(quarantined_df).elements()) == [
        (0, "malformed"),
        (1, "orphan"),
    ]
    assert list(
        row_multiset(assembled.read("changes").select("log_offset")).elements()
    ) == [(2,)]


def test_replays_are_deduplicated_regardless_of_lateness(spark, folder):
    changes = archive(spark, [envelope(lsn, write(1)) for lsn in ("a", "b", "c", "a")])
    deduplicated = feed_with_restarts(
        Deduplicator, Version.latest(spark, folder), changes.union(changes), 0, 1, 4
    )
    assert sorted(
        row_multiset(
            deduplicated.read("changes").select("log_offset", "lsn")
        ).elements()
    ) == [(0, "a"), (1, "b"), (2, "c")]


def test_evictions_from_earlier_batch_apply_when_window_closes(spark, folder):
    chunk = (1, 5)
    log = commits(
        delete(3),
        marker("low", chunk),
        write(1, "new"),
        delete(2),
        write(9, "new"),
        marker("high", chunk),
    )
    changes = archive(spark, log)
    scanned_df = scans(spark, {chunk: dict.fromkeys((1, 2, 3), "scan")})
    consumer_factory = partial(Backfill, read_scans=lambda: scanned_df)
    mid_window = feed_with_restarts(
        consumer_factory,
        replica(spark, folder, chunks=make_manifest(spark, [chunk], "pending")),
        changes,
        3,
        5,
    )
    assert (collect_owners(mid_window.rows), mid_window.chunks.first().status) == (
        {1: "new", 9: "new"},
        "scanning",
    )
    assert collect_owners(
        feed_with_restarts(consumer_factory, mid_window, changes, 6).rows
    ) == {1: "new", 3: "scan", 9: "new"}


def test_streaming_backfill_matches_source_when_windows_span_batches(spark, folder):
    history = random_history(seed=11)
    scanned_df = scans(spark, history.seen)
    record_count = len(history.log)
    empty_replica = replica(
        spark, folder, chunks=make_manifest(spark, RANGES, "pending")
    )
    consumer_factory = partial(Backfill, read_scans=lambda: scanned_df)
    backfilled = feed_with_restarts(
        consumer_factory,
        empty_replica,
        archive(spark, history.log),
        record_count // 2,
        record_count - 1,
        record_count,
    )
    assert collect_owners(backfilled.rows) == history.source
    assert backfilled.job.completed_through == RANGES[-1][1]
    assert backfilled.read("evictions").isEmpty()


def test_frontier_advances_when_blocking_chunk_completes(spark, folder, at_scale):
    ranges = [(n, n) for n in range(1, 7)]
    changes = archive(
        spark, commits(*(marker("high", (n, n)) for n in (1, 3, 4, 3, 2, 6)))
    )
    consumer_factory = partial(
        FrontierTracker, read_manifest=lambda: make_manifest(spark, ranges)
    )
    state = feed_with_restarts(
        consumer_factory, Version.latest(spark, folder), changes, 3, 6
    )
    assert sorted(row_multiset(state.read("progress")).elements()) == [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (4, 4, 4),
        (5, 5, 4),
    ]


def test_frontier_includes_chunk_completed_after_its_high_marker(spark, folder):
    ranges = [(1, 5), (6, 9)]
    state = Version.latest(spark, folder)
    changes = archive(
        spark, commits(*(marker("high", chunk) for chunk in ranges), write(1))
    )
    for completed_count in range(3):
        chunks = make_manifest(spark, ranges[:completed_count]).union(
            make_manifest(spark, ranges[completed_count:], "scanning")
        )
        state = feed_with_restarts(
            partial(FrontierTracker, read_manifest=lambda chunks=chunks: chunks),
            state,
            changes,
            completed_count + 1,
        )
    assert sorted(row_multiset(state.read("progress")).elements()) == [
        (1, 1, 5),
        (2, 2, 9),
    ]
    assert state.read("waiting").isEmpty()


def test_batches_write_ledger_entries_and_chunks_once_and_keep_version_files_small(
    spark, folder
):
    ranges = [(n, n) for n in range(4)]
    changes = archive(
        spark,
        commits(*(marker(kind, chunk) for chunk in ranges for kind in ("low", "high"))),
    )
    initial = replica(
        spark, folder, chunks=make_manifest(spark, [*ranges, (4, 99)], "pending")
    ).publish()
    consumer_factory = partial(
        Backfill,
        read_scans=lambda: scans(
            spark, {chunk: {chunk[0]: "scan"} for chunk in ranges}
        ),
    )
    backfilled = feed_with_restarts(consumer_factory, initial, changes, 1, 3, 5, 7, 8)
    assert (set(collect_owners(backfilled.rows)), backfilled.job.completed_through) == (
        {0, 1, 2, 3},
        3,
    )
    for table_name, total_rows_written in {
        "ledger": 8,
        "chunks": 5,
        "finished_chunks": 4,
    }.items():
        assert (
            spark.read.parquet(f"{folder}/_parts/{table_name}-*/*").count()
            == total_rows_written
        )
    file_sizes = [
        path.stat().st_size for path in sorted(Path(folder, "_versions").glob("*.json"))
    ]
    assert file_sizes[-1] < file_sizes[2] + 20


def test_replica_consumes_log_published_by_capture(spark, folder):
    messages_df = messages(
        spark,
        [
            relation(),
            *transaction("0/1", insert(1)),
            *transaction("0/2", insert(2), insert(3)),
        ],
    )
    log_dir = f"{folder}/log"
    replica_dir = f"{folder}/copy"

    def sync_and_collect_keys():
        follow_log(
            log_dir, ChangeApplier(replica(spark, replica_dir)), f"{folder}/progress"
        ).awaitTermination()
        return set(collect_owners(Replica.open(spark, replica_dir).rows))

    feed_with_restarts(
        lambda state: Capture(state, ACCOUNTS, SOURCE),
        CapturedLog.latest(spark, log_dir),
        messages_df,
        60,
    )
    assert sync_and_collect_keys() == {1}
    capture(messages_df, ACCOUNTS, SOURCE, log_dir)
    assert sync_and_collect_keys() == {1, 2, 3}


def test_follow_log_reads_only_new_parts(spark, folder, monkeypatch):
    log = records(spark, commits(*map(write, range(3))))
    opened_paths = []
    original_read = Parts.read
    log_version = (
        Version.latest(spark, f"{folder}/log")
        .append(records=log.filter("log_offset = 0"))
        .publish()
    )
    query = follow_log(
        f"{folder}/log",
        ChangeApplier(replica(spark, f"{folder}/copy")),
        f"{folder}/progress",
        "0 seconds",
    )
    try:
        query.processAllAvailable()
        monkeypatch.setattr(
            Parts,
            "read",
            lambda parts, session: opened_paths.extend(parts.paths)
            or original_read(parts, session),
        )
        for offset in (1, 2):
            log_version = log_version.append(
                records=log.filter(f"log_offset = {offset}")
            ).publish()
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        tuple(path for path in opened_paths if "/records-" in path)
        == log_version.tables["records"].paths[1:]
    )
    assert set(collect_owners(Replica.open(spark, f"{folder}/copy").rows)) == {0, 1, 2}
