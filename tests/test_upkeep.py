"""Tests that log retention and replica compaction do not change the data visible to readers."""

from dataclasses import asdict, replace
from functools import partial
from pathlib import Path

import pytest

from lockstep import Fault, Replica
from lockstep.errors import DestinationNotEmpty, HistoryLost
from lockstep.operators.log import ChangeLog
from lockstep.plans.capture import capture
from lockstep.plans.gates import compact_below_gate
from lockstep.plans.replicate import catch_up, compact_stream
from lockstep.plans.retention import expire_records, trim_log
from lockstep.queries.warehouse import ACCOUNTS
from lockstep.sources import schemas
from lockstep.sources.versions import Version
from lockstep.streaming.feeds import await_idle, follow
from lockstep.streaming.log import ChangeApplier
from lockstep.streaming.relay import Relay
from tests.builders import (
    JOB,
    SOURCE,
    make_accounts,
    commits,
    delete,
    insert,
    messages,
    collect_owners,
    records,
    relation,
    replica,
    table,
    transaction,
    write,
)

# Each transaction has three messages, with msg_no increasing by 10. The first transaction is redelivered at the end.
WRITES = [
    ("0/1", 1, "old"),
    ("0/2", 2, "x"),
    ("0/3", 1, "new"),
    ("0/4", 4, "x"),
    ("0/1", 1, "old"),
]
STREAM = [
    relation(),
    *(message for lsn, *row in WRITES for message in transaction(lsn, insert(*row))),
]
EXPECTED_ROWS = {1: "new", 2: "x", 4: "x"}


def offsets(log):
    return sorted(record.log_offset for record in log.records.collect())


def test_capture_resumes_after_trim_without_reusing_offsets(spark, folder):
    messages_df = messages(spark, STREAM)
    # The third transaction has begun, but not committed.
    log = capture(messages_df.filter("msg_no < 90"), ACCOUNTS, SOURCE, f"{folder}/log")
    target_replica = catch_up(replica(spark, f"{folder}/copy"), log.records)
    jobs_df = table(spark, [asdict(target_replica.job)], schemas.JOBS)
    assert offsets(trim_log(log, jobs_df, f"{folder}/trimmed")) == [1]

    resumed_log = capture(
        messages_df.filter("msg_no >= 90"), ACCOUNTS, SOURCE, f"{folder}/trimmed"
    )
    assert offsets(resumed_log) == [1, 2, 3, 4]
    assert (
        collect_owners(catch_up(target_replica, resumed_log.records).rows)
        == EXPECTED_ROWS
    )
    with pytest.raises(DestinationNotEmpty):
        trim_log(log, jobs_df, f"{folder}/trimmed")

    trim_log(ChangeLog(log.records), jobs_df, f"{folder}/records-only")
    with pytest.raises(DestinationNotEmpty):
        capture(messages_df, ACCOUNTS, SOURCE, f"{folder}/records-only")

    reader_jobs = [
        replace(JOB, next_offset=4),
        replace(JOB, next_offset=1, active=False),
    ]
    retained_log, unused_paths = expire_records(resumed_log, reader_jobs)
    assert (offsets(retained_log), unused_paths) == (
        [3, 4],
        list(resumed_log.tables["records"].paths[:1]),
    )
    assert expire_records(retained_log, reader_jobs) == (retained_log, []) and offsets(
        resumed_log
    ) == [1, 2, 3, 4]
    with pytest.raises(HistoryLost):
        catch_up(target_replica, retained_log.records)


def test_relay_keeps_log_bounded_and_deduplicates_expired_transaction(spark, folder):
    messages_df = messages(
        spark, [*STREAM, *transaction("0/5", insert(5, None)), {"msg_type": "truncate"}]
    )
    open_relay = partial(
        Relay,
        ACCOUNTS,
        SOURCE,
        make_accounts(spark, {9: "stored"}),
        f"{folder}/log",
        f"{folder}/copy",
    )
    for start, end in [(0, 90), (90, 130), (130, 999)]:
        open_relay().replay(
            messages_df.filter(f"msg_no >= {start} and msg_no < {end}"),
            folder,
            batches=1,
        )
    relay = open_relay()
    assert collect_owners(relay.replica.rows) == {**EXPECTED_ROWS, 9: "stored"}
    assert (offsets(relay.log), relay.replica.totals["skipped"]) == ([3, 4, 5], 1)
    assert (relay.log.fault, relay.replica.fault) == (
        Fault(190, "unsupported"),
        Fault(5, "null_value"),
    )
    assert len(list(Path(folder).glob("log/_parts/records-*/*"))) == 2


def test_remove_own_part_preserves_parts_from_other_processes(spark, tmp_path):
    other_process_part = tmp_path / "_parts" / "records-of-another-process" / "0"
    other_process_part.mkdir(parents=True)
    Version.latest(spark, str(tmp_path)).remove_own_part(f"file:{other_process_part}")
    assert other_process_part.exists()


def test_compaction_merges_exactly_the_edits_below_gate_during_streaming_writes(
    spark, folder, monkeypatch
):
    log = commits(
        write(1, "folded"), delete(2), write(3, "folded"), write(3, "later"), delete(4)
    )
    records(spark, [*log, log[2]]).write.parquet(f"{folder}/log")
    consumer = ChangeApplier(
        replica(spark, f"{folder}/copy", {1: "old", 2: "old", 4: "old"}).with_job(
            gate=3
        )
    )
    query = follow(f"{folder}/log", consumer, f"{folder}/progress", "0 seconds")
    original_fold = Replica.fold

    def compact_after_stream_idle(stale_replica, ranges):
        await_idle(query, consumer)
        assert stale_replica.reopened().job.next_offset == 6
        return original_fold(stale_replica, ranges)

    try:
        with monkeypatch.context() as patch:
            patch.setattr(Replica, "fold", compact_after_stream_idle)
            compacted = compact_below_gate(
                consumer.state, 3, wait=partial(await_idle, query, consumer)
            )
    finally:
        query.stop()
    expected_owners = {1: "folded", 3: "later"}
    assert (collect_owners(compacted.read("rows")), collect_owners(compacted.rows)) == (
        {1: "folded", 3: "folded", 4: "old"},
        expected_owners,
    )
    assert (
        compacted.job.next_offset,
        compacted.job.gate,
        compacted.ledger.count(),
    ) == (6, None, 5)
    assert sorted(edit.log_offset for edit in compacted.read("edits").collect()) == [
        3,
        4,
    ]

    consumer(records(spark, {6: log[2]}))
    recompacted = compact_stream(consumer.state)
    assert (
        collect_owners(recompacted.read("rows")),
        recompacted.totals["skipped"],
    ) == (expected_owners, 2) and compact_stream(recompacted) is recompacted
