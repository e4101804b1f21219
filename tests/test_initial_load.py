"""Tests that a streaming backfill from the raw log matches the batch job, regardless of micro-batch boundaries."""

from dataclasses import replace
from functools import partial

import pytest

from lockstep import Fault
from lockstep.errors import DestinationNotEmpty, StoppedAtFault
from lockstep.plans.gates import clear_gate, set_gate
from lockstep.queries.warehouse import ACCOUNTS
from lockstep.streaming.backfill import InitialLoad
from tests.builders import (
    JOB,
    row_multiset,
    delete,
    envelope,
    make_manifest,
    marker,
    collect_owners,
    records,
    replica,
    scans,
    write,
)

CHUNK = (1, 5)
LOG = [
    "unreadable, but before the job began",
    envelope("early", write(7, "early")),
    envelope("start", marker("barrier")),
    envelope("low", marker("low", CHUNK)),
    envelope("long", write(1, "new"), final=False, total=2),
    envelope("long", delete(2), index=1, total=2),
    envelope("high", marker("high", CHUNK)),
    envelope("long", write(1, "replayed"), write(3, "replayed")),
    envelope("late", write(4, "new")),
    envelope("foreign", write(3), system="another"),
]


def make_load_factory(spark, folder, rows_by_chunk):
    """Return a factory that opens the initial load from its folder, simulating a restart."""
    scans_df = scans(spark, rows_by_chunk)
    return partial(
        InitialLoad.open,
        JOB,
        ACCOUNTS,
        make_manifest(spark, rows_by_chunk),
        lambda: scans_df,
        folder,
    )


def split_into_fragments(full_envelope):
    changes = full_envelope["Changes"]
    return [
        {
            **full_envelope,
            "Count": 1,
            "Changes": [change],
            "FragmentIndex": index,
            "Final": index + 1 == len(changes),
        }
        for index, change in enumerate(changes)
    ]


def test_resumes_mid_transaction_and_mid_window_and_pauses_at_gate(spark, folder):
    open_load = make_load_factory(
        spark, folder, {CHUNK: dict.fromkeys((1, 2, 3, 4), "scan")}
    )
    log_df = records(spark, LOG)
    open_load()(log_df.filter("log_offset < 2"))
    assert (open_load().state.facts["start_gate"], open_load().state.fault) == (
        None,
        None,
    )

    open_load()(log_df.filter("log_offset < 5"))
    partial_state = open_load().state
    assert (
        collect_owners(partial_state.rows),
        partial_state.job.next_offset,
        partial_state.chunks.first().status,
    ) == ({}, 4, "scanning")

    set_gate([partial_state], 6)
    open_load()(log_df)
    gated_state = open_load().state
    assert (
        collect_owners(gated_state.rows),
        gated_state.job.next_offset,
        gated_state.chunks.first().status,
    ) == ({1: "new"}, 6, "scanning")

    clear_gate([gated_state])
    with pytest.raises(StoppedAtFault):
        open_load()(log_df.limit(0))
    final_state = open_load().state
    assert sorted(
        row_multiset(
            final_state.traced_rows.select(
                "row.id", "row.owner", "origin", "log_offset"
            )
        )
    ) == [
        (1, "new", "log", 5),
        (3, "scan", "scan", 6),
        (4, "new", "log", 8),
    ]
    assert (
        final_state.fault,
        final_state.job.completed_through,
        final_state.ledger.count(),
    ) == (Fault(9, "system"), 5, 4)


def test_rejects_destination_that_is_not_empty_or_belongs_to_another_job(spark, folder):
    replica(spark, f"{folder}/filled", {1: "x"}).publish()
    replica(spark, f"{folder}/taken", job=replace(JOB, job_id="another")).publish()
    for name in ("filled", "taken"):
        with pytest.raises(DestinationNotEmpty):
            make_load_factory(spark, f"{folder}/{name}", {})()
