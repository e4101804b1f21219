"""Tests for capturing replication messages into a change log: validation, packing and restarts."""

import json
import random
from collections import Counter

import pytest

from lockstep import Fault, Source
from lockstep.errors import SourceChanged
from lockstep.model import MAX_WRITE_BYTES
from lockstep.operators.messages import inspect_messages
from lockstep.operators.packing import pack
from lockstep.plans.capture import capture
from lockstep.plans.replicate import replicate
from lockstep.queries.warehouse import ACCOUNTS
from tests.builders import (
    SOURCE,
    make_accounts,
    row_multiset,
    cells,
    insert,
    messages,
    collect_owners,
    relation,
    table,
    transaction,
)

UNCHANGED_CELL = {"tag": "u"}
COLUMNS = relation()["relation"]["cols"]


def update(old_cells, new_cells, old_kind="O"):
    return {
        "msg_type": "update",
        "relation_id": 1,
        "old_kind": old_kind,
        "old_cells": old_cells,
        "new_cells": new_cells,
    }


def collect_envelopes(log):
    return [json.loads(record.record_value) for record in sorted(log.records.collect())]


def test_reports_first_violated_rule_per_message(spark, either_scale):
    cases = [
        (None, relation()),
        (None, relation(2, "sync_marker", replica_identity="d")),
        ("stray_row", insert(1)),
        ("stray_commit", {"msg_type": "commit", "commit_lsn": "0/1"}),
        (None, {"msg_type": "begin"}),
        ("nested_begin", {"msg_type": "begin"}),
        (None, update(cells(1, "long", 0), cells(1, UNCHANGED_CELL, 5))),
        (
            None,
            {
                "msg_type": "delete",
                "relation_id": 2,
                "old_kind": "K",
                "old_cells": cells("m"),
            },
        ),
        ("too_many_rows", insert(1)),
        ("no_relation", insert(1, relation_id=None)),
        ("key_only", update(cells(1), cells(1, "x", 0), old_kind="K")),
        ("width", insert(1, new_cells=None)),
        ("cell", update(None, cells(1, UNCHANGED_CELL, 5), old_kind=None)),
        ("cell", insert(1, {"tag": "b", "text": "x"})),
        ("integer", insert(2**63)),
        ("key_change", update(cells(7, "x", 0), cells(8, "x", 0))),
        (
            "marker_field",
            insert(
                1, relation_id=2, new_cells=cells("m", None, "a", "low", 1, 2, None)
            ),
        ),
        ("oversized", insert(1, "é" * 460_800)),
        ("unsupported", {"msg_type": "truncate"}),
        ("schema", relation(3, schema_name="other")),
        ("table", relation(3, "Accounts")),
        ("replica_identity", relation(3, replica_identity="d")),
        ("column_count", relation(3, cols=COLUMNS[:2])),
        ("column_name", relation(3, cols=[*COLUMNS[:2], None])),
        (
            "column_type",
            relation(3, cols=[*COLUMNS[:2], {**COLUMNS[2], "type_oid": 23}]),
        ),
        ("key_flag", relation(1, cols=[{**COLUMNS[0], "is_key": None}, *COLUMNS[1:]])),
        ("no_relation", insert(1)),
        ("no_lsn", {"msg_type": "commit", "commit_lsn": ""}),
    ]
    expected, stream = zip(*cases)
    inspected_df = inspect_messages(
        messages(spark, stream), ACCOUNTS, max_rows=2
    ).select("msg_no", "fault")
    assert tuple(fault for _, fault in sorted(row_multiset(inspected_df))) == expected


@pytest.mark.parametrize("max_count", [2, 99])
def test_packing_is_greedy_for_short_and_long_transactions(
    spark, either_scale, max_count
):
    rng = random.Random(2)
    rows = []
    expected = Counter()
    for tx, length in enumerate([1, 2, 4, 5, 30]):
        index = used_bytes = change_count = 0
        for seq in range(length):
            size = rng.choice([1, 10, 25, 50, 51, 100, 170])
            fits = not change_count or (
                used_bytes + size <= 100 and change_count < max_count
            )
            index, used_bytes, change_count = (
                (index, used_bytes + size, change_count + 1)
                if fits
                else (index + 1, size, 1)
            )
            rows.append((tx, seq, length, size, 100))
            expected[tx, seq, index] += 1
    sizes_df = table(
        spark,
        rows,
        "tx bigint, seq int, total_count int, size_bytes bigint, budget int",
    )
    assert (
        row_multiset(
            pack(sizes_df, "tx", max_count).select("tx", "seq", "fragment_index")
        )
        == expected
    )


def test_splits_large_transaction_into_ordered_size_limited_records(spark, folder):
    stream = [
        relation(),
        *transaction("0/1", *(insert(n, "x" * 36 * 1024) for n in range(40))),
        *transaction("0/2"),
    ]
    log = capture(messages(spark, stream), ACCOUNTS, SOURCE, folder)
    first, last = collect_envelopes(log)
    assert [
        (e["FragmentIndex"], e["Final"], e["Count"], e["TotalCount"])
        for e in (first, last)
    ] == [
        (0, False, 24, 40),
        (1, True, 16, 40),
    ]
    assert [
        change["Row"]["Values"][0]["Int"]
        for change in first["Changes"] + last["Changes"]
    ] == list(range(40))
    assert (
        log.records.selectExpr("max(octet_length(record_value))").first()[0]
        <= MAX_WRITE_BYTES
    )
    assert sorted(row_multiset(log.records.select("log_offset", "record_key"))) == [
        (n, "system-1:gen:0:0/1") for n in (0, 1)
    ]


def test_missing_xid_is_zero_in_log_and_null_in_commits(spark, folder):
    stream = [
        relation(),
        {"msg_type": "begin"},
        insert(1),
        {"msg_type": "commit", "commit_lsn": "0/1"},
    ]
    log = capture(messages(spark, stream), ACCOUNTS, SOURCE, folder)
    assert collect_envelopes(log)[0]["Source"]["XID"] == 0
    assert log.commits.first() == (30, "0/1", None, 1, 0, 0, 0)


def test_restart_completes_open_transaction_and_stops_at_fault(spark, folder):
    oversized_after_escaping = insert(4, '"' * 500_000)
    stream = messages(
        spark,
        [
            relation(),
            *transaction("0/1", insert(1)),
            *transaction("0/2", insert(2), insert(3)),
            *transaction("0/3", oversized_after_escaping),
            *transaction("0/4", insert(5)),
        ],
    )
    assert (
        len(
            collect_envelopes(
                capture(stream.filter("msg_no <= 50"), ACCOUNTS, SOURCE, folder)
            )
        )
        == 1
    )
    log = capture(stream.filter("msg_no > 50"), ACCOUNTS, SOURCE, folder)
    assert [(e["Source"]["LSN"], e["Count"]) for e in collect_envelopes(log)] == [
        ("0/1", 1),
        ("0/2", 2),
    ]
    assert log.fault == Fault(90, "record_too_large")
    assert capture(stream, ACCOUNTS, SOURCE, folder).number == log.number
    with pytest.raises(SourceChanged):
        capture(stream, ACCOUNTS, Source("another"), folder)


def test_replication_stops_before_not_null_violation(spark, folder):
    stream = [
        relation(),
        *transaction(
            "0/1",
            update(cells(1, "long", 0), cells(1, UNCHANGED_CELL, 0)),
            insert("+02"),
        ),
        *transaction("0/1", insert(9, None)),
        *transaction("0/2", insert(3)),
        *transaction("0/3", insert(4), insert(5, None)),
        *transaction("0/4", insert(6)),
    ]
    _, replica = replicate(
        messages(spark, stream),
        ACCOUNTS,
        SOURCE,
        make_accounts(spark, {1: "old", 7: "kept"}),
        folder,
    )
    assert collect_owners(replica.rows) == {1: "long", 2: "x", 3: "x", 7: "kept"}
    assert replica.fault == Fault(3, "null_value")


def test_rejects_change_only_if_its_record_exceeds_size_limit(spark, folder):
    def capture_inserts(name, *owners):
        stream = [
            message
            for owner in owners
            for message in transaction("0/1", insert(1, owner))
        ]
        return capture(
            messages(spark, [relation(), *stream]), ACCOUNTS, SOURCE, f"{folder}/{name}"
        )

    max_owner_bytes = MAX_WRITE_BYTES - len(
        capture_inserts("empty", "").records.first().record_value
    )
    log = capture_inserts("full", "x" * max_owner_bytes, "x" * (max_owner_bytes + 1))
    assert [len(record.record_value) for record in log.records.collect()] == [
        MAX_WRITE_BYTES
    ]
    assert log.fault == Fault(50, "record_too_large")
