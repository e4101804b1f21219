"""Tests for envelope validation, fragment assembly and fault detection."""

import json
import random
from dataclasses import replace

import pytest

from lockstep import Fault
from lockstep.operators.changes import get_barriers
from lockstep.operators.envelopes import decode_envelopes, encode_changes
from lockstep.operators.log import ChangeLog, DecodedLog, find_first_faults
from lockstep.queries.warehouse import ACCOUNTS
from tests.builders import (
    JOB,
    SOURCE,
    archive,
    row_multiset,
    delete,
    envelope,
    marker,
    records,
    write,
)

VALID_ENVELOPE = envelope("0/1", write(1))
VALID_JSON = json.dumps(VALID_ENVELOPE)

# Synthetic (expected verdict, record) pairs. Most records are deliberately corrupted.
VALIDATION_CASES = [
    ("ok", VALID_ENVELOPE),
    ("ok", f" {VALID_JSON}\n"),
    ("ok", {**VALID_ENVELOPE, "Version": 1, "FragmentIndex": -3, "TotalCount": None}),
    ("ok", {**VALID_ENVELOPE, "Extra": {"LSN": 5}, "count": "ignored"}),
    ("ok", envelope("0/1", write(1, '"Op":1'), marker("low"))),
    ("too_large", envelope("0/1", write(1, "x" * 1_048_576))),
    ("malformed", None),
    ("malformed", ""),
    ("malformed", "null"),
    ("malformed", f"[{VALID_JSON}]"),
    ("malformed", VALID_JSON[:-1]),
    ("malformed", VALID_JSON + " trailing"),
    ("malformed", f"{VALID_JSON},{VALID_JSON}"),
    ("malformed", VALID_JSON + '],"x":[1'),
    ("malformed", VALID_JSON + '],"closed":true} junk'),
    ("malformed", f'{VALID_JSON},{VALID_JSON}],"body":[{VALID_JSON},{VALID_JSON}'),
    ("malformed", VALID_JSON + ',{"Version":2}]} junk'),
    ("malformed", VALID_JSON.replace('"', "'")),
    ("malformed", VALID_JSON.replace('"Op": "update"', '"\\u004fp": 3')),
    ("malformed", {**VALID_ENVELOPE, "Count": "1"}),
    ("malformed", {**VALID_ENVELOPE, "Version": 2.0}),
    ("malformed", {**VALID_ENVELOPE, "Final": 1}),
    ("malformed", {**VALID_ENVELOPE, "SchemaID": ["a"]}),
    ("malformed", {**VALID_ENVELOPE, "Changes": {}}),
    ("malformed", envelope(17, write(1))),
    ("malformed", envelope("0/1", write(2**63))),
    ("malformed", envelope("0/1", write(1, owner=False))),
    ("malformed", envelope("0/1", marker(1))),
    ("version", {}),
    ("version", {**VALID_ENVELOPE, "Version": 2**40}),
    ("identity", envelope("", write(1))),
    ("count", {**VALID_ENVELOPE, "Count": 2}),
    ("count", {**VALID_ENVELOPE, "Changes": None}),
    ("fragment", {**VALID_ENVELOPE, "FragmentIndex": -1}),
    ("fragment", {**VALID_ENVELOPE, "TotalCount": 0}),
    ("change_source", {**VALID_ENVELOPE, "Changes": [None]}),
    (
        "change_source",
        {**VALID_ENVELOPE, "Source": {**VALID_ENVELOPE["Source"], "XID": 8}},
    ),
    ("no_payload", envelope("0/1", {"Op": "insert"})),
    ("schema_mix", {**VALID_ENVELOPE, "SchemaID": "other"}),
]


def test_reports_first_failed_validation_rule_per_record(spark):
    expected, values = zip(*VALIDATION_CASES)
    decoded_df = decode_envelopes(records(spark, values)).select(
        "log_offset", "verdict"
    )
    assert sorted(row_multiset(decoded_df)) == list(enumerate(expected))


def generate_corrupt_log(seed):
    """Generate transactions of up to six fragments, with offset gaps and missing, duplicate, mismatched and malformed records."""
    rng, log, offset = random.Random(seed), {}, -40
    for _ in range(150):
        lsn = f"0/{rng.randrange(3)}"
        num_fragments = rng.randint(1, 6)
        for index in range(
            num_fragments if rng.random() < 0.8 else rng.randrange(num_fragments)
        ):
            fragment = envelope(
                lsn,
                write(index),
                index=index,
                final=index == num_fragments - 1,
                total=num_fragments,
            )
            corrupt_variants = [
                None,
                {**fragment, "Final": True},
                {**fragment, "TotalCount": 9},
                {**fragment, "Version": 1},
            ]
            offset += 1 if rng.random() < 0.93 else 5
            log[offset] = (
                fragment if rng.random() < 0.85 else rng.choice(corrupt_variants)
            )
    return {**log, offset + 1: envelope("0/last", write(1), final=False, total=2)}


def read_sequentially(log):
    """Process records in offset order and return the deliveries as (last, first) offsets and the findings by offset."""
    deliveries, findings, pending_offsets = [], {}, []
    for offset, record in sorted(log.items()):
        if record and record["Version"] == 1:
            record = {**record, "FragmentIndex": 0, "Final": True, "TotalCount": 1}
        same_transaction = (
            pending_offsets
            and record
            and all(
                record[field] == log[pending_offsets[-1]][field]
                for field in ("Source", "TotalCount")
            )
        )
        if pending_offsets and not (
            same_transaction
            and offset == pending_offsets[-1] + 1
            and record["FragmentIndex"] == len(pending_offsets)
        ):
            findings[pending_offsets[-1]], pending_offsets = "abandoned", []
            if record and record["Version"] == 1:
                findings[offset] = "interrupted"
        if record and (pending_offsets or record["FragmentIndex"] == 0):
            pending_offsets.append(offset)
        elif record:
            findings[offset] = "orphan"
        if pending_offsets and record["Final"]:
            if len(pending_offsets) == record["TotalCount"]:
                deliveries.append((offset, pending_offsets[0]))
            else:
                findings[offset] = "wrong_total"
            pending_offsets = []
    return deliveries, {**findings, pending_offsets[-1]: "pending"}


def test_fragment_assembly_matches_sequential_reader_on_corrupt_log(
    spark, either_scale
):
    corrupt_log = generate_corrupt_log(seed=3)
    deliveries, findings = read_sequentially(corrupt_log)
    assert set(findings.values()) == {
        "abandoned",
        "interrupted",
        "orphan",
        "pending",
        "wrong_total",
    }
    log = DecodedLog.decode(records(spark, corrupt_log))
    assert (
        sorted(row_multiset(log.deliveries.select("final_offset", "first_offset")))
        == deliveries
    )
    assert sorted(row_multiset(log.findings.select("log_offset", "finding"))) == sorted(
        findings.items()
    )
    positions = [
        (last, seq) for last, first in deliveries for seq in range(last - first + 1)
    ]
    assert (
        sorted(row_multiset(log.raw_changes.select("log_offset", "seq")).elements())
        == positions
    )


def test_decoding_from_mid_transaction_includes_all_fragments(spark):
    fragments = {
        10 + n: envelope("0/2", write(n), index=n, final=n == 2, total=3)
        for n in range(3)
    }
    log = DecodedLog.decode(records(spark, {3: "unreadable", **fragments}), start=12)
    assert sorted(
        row_multiset(log.changes(ACCOUNTS).select("log_offset", "seq", "key"))
    ) == [(12, n, n) for n in range(3)]
    assert log.envelopes.count() == 3


@pytest.mark.parametrize("in_a_run", [False, True])
def test_finds_all_barriers(spark, at_scale, in_a_run):
    plain, escaped, fragmented, abandoned = (
        marker("barrier", attempt=name) for name in "abcd"
    )
    log = [
        envelope("0/0", write(1, "barrier")),
        envelope("0/1", plain),
        json.dumps(envelope("0/2", escaped)).replace("barrier", "\\u0062arrier"),
        envelope("0/1", plain),
    ]
    if in_a_run:
        log.append(envelope("0/3", fragmented, final=False, total=2))
        log.append(envelope("0/3", write(1), index=1, total=2))
        log.append(envelope("0/4", abandoned, final=False, total=2))
    barriers_df = get_barriers(ChangeLog(records(spark, log)).barrier_markers).select(
        "attempt", "gate", "deliveries"
    )
    assert (
        sorted(row_multiset(barriers_df))
        == [("a", 2, 2), ("b", 3, 1), ("c", 6, 1)][: 2 + in_a_run]
    )


def test_finds_first_fault_from_each_job_checkpoint(spark):
    log = DecodedLog.decode(
        records(
            spark,
            [
                envelope("0/0", marker("barrier")),
                envelope("0/1", write(1), {**write(2), "SchemaID": ""}),
                envelope("0/2", write(1), system="elsewhere"),
                envelope("0/3", write(1, op="truncate")),
                envelope(
                    "0/4",
                    {**write(1), "Row": {"Values": [{"Kind": 1}, None, {"Kind": 1}]}},
                ),
                envelope("0/5", write(1), index=3),
                envelope("0/6", write(1), final=False, total=2),
            ],
        )
    )
    jobs = [
        replace(JOB, generation="gen:1"),
        *(replace(JOB, next_offset=offset) for offset in (0, 2, 3, 4, 5, 6)),
    ]
    rules = ["generation", "schema", "system", "operation", "null_value", "orphan"]
    assert find_first_faults(log.hazards(log.changes(ACCOUNTS)), jobs) == [
        *(Fault(*fault) for fault in enumerate(rules)),
        None,
    ]


def test_encode_decode_round_trip(spark, at_scale):
    edge_case_strings = ['}"\\ \n\t', "", "\U0001f600\x00", "null"]
    bulk_envelope = envelope(
        "0/1}", *(write(n - 2**63, edge_case_strings[n % 4]) for n in range(11))
    )
    changes_df = archive(
        spark,
        [
            bulk_envelope,
            envelope("0/2", marker("low", (1, 9)), delete(3)),
            bulk_envelope,
        ],
    )
    encoded_df = encode_changes(
        changes_df.union(changes_df), ACCOUNTS, SOURCE.system_id, changes_per_record=3
    )
    assert sorted(row_multiset(encoded_df.select("log_offset")).elements()) == [
        (offset,) for offset in range(9)
    ]
    columns = ["seq", "lsn", "op", "row.*", "marker_id", "marker_kind", "chunk_max"]
    assert row_multiset(
        DecodedLog.decode(encoded_df).changes(ACCOUNTS).select(*columns)
    ) == row_multiset(changes_df.select(*columns))
