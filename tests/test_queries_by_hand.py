"""Test the built-in queries against hand-computed results on a small synthetic dataset."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lockstep import Fault, Replica
from lockstep.model import MIN_KEY
from lockstep.operators.messages import MARKER_FIELDS
from lockstep.queries import (
    capture,
    catalog,
    changes,
    chunks,
    log,
    reports,
    streams,
    verification,
)
from lockstep.queries.warehouse import ACCOUNT_COLUMNS, ACCOUNTS, WIDGETS
from lockstep.sources import schemas
from lockstep.sources.versions import Version
from lockstep.workspace import OUTPUT_DIR_KEY, ROWS_PER_BLOCK_KEY, settings
from tests.builders import (
    JOB,
    row_multiset,
    cells,
    delete,
    envelope,
    marker,
    relation,
    transaction,
    write,
)

FIRST = "gen:0:attempt:0"
SECOND = "gen:0:attempt:1"
LEFT, RIGHT = (MIN_KEY, 2), (3, 9)
MINUTE_MICROS = 60_000_000

SCHEMAS = {
    "sync_jobs": schemas.JOBS,
    "job_chunks": schemas.CHUNKS,
    "log_records": schemas.RECORDS,
    "account_changes": schemas.archive(ACCOUNTS),
    "scanned_rows": schemas.scans(ACCOUNTS),
    "applied_txs": schemas.LEDGERS,
    "replica_rows": f"job_id string, {ACCOUNT_COLUMNS}",
    "account_snapshots": f"fence string, {ACCOUNT_COLUMNS}",
    "catalog_columns": schemas.CATALOG,
    "wal_messages": schemas.MESSAGES,
    "widgets": schemas.rows(WIDGETS),
    "widgets_replica": schemas.rows(WIDGETS),
    "orders": "o_orderkey bigint",
    "lineitem": "l_orderkey bigint",
    "events": "event_id bigint",
}


def job(job_id, next_offset, **overrides):
    return (
        asdict(
            replace(
                JOB,
                job_id=job_id,
                next_offset=next_offset,
                upper_bound=9,
                discovery_complete=True,
            )
        )
        | overrides
    )


def archived_change(offset, lsn, op, key, owner, seq=0, minute=0):
    appended_at = datetime.fromtimestamp(60 * minute + 7, UTC)
    return (
        offset,
        seq,
        "gen:0",
        lsn,
        7,
        op,
        key,
        owner,
        key and 0,
        *[None] * 6,
        appended_at,
    )


def archived_marker(offset, kind, chunk=(0, 0)):
    row = archived_change(offset, f"m{offset}", "insert", None, None)
    return *row[:9], f"{kind}{offset}", kind, "live", FIRST, *chunk, row[-1]


def widget_cells(key, name="w", note=None):
    return cells(key, name, *[None] * 6, note)


def widget_message(op, new=None, old=None):
    return {
        "msg_type": op,
        "relation_id": 1,
        "old_kind": old and "O",
        "old_cells": old,
        "new_cells": new,
    }


def number_messages(*messages):
    return [{"msg_no": msg_no, **message} for msg_no, message in enumerate(messages)]


WIDGET_RELATION = relation(
    name="widgets",
    cols=[
        {"name": field.name, "type_oid": field.type_oid, "is_key": field.name == "id"}
        for field in WIDGETS.fields
    ],
)
LOG = {
    100: envelope("a", write(1, "one")),
    101: envelope("b", write(2, "two"), final=False, total=2),
    102: envelope("b", delete(3), index=1, total=2),
    105: envelope("a", write(1, "one")),
    106: envelope("v", marker("barrier", attempt="validation:1")),
    107: envelope("p", marker("barrier", attempt="promotion:1")),
    109: envelope("f", write(5), system="another"),
    110: envelope("z", write(6)),
}
LOG_BYTES = {offset: len(json.dumps(value)) for offset, value in LOG.items()}
TABLES = {
    "sync_jobs": [
        job("live", 100),
        job("shadow", 104),
        job("reload", 102, upper_bound=3),
        job("standby", 5),
        job("off", 100, active=False),
    ],
    "job_chunks": [
        *(
            (job_id, FIRST, *chunk, "completed")
            for job_id in ("live", "shadow")
            for chunk in (LEFT, RIGHT)
        ),
        ("reload", FIRST, MIN_KEY, 1, "completed"),
        ("reload", FIRST, 2, 9, "failed", None, None, None, "timeout"),
    ],
    "log_records": [(offset, None, json.dumps(value)) for offset, value in LOG.items()],
    "account_changes": [
        archived_marker(0, "barrier"),
        archived_change(1, "t1", "insert", 1, "a"),
        archived_marker(2, "low", LEFT),
        archived_change(3, "t3", "update", 1, "hidden"),
        archived_change(3, "t3", "update", 1, "b", seq=1),
        archived_change(3, "t3", "update", 1, "b", seq=1),
        archived_change(4, "t4", "insert", 7, "c", minute=1),
        archived_marker(5, "high", LEFT),
        archived_marker(6, "barrier"),
        archived_change(8, "t8", "delete", 7, "c", minute=1),
        archived_change(9, "t4", "insert", 7, "c"),
    ],
    "scanned_rows": [("live", FIRST, *LEFT, key, "scan", 0) for key in (1, 2, 2, 8)],
    "applied_txs": [("standby", "gen:0", "t1", 7), ("shadow", "gen:0", "a", 7)],
    "replica_rows": [
        *(
            ("live", key, owner, 0)
            for key, owner in {1: "old", 3: "doomed", 8: "stray"}.items()
        ),
        *(
            ("shadow", key, owner, 0)
            for key, owner in {1: "one", 2: "two", 4: "fôur"}.items()
        ),
    ],
    "account_snapshots": [
        ("validation", key, owner, 0)
        for key, owner in {1: "one", 2: "two", 4: "fôur"}.items()
    ],
    "catalog_columns": [
        ("destination", "public", "accounts", "f", 1, "id", "int8", 20, False, True)
    ],
    "wal_messages": number_messages(
        widget_message("insert", widget_cells(0)),
        WIDGET_RELATION,
        relation(2, "sync_marker"),
        *transaction(
            "0/A",
            widget_message(
                "update",
                widget_cells("+1", "", {"tag": "u"}),
                widget_cells("+1", "w", "long"),
            ),
            {
                "msg_type": "insert",
                "relation_id": 2,
                "new_cells": cells("m", "live", FIRST, "low", -5, 5, None),
            },
            widget_message("update", widget_cells(2, {"tag": "u"})),
        ),
        {"msg_type": "begin", "xid": 8},
        widget_message("delete", old=widget_cells(3, "NULL")),
    ),
    "widgets": [(key, "w") for key in (1, 2, 5, 6, 70)],
    "widgets_replica": [(1, "w"), (2, "w "), (4, "w"), (6, "w"), (70, "w", 0)],
    "orders": [(3,), (1,)],
    "lineitem": [(1,), (1,), (1,), (2,), (None,)],
    "events": [],
}

DELIVERIES = {
    100: (100, "a", 1),
    102: (101, "b", 2),
    105: (105, "a", 1),
    106: (106, "v", 1),
    107: (107, "p", 1),
}
EXPECTED = {
    log.read_log: [
        (
            0,
            102,
            110,
            6,
            sum(size for offset, size in LOG_BYTES.items() if offset >= 102),
        )
    ],
    log.check_identity: [(109, "f", 1, "system", "another")],
    log.slice_log: [
        (job_id, end_offset, *DELIVERIES[end_offset])
        for job_id, end_offsets in {
            "live": DELIVERIES,
            "reload": (102, 105, 106, 107),
            "shadow": (105, 106, 107),
        }.items()
        for end_offset in end_offsets
    ],
    capture.frame_transactions: [(4 + seq, 3, 7, 7, "0/A", seq, 3) for seq in range(3)],
    capture.resolve_relations: [
        (0, 1, None, None, None, None),
        (5, 2, 2, "public", "sync_marker", len(MARKER_FIELDS)),
        *((msg_no, 1, 1, "public", "widgets", 9) for msg_no in (4, 6, 9)),
    ],
    capture.decode_tuples: [
        (4, "update", 1, "", *[None] * 6, "long"),
        (9, "delete", 3, "NULL", *[None] * 7),
    ],
    capture.fill_unchanged: [(4, 9, True, "long"), (6, 2, False, None)],
    capture.extract_markers: [(5, "0/A", "insert", "m", "live", FIRST, "low", -5, 5)],
    catalog.check_source_keys: [
        ("orders", 2, 0, 0, 0, 3, True),
        ("lineitem", 5, 1, 1, 2, 2, False),
        ("events", 0, 0, 0, 0, 0, True),
    ],
    chunks.scan_chunks: [("reload", FIRST, 2, 9, 2, "two", 0)],
    chunks.chunk_sizes: [(*LEFT, 2, 198, False), (*RIGHT, 1, 101, False)],
    chunks.reschedule_chunks: [
        ("reload", FIRST, MIN_KEY, 1, "completed"),
        ("reload", SECOND, 2, 9, "pending"),
    ],
    changes.dedupe_transactions: [
        *((offset, "gen:0", f"m{offset}", offset, 1, "new") for offset in (0, 2, 5, 6)),
        (1, "gen:0", "t1", 1, 1, "applied"),
        (3, "gen:0", "t3", 3, 2, "new"),
        (4, "gen:0", "t4", 4, 1, "new"),
        (8, "gen:0", "t8", 8, 1, "new"),
        (9, "gen:0", "t4", 4, 1, "replay"),
    ],
    changes.row_versions: [(1, 1, 3, "a", 0), (1, 3, None, "b", 0), (7, 4, 8, "c", 0)],
    changes.replay_damage_report: [(7, "revived_delete", 8, 9, "t4")],
    changes.touched_keys: [("live", FIRST, *LEFT, 1, 2, 3)],
    reports.chunk_status: [
        ("live", FIRST, "completed", 2, 0, True, False),
        ("shadow", FIRST, "completed", 2, 0, True, False),
        ("reload", FIRST, "completed", 1, 0, True, True),
        ("reload", FIRST, "failed", 1, 1, True, True),
    ],
    reports.chunk_metrics: [("live", FIRST, *LEFT, 2, 1, 3)],
    reports.replication_metrics: [("live", 5, 1, 2, 1)],
    reports.replica_progress: [
        ("live", 108, "p", 4, 1, 109),
        ("reload", 108, "p", 4, 0, 109),
        ("shadow", 108, "p", 2, 1, 109),
    ],
    reports.lag_report: [
        ("live", 100, 111, 11, 8, False, False),
        ("off", 100, 111, 11, 8, False, False),
        ("reload", 100, 111, 9, 6, False, False),
        ("shadow", 100, 111, 7, 5, False, False),
        ("standby", 100, 111, 106, 8, False, True),
    ],
    reports.promotion_preflight: [
        ("shadow", "ready", 104),
        ("reload", "not_backfilled", 102),
        ("standby", "history_lost", 100),
        ("off", "inactive", 100),
    ],
    reports.approx_delta_keys: [("barrier0", 1, 6, 2), ("barrier6", 7, 2, 1)],
    verification.drift_ranges: [(2, 5, 1, 1, 1), (70, 70, 0, 0, 1)],
    verification.compare_counts: [
        *((job_id, 3, 3, 0, True) for job_id in ("live", "shadow")),
        *((job_id, 3, 0, -3, False) for job_id in ("reload", "standby", "off")),
    ],
    verification.explain_mismatches: [
        (1, "changed", 1, "lag"),
        (2, "missing", 1, "lag"),
        (3, "extra", 1, "lag"),
        (4, "missing", 0, "drift"),
        (8, "extra", 0, "drift"),
    ],
    verification.converge_replicas: [
        (4, "shadow_only", None, 0, 104),
        (8, "live_only", 0, None, 104),
    ],
    streams.stream_metrics: [(0, 1, 2, 0, 4, 1, 9), (MINUTE_MICROS, 1, 0, 1, 0, 0, 8)],
}


def write_warehouse(folder, **overrides):
    for name, rows in (TABLES | overrides).items():
        schema = StructType.fromDDL(SCHEMAS[name])
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module", params=["small", "large"])
def finished(request, spark, tmp_path_factory):
    """Run each query with its small- or large-input plan and return the result futures and output directory."""
    warehouse_dir = write_warehouse(tmp_path_factory.mktemp("tables"))
    output_dir = tmp_path_factory.mktemp("outputs")
    scale_conf = (
        {ROWS_PER_BLOCK_KEY: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        if request.param == "large"
        else {}
    )
    with settings(
        spark, {OUTPUT_DIR_KEY: str(output_dir), **scale_conf}
    ), ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: row_multiset(query_fn(spark, warehouse_dir)), query
            )
            for query in EXPECTED
        }, output_dir


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(finished, query):
    assert finished[0][query].result() == dict.fromkeys(EXPECTED[query], 1)


def test_queries_persist_outputs(spark, finished):
    def find_output_path(prefix):
        [path] = finished[1].glob(f"{prefix}-*")
        return str(path)

    quarantined_df = spark.read.parquet(
        find_output_path("undecodable-messages")
    ).select("msg_no", "row_rule")
    assert sorted(row_multiset(quarantined_df)) == [(0, "no_relation"), (6, "cell")]
    assert list(
        row_multiset(
            spark.read.parquet(f"{find_output_path('scans')}/of_job=reload").select(
                "id"
            )
        )
    ) == [(2,)]
    assert list(
        row_multiset(
            Version.latest(spark, find_output_path("attempts"))
            .read("jobs")
            .select("attempt")
        )
    ) == [(SECOND,)]
    assert [
        Replica.open(spark, find_output_path(job_id)).job.next_offset
        for job_id in ("live", "shadow")
    ] == [104, 104]
    assert Version.latest(spark, find_output_path("metrics")).number > 1


def test_keyset_chunks_span_multiple_pages(spark, tmp_path):
    rows = [("live", 3 * i, "x", 0) for i in range(2500)]
    warehouse_dir = write_warehouse(
        tmp_path, replica_rows=rows, sync_jobs=[job("live", 0, upper_bound=6002)]
    )
    assert sorted(row_multiset(chunks.keyset_chunks(spark, warehouse_dir))) == [
        ("live", 0, 0, 2997, 1000),
        ("live", 1, 3000, 5997, 1000),
        ("live", 2, 6000, 6000, 1),
    ]


def test_republished_records_are_split_by_count_and_size(spark, tmp_path, either_scale):
    small_changes = [
        archived_change(1, "a", "insert", 1, "", seq) for seq in range(1001)
    ]
    lengths = [76_000, 76_000, 76_000, 1_000_000, 1]
    large_changes = [
        archived_change(2, "b", "insert", 1, "x" * length, seq)
        for seq, length in enumerate(lengths)
    ]
    with settings(spark, {OUTPUT_DIR_KEY: str(tmp_path / "outputs")}):
        envelopes_df = log.encode_envelopes(
            spark,
            write_warehouse(tmp_path, account_changes=small_changes + large_changes),
        )
    assert sorted(
        row_multiset(envelopes_df.select("new_offset", "change_count"))
    ) == list(enumerate([1000, 1, 2, 1, 1, 1]))
    assert [
        row.log_offset
        for row in spark.read.parquet(f"{tmp_path}/outputs/oversized-*").collect()
    ] == [4]


def test_trim_log_keeps_last_consumed_transaction_intact_and_is_idempotent(
    spark, tmp_path, either_scale
):
    jobs = [
        job("slow", 104),
        job("fast", 107),
        job("lost", 5),
        job("off", 100, active=False),
    ]
    expected = [(101, 0), (102, 0), (105, 1), (106, 1), (107, 2), (109, 2), (110, 2)]
    for start_offset in (100, 101):
        records = [
            record for record in TABLES["log_records"] if record[0] >= start_offset
        ]
        retained_df = log.trim_log(
            spark, write_warehouse(tmp_path, sync_jobs=jobs, log_records=records)
        )
        assert sorted(row_multiset(retained_df)) == [
            (offset, None, None, LOG_BYTES[offset], pending_jobs)
            for offset, pending_jobs in expected
        ]


@pytest.mark.parametrize(
    ("extra", "fault_at", "expected"),
    [
        ([], 120, [("promotion", 7, "missing", None, None, False)]),
        (
            [("shadow", 6, "stray", 0)],
            120,
            [("validation", 6, "extra", "stray", 0, False)],
        ),
        ([("shadow", 6, "stray", 0)], 108, []),
    ],
)
def test_phased_promotion_reports_blocking_keys(
    spark, tmp_path, extra, fault_at, expected
):
    modified_log = {
        **LOG,
        107: envelope("d", delete(7)),
        109: LOG[107],
        fault_at: "unreadable",
    }
    warehouse_dir = write_warehouse(
        tmp_path,
        log_records=[
            (offset, None, json.dumps(value)) for offset, value in modified_log.items()
        ],
        replica_rows=[
            *(("shadow", *row[1:]) for row in TABLES["account_snapshots"]),
            *extra,
        ],
        account_snapshots=[*TABLES["account_snapshots"], ("promotion", 7, "kept", 0)],
    )
    assert (
        sorted(row_multiset(verification.promote_in_phases(spark, warehouse_dir)))
        == expected
    )


def test_fault_between_fences_stops_cutover_after_validation(spark, tmp_path):
    modified_log = {**LOG, 107: "unreadable", 108: LOG[107]}
    warehouse_dir = write_warehouse(
        tmp_path,
        log_records=[
            (offset, None, json.dumps(value)) for offset, value in modified_log.items()
        ],
    )
    assert sorted(row_multiset(streams.stream_cutover(spark, warehouse_dir))) == [
        ("end", "live", 107, 3, Decimal(0), None),
        ("end", "shadow", 107, 3, Decimal(0), None),
        ("validation", "live", 107, 3, Decimal(0), 2),
        ("validation", "shadow", 107, 3, Decimal(0), 0),
    ]


def test_oversized_rows_stop_only_the_job_with_a_record_size_limit(spark, tmp_path):
    notes = {1: "small", 2: '"' * 470_000, 3: "\x01" * 921_598, 4: "after"}
    inserts = {
        f"0/{key}": widget_message("insert", widget_cells(key, note=note))
        for key, note in notes.items()
    }
    messages = [
        message for lsn, row in inserts.items() for message in transaction(lsn, row)
    ]
    warehouse_dir = write_warehouse(
        tmp_path, wal_messages=number_messages(WIDGET_RELATION, *messages), widgets=[]
    )
    assert (
        dict(
            capture.replicate_end_to_end(spark, warehouse_dir)
            .select("id", "note")
            .collect()
        )
        == notes
    )
    assert sorted(
        row.commit_lsn for row in streams.stream_capture(spark, warehouse_dir).collect()
    ) == list(inserts)
    with settings(spark, {OUTPUT_DIR_KEY: str(tmp_path / "outputs")}):
        assert [
            row.lsn for row in capture.capture_to_log(spark, warehouse_dir).collect()
        ] == ["0/1"]
    [output_path] = (tmp_path / "outputs").iterdir()
    assert Version.latest(spark, str(output_path)).fault == Fault(5, "record_too_large")
