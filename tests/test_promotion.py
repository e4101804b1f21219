"""Tests for verification at a barrier and promotion of a rebuilt replica."""

from dataclasses import replace

import pytest

from lockstep import Replica
from lockstep.errors import NotReady, SchemaMismatch
from lockstep.model import MIN_KEY
from lockstep.operators import compare
from lockstep.operators.log import ChangeLog
from lockstep.plans.gates import cut_over, set_gate
from lockstep.plans.promote import Fences, converge, promote, resync
from lockstep.plans.verify import repair, verify_at_gate
from lockstep.sources.versions import Version
from lockstep.streaming.feeds import await_idle, follow_log
from lockstep.streaming.log import ChangeApplier
from tests.builders import (
    JOB,
    make_accounts,
    row_multiset,
    commits,
    delete,
    make_manifest,
    marker,
    collect_owners,
    records,
    replica,
    table,
    write,
)

INITIAL_ROWS = {1: "a", 2: "a"}
DRIFTED_ROWS = {1: "a", 2: "a", 9: "stray"}
ROWS_AT_VALIDATION = {1: "b", 2: "a"}
ROWS_AT_PROMOTION = {1: "b", 3: "c"}


@pytest.fixture(scope="module")
def log(spark):
    validation, promotion = (
        marker("barrier", attempt=f"{fence}:1") for fence in ("validation", "promotion")
    )
    return ChangeLog(
        records(
            spark,
            commits(
                write(1, "b"),
                validation,
                delete(2),
                write(3, "c"),
                promotion,
                write(4, "d"),
            ),
        )
    )


@pytest.fixture(scope="module")
def fences(spark, log):
    return Fences.find(
        log,
        make_accounts(spark, ROWS_AT_VALIDATION),
        make_accounts(spark, ROWS_AT_PROMOTION),
    )


def make_backfilled_replica(
    spark, folder, job_id, rows, status="completed", **checkpoint
):
    job = replace(JOB, job_id=job_id, discovery_complete=True, **checkpoint)
    return replica(
        spark,
        f"{folder}/{job_id}",
        rows,
        job,
        make_manifest(spark, [(MIN_KEY, 0)], status, job),
    ).publish()


def test_promotion_is_idempotent_and_freezes_retired_table(spark, folder, log, fences):
    live = make_backfilled_replica(spark, folder, "live", DRIFTED_ROWS)
    shadow = make_backfilled_replica(spark, folder, "shadow", INITIAL_ROWS)
    result = promote(live, shadow, log, fences)
    assert (
        result.outcome,
        result.full_diffs,
        result.delta_keys,
        result.delta_diffs,
    ) == ("promoted", 0, 2, 0)
    assert collect_owners(live.rows) == DRIFTED_ROWS

    live, shadow = live.reopened(), shadow.reopened()
    assert (live.number, collect_owners(live.rows), shadow.job.active) == (
        2,
        ROWS_AT_PROMOTION,
        False,
    )
    assert promote(live, shadow, log, fences) == result
    assert live.reopened().number == 2

    live, recorded_result = resync(live, shadow, log, fences)
    assert recorded_result == result
    assert collect_owners(live.rows) == {**ROWS_AT_PROMOTION, 4: "d"}
    assert collect_owners(live.retired_rows) == {**ROWS_AT_PROMOTION, 9: "stray"}


@pytest.mark.parametrize(
    ("outcome", "rows", "frozen", "limit", "state"),
    [
        ("full_mismatch", DRIFTED_ROWS, ROWS_AT_PROMOTION, 2, {}),
        ("too_many_keys", INITIAL_ROWS, ROWS_AT_PROMOTION, 1, {}),
        ("delta_mismatch", INITIAL_ROWS, {**ROWS_AT_PROMOTION, 3: "C"}, 2, {}),
        ("not_ready", INITIAL_ROWS, ROWS_AT_PROMOTION, 2, {"status": "scanning"}),
        ("not_ready", INITIAL_ROWS, ROWS_AT_PROMOTION, 2, {"next_offset": 3}),
        ("not_ready", INITIAL_ROWS, ROWS_AT_PROMOTION, 2, {"system_id": "another"}),
    ],
)
def test_rejected_promotion_writes_no_files(
    spark, tmp_path, log, fences, outcome, rows, frozen, limit, state
):
    live = make_backfilled_replica(spark, tmp_path, "live", INITIAL_ROWS)
    shadow = make_backfilled_replica(spark, tmp_path, "shadow", rows, **state)
    files_before = set(tmp_path.rglob("*"))
    assert (
        promote(
            live,
            shadow,
            log,
            replace(fences, at_promotion=make_accounts(spark, frozen)),
            limit,
        ).outcome
        == outcome
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_rebuild_with_reused_job_id_is_revalidated(spark, folder, log, fences):
    live = make_backfilled_replica(spark, folder, "live", INITIAL_ROWS)
    shadow = make_backfilled_replica(spark, folder, "shadow", INITIAL_ROWS)
    assert promote(live, shadow, log, fences).outcome == "promoted"
    later_fences = Fences(5, 5, fences.at_promotion, fences.at_promotion)
    drifted_shadow = make_backfilled_replica(
        spark, f"{folder}/again", "shadow", DRIFTED_ROWS, next_offset=5
    )
    assert (
        promote(live.reopened(), drifted_shadow, log, later_fences).outcome
        == "full_mismatch"
    )
    assert (
        drifted_shadow.reopened().job.active
        and collect_owners(live.reopened().rows) == ROWS_AT_PROMOTION
    )


def test_job_cannot_replace_itself(spark, tmp_path, log, fences):
    live = make_backfilled_replica(spark, tmp_path, "live", INITIAL_ROWS)
    files_before = set(tmp_path.rglob("*"))
    assert promote(live, live, log, fences).outcome == "not_ready"
    assert cut_over(live, live, log, fences)[0].outcome == "not_ready"
    with pytest.raises(NotReady):
        resync(live, live, log, fences)
    assert set(tmp_path.rglob("*")) == files_before


def test_checkpoints_converge_at_gate_inside_offset_gap(spark, folder):
    log = ChangeLog(
        records(spark, dict(zip((0, 9), commits(write(1, "b"), write(2, "late")))))
    )
    leading = make_backfilled_replica(
        spark, folder, "ahead", ROWS_AT_VALIDATION, next_offset=5
    )
    for start_offset in (0, 3):
        lagging = make_backfilled_replica(
            spark,
            folder,
            f"from-{start_offset}",
            ROWS_AT_VALIDATION if start_offset else INITIAL_ROWS,
            next_offset=start_offset,
        )
        converge(lagging, leading, log)
        assert [
            (state.job.next_offset, collect_owners(state.rows))
            for state in map(Replica.reopened, (lagging, leading))
        ] == [(5, ROWS_AT_VALIDATION)] * 2


def test_streams_pause_at_gates_and_live_stream_resumes_after_cutover(
    spark, folder, log, fences
):
    replicas = live, shadow = make_backfilled_replica(
        spark, folder, "live", DRIFTED_ROWS
    ), make_backfilled_replica(spark, folder, "shadow", INITIAL_ROWS)
    log_version = (
        Version.latest(spark, f"{folder}/log")
        .append(records=log.records.filter("log_offset < 1"))
        .publish()
    )
    consumers = [ChangeApplier(state) for state in replicas]
    queries = [
        follow_log(f"{folder}/log", c, f"{folder}/progress-{n}", "0 seconds")
        for n, c in enumerate(consumers)
    ]
    try:
        set_gate(replicas, fences.validation_gate)
        log_version.append(records=log.records.filter("log_offset >= 1")).publish()
        promotion, holds = cut_over(live, shadow, log, fences, timeout=300)
        for query, consumer in zip(queries, consumers):
            await_idle(query, consumer)
        assert [query.isActive for query in queries] == [True, False]
    finally:
        for query in queries:
            query.stop()
    assert [(hold.replica.job.next_offset, hold.diffs) for hold in holds] == [
        (2, 1),
        (2, 0),
        (5, 0),
        (5, 0),
    ]
    live = live.reopened()
    assert (promotion.outcome, live.job.gate, collect_owners(live.rows)) == (
        "promoted",
        None,
        {**ROWS_AT_PROMOTION, 4: "d"},
    )
    assert collect_owners(live.retired_rows) == {**ROWS_AT_PROMOTION, 9: "stray"}
    assert (
        cut_over(live, shadow, log, fences) == (promotion, [])
        and live.reopened() is live
    )
    with pytest.raises(NotReady):
        set_gate([live], 3)


def test_verification_detects_drift_and_ignores_changes_after_gate(
    spark, folder, log, fences
):
    live = make_backfilled_replica(spark, folder, "live", DRIFTED_ROWS)
    result = verify_at_gate(live, log, fences.validation_gate, fences.at_validation)
    assert (result.status, result.gate, result.rows_checked) == ("different", 2, 3)
    assert list(row_multiset(result.differences.select("key", "kind"))) == [
        (9, "extra")
    ]
    assert Replica.open(spark, live.folder.path).number == live.number
    assert verify_at_gate(live, log, None, fences.at_validation).status == "not_ready"


def test_column_values_are_compared_exactly(spark, folder):
    schema = "id bigint, a string, b string, x double"
    nan = float("nan")
    source_df = table(
        spark,
        [
            (1, None, "a", nan),
            (2, None, "a", 0.0),
            (3, "", "é", 0.0),
            (4, "a", "a", 1.0),
        ],
        schema,
    )
    replica_df = table(
        spark,
        [
            (1, None, "a", nan),
            (2, "a", None, -0.0),
            (3, None, "é", 0.0),
            (5, "a", "a", 1.0),
        ],
        schema,
    )
    diff_df = compare.differences(source_df, replica_df, "id").select(
        "key", "kind", "changed_columns"
    )
    assert sorted(row_multiset(diff_df)) == [
        (2, "changed", "a,b,x"),
        (3, "changed", "a,b"),
        (4, "missing", None),
        (5, "extra", None),
    ]
    assert compare.summarize_diff(source_df, replica_df, "id").first() == (
        4,
        4,
        2,
        "changed",
        1,
        False,
    )

    repaired_df = repair(source_df, replica_df, "id", folder).read("rows")
    assert compare.summarize_diff(source_df, repaired_df, "id").first() == (
        4,
        4,
        None,
        None,
        4,
        True,
    )
    with pytest.raises(SchemaMismatch):
        compare.differences(
            source_df, replica_df.selectExpr("id", "a", "b", "float(x) as x"), "id"
        )
