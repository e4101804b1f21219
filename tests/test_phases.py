"""Tests for two-phase promotion: persist a validation proof, then recheck only the changed keys at a later barrier."""

import pytest

from lockstep import Replica
from lockstep.errors import NoProof, NotReady
from lockstep.operators.log import ChangeLog
from lockstep.plans import phases
from lockstep.plans.phases import ValidationProof, finish, validate
from lockstep.plans.replicate import compact_stream
from lockstep.streaming.log import ChangeApplier
from tests.builders import (
    make_accounts,
    row_multiset,
    commits,
    delete,
    marker,
    collect_owners,
    records,
    write,
)
from tests.test_promotion import (
    ROWS_AT_PROMOTION,
    ROWS_AT_VALIDATION,
    DRIFTED_ROWS,
    INITIAL_ROWS,
    make_backfilled_replica,
)

BARRIERS = [
    marker("barrier", attempt=f"{phase}:1") for phase in ("validation", "promotion")
]
LOG = commits(
    write(1, "b"), BARRIERS[0], delete(2), write(3, "c"), BARRIERS[1], write(4, "d")
)


def make_log_until(spark, end=None):
    return ChangeLog(records(spark, LOG[:end]))


def stored(spark, folder):
    """Open the live and shadow replicas from storage, as a new process would."""
    return [Replica.open(spark, f"{folder}/{job_id}") for job_id in ("live", "shadow")]


def get_job_states(spark, folder):
    return [
        (replica.job.next_offset, replica.job.gate, replica.job.active)
        for replica in stored(spark, folder)
    ]


def collect_comparison(phase_result):
    return sorted(row_multiset(phase_result.compared.select("key", "kind")))


@pytest.fixture
def validated(spark, folder):
    """Run the validation phase before the promotion barrier appears in the log."""
    replicas = make_backfilled_replica(
        spark, folder, "live", DRIFTED_ROWS
    ), make_backfilled_replica(spark, folder, "shadow", INITIAL_ROWS)
    return validate(
        *replicas, make_log_until(spark, 3), make_accounts(spark, ROWS_AT_VALIDATION)
    )


def test_finish_resumes_from_proof_and_compares_only_changed_keys(
    spark, folder, validated
):
    assert (validated.promotion.outcome, get_job_states(spark, folder)) == (
        "validated",
        [(2, 2, True)] * 2,
    )
    proof = ValidationProof.stored(*stored(spark, folder))
    assert (proof.serving, proof.candidate, proof.system_id, proof.gate) == (
        "live",
        "shadow",
        "system-1",
        2,
    )
    applier = ChangeApplier(stored(spark, folder)[0])
    applier(records(spark, LOG))

    # Key 1 did not change between the barriers, so the second snapshot can omit it.
    result = finish(
        *stored(spark, folder), make_log_until(spark), make_accounts(spark, {3: "c"})
    )
    assert (result.promotion.outcome, result.promotion.promotion_gate) == (
        "promoted",
        5,
    )
    assert collect_comparison(result) == [(2, None), (3, None)]
    assert get_job_states(spark, folder) == [(5, None, True), (5, None, False)]
    live, shadow = stored(spark, folder)
    assert (collect_owners(live.rows), collect_owners(live.retired_rows)) == (
        ROWS_AT_PROMOTION,
        {**ROWS_AT_PROMOTION, 9: "stray"},
    )

    rerun_result = finish(live, shadow, make_log_until(spark), make_accounts(spark, {}))
    assert (rerun_result.promotion, collect_comparison(rerun_result)) == (
        result.promotion,
        collect_comparison(result),
    )
    assert live.reopened() is live and shadow.reopened() is shadow
    applier(records(spark, []))
    compacted_df = compact_stream(applier.state).rows
    assert collect_owners(compacted_df) == {**ROWS_AT_PROMOTION, 4: "d"} and all(
        "/live/" in file for file in compacted_df.inputFiles()
    )


def test_mismatch_at_promotion_barrier_prevents_swap_and_is_persisted(
    spark, folder, validated
):
    result = finish(
        *stored(spark, folder),
        make_log_until(spark),
        make_accounts(spark, {2: "kept", 3: "C"}),
    )
    assert (result.promotion.outcome, collect_comparison(result)) == (
        "delta_mismatch",
        [(2, "missing"), (3, "changed")],
    )
    live, shadow = stored(spark, folder)
    assert get_job_states(spark, folder) == [(5, None, True)] * 2
    assert (live.retired_rows, ValidationProof.stored(live, shadow)) == (None, None)
    assert (
        finish(
            live, shadow, make_log_until(spark), make_accounts(spark, ROWS_AT_PROMOTION)
        ).promotion
        == result.promotion
    )


def test_proof_is_scoped_to_validated_replicas_and_survives_failed_run(
    spark, folder, validated, monkeypatch
):
    (live, shadow), snapshot_df = stored(spark, folder), make_accounts(
        spark, ROWS_AT_PROMOTION
    )
    for replicas in [
        (shadow, live),
        (
            make_backfilled_replica(spark, f"{folder}/elsewhere", "live", INITIAL_ROWS),
            shadow,
        ),
    ]:
        with pytest.raises(NoProof):
            finish(*replicas, make_log_until(spark), snapshot_df)
    assert get_job_states(spark, folder) == [(2, 2, True)] * 2
    with pytest.raises(NotReady, match="lacks a barrier"):
        finish(live, shadow, make_log_until(spark, 4), snapshot_df)
    assert get_job_states(spark, folder) == [(2, None, True)] * 2

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(phases, "swapped", lambda *args: 1 / 0)
        finish(live, shadow, make_log_until(spark), snapshot_df)
    assert live.reopened().retired_rows is None
    limited_result = finish(
        live, shadow, make_log_until(spark), snapshot_df, max_delta_keys=1
    )
    assert (
        limited_result.promotion.outcome,
        len(collect_comparison(limited_result)),
    ) == ("too_many_keys", 2)


def test_validate_stores_no_proof_for_drifted_candidate(spark, folder):
    replicas = make_backfilled_replica(
        spark, folder, "live", INITIAL_ROWS
    ), make_backfilled_replica(spark, folder, "shadow", DRIFTED_ROWS)
    for _ in range(2):
        result = validate(
            *replicas, make_log_until(spark), make_accounts(spark, ROWS_AT_VALIDATION)
        )
        assert (result.promotion.outcome, collect_comparison(result)) == (
            "full_mismatch",
            [(9, "extra")],
        )
        assert get_job_states(spark, folder) == [(2, None, True)] * 2
    with pytest.raises(NoProof):
        finish(
            *replicas, make_log_until(spark), make_accounts(spark, ROWS_AT_PROMOTION)
        )
