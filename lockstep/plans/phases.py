"""Promote a rebuilt replica in two phases, which may run in separate processes.

The duration of the full comparison depends on the table size, so the source freeze for the swap cannot
be scheduled in advance. ``validate`` therefore ends by storing a ``ValidationProof`` with the candidate.
Only then does the owner log the second barrier. ``finish`` resumes from the stored proof and compares
only the keys written between the two barriers.

Both jobs pause at the first gate until ``finish`` advances them to the second. A swap or a rejection releases
them. Their streams do not have to be running: a job that is behind its gate is advanced to it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from lockstep.errors import NoProof
from lockstep.operators.changes import changed_keys, find_fence_gates
from lockstep.operators.compare import align_keys, differences
from lockstep.operators.log import ChangeLog, require_history
from lockstep.operators.lookup import IndexedTable
from lockstep.plans.gates import release_gates, set_gate, require_still_at_gate
from lockstep.plans.promote import (
    FENCES,
    MAX_DELTA_KEYS,
    PromotionResult,
    determine_outcome,
    get_recorded_promotion,
    require_promotable,
    swapped,
)
from lockstep.plans.replicate import compact_stream
from lockstep.plans.verify import advance_to_gate, read_to_gates, require_before_gates
from lockstep.sources.ranged import ranges_for
from lockstep.sources.replica import Replica
from lockstep.workspace import run_concurrently, stage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationProof:
    """A record that a candidate matched the source at ``gate``, for a specific serving job, attempt and source."""

    serving: str
    serving_folder: str
    candidate: str
    candidate_folder: str
    attempt: str
    system_id: str
    generation: str
    schema_id: str
    gate: int

    @classmethod
    def about(cls, serving: Replica, candidate: Replica, gate: int) -> ValidationProof:
        identifiers = (
            serving.job.job_id,
            serving.folder.path,
            candidate.job.job_id,
            candidate.folder.path,
        )
        return cls(*identifiers, candidate.job.attempt, *candidate.job.identity, gate)

    @classmethod
    def stored(cls, serving: Replica, candidate: Replica) -> ValidationProof | None:
        """Return the candidate's stored proof, or None if it is missing or does not match these jobs."""
        proof = candidate.facts.get("proof")
        return (
            cls(**proof)
            if proof and cls(**proof) == cls.about(serving, candidate, proof["gate"])
            else None
        )


@dataclass(frozen=True)
class PhaseResult:
    """The outcome of a phase, and the ``compare.align`` rows it was based on.

    The rows cover the mismatched keys after ``validate``, and all changed keys after ``finish``.
    """

    promotion: PromotionResult
    compared: DataFrame


def validate(
    serving: Replica,
    candidate: Replica,
    log: ChangeLog,
    frozen: DataFrame,
    gate: int | None = None,
) -> PhaseResult:
    """Pause both jobs at ``gate`` and compare the full candidate with ``frozen``, the source snapshot at that offset.

    ``gate`` defaults to that of the next validation barrier. The outcome is either ``validated``, with a
    stored proof, or ``full_mismatch``. A matching candidate is range-partitioned by key, if it is not already,
    so that the second phase can use point lookups. Raises if the jobs are not eligible for promotion.
    """
    serving, candidate = jobs = serving.reopened(), candidate.reopened()
    gate = _find_next_gate(jobs, log, FENCES[0]) if gate is None else gate
    last_result = _load_last_verdict(serving, candidate, "validated")
    if (
        last_result
        and last_result.validation_gate == gate
        and (
            last_result.full_diffs
            or ValidationProof.stored(*jobs)
            or _load_final_verdict(*jobs)
        )
    ):
        if last_result.full_diffs:
            release_gates(jobs, only_at=gate)
        return PhaseResult(last_result, candidate.read("validated"))
    require_promotable(*jobs)
    require_before_gates(jobs, log, gate)
    try:
        _, paused_candidate = _pause_at_gate(jobs, log, gate)
        [diff_parts] = paused_candidate.write(
            validated=differences(frozen, paused_candidate.rows, paused_candidate.key)
        )
        diff_count = diff_parts.read(paused_candidate.spark).count()
        if not diff_count and not paused_candidate.is_in_ranges:
            compact_stream(
                paused_candidate,
                max(
                    ranges_for(paused_candidate.rows),
                    paused_candidate.spark.sparkContext.defaultParallelism,
                ),
            )
        promotion = PromotionResult(
            paused_candidate.job.job_id,
            gate,
            None,
            diff_count,
            outcome="full_mismatch" if diff_count else "validated",
        )
        proof = None if diff_count else asdict(ValidationProof.about(*jobs, gate))
        verdicts = {
            "validated": _serialize_verdict(serving, promotion),
            "rechecked": None,
        }
        paused_candidate.update(
            lambda latest: require_still_at_gate(paused_candidate, latest)
            .replace(validated=diff_parts)
            .note(proof=proof, **verdicts)
        )
    except BaseException:
        release_gates(jobs)
        raise
    if diff_count:
        logger.warning("promotion refused: %s", promotion)
        release_gates(jobs)
    return PhaseResult(promotion, diff_parts.read(paused_candidate.spark))


def finish(
    serving: Replica,
    candidate: Replica,
    log: ChangeLog,
    frozen: DataFrame | IndexedTable,
    gate: int | None = None,
    max_delta_keys: int | None = MAX_DELTA_KEYS,
) -> PhaseResult:
    """Recheck keys written since validation against the source snapshot ``frozen`` at ``gate``, and swap if all match.

    ``gate`` defaults to that of the next promotion barrier. Only the changed keys are fetched from either
    side. A completed comparison consumes the proof, and a retry returns its result. An earlier failure,
    such as a barrier that is not logged yet, raises an error and keeps the proof for a later attempt.
    """
    serving, candidate = jobs = serving.reopened(), candidate.reopened()
    promotion = _load_final_verdict(*jobs)
    proof = ValidationProof.stored(*jobs)
    if promotion is None and proof is None:
        raise NoProof(
            f"job {candidate.job.job_id} has not been validated in place of job {serving.job.job_id}"
        )
    if promotion is None:
        try:
            gate = _find_next_gate(jobs, log, FENCES[1]) if gate is None else gate
            promotion = _recheck_and_swap(
                jobs, log, frozen, proof, gate, max_delta_keys
            )
        except BaseException:
            release_gates(jobs)
            raise
    if promotion.outcome == "promoted":
        # The swap is the commit point. If the run fails before this line, a retry deactivates the candidate.
        candidate.update(lambda latest: latest.with_job(active=False).note(proof=None))
    release_gates(jobs, only_at=promotion.promotion_gate)
    return PhaseResult(promotion, candidate.reopened().read("rechecked"))


def _recheck_and_swap(
    jobs: Sequence[Replica],
    log: ChangeLog,
    frozen: DataFrame | IndexedTable,
    proof: ValidationProof,
    gate: int,
    limit: int | None,
) -> PromotionResult:
    require_promotable(*jobs)
    require_before_gates(jobs, log, gate)
    require_history(replace(jobs[1].job, next_offset=proof.gate), log.oldest_offset)
    log_since_validation = log.covering(proof.gate, gate)
    serving, candidate = _pause_at_gate(jobs, log, gate)
    keys = stage(
        changed_keys(log_since_validation.changes(candidate.table), proof.gate, gate)
    )
    [aligned_parts] = candidate.write(
        rechecked=align_keys(frozen, candidate, keys, candidate.key)
    )
    counts = (
        0,
        *aligned_parts.read(candidate.spark)
        .selectExpr("count(*)", "count(kind)")
        .first(),
    )
    promotion = PromotionResult(
        candidate.job.job_id,
        proof.gate,
        gate,
        *counts,
        determine_outcome(*counts, limit),
    )
    if promotion.outcome == "promoted":
        candidate = candidate.update(
            lambda latest: require_still_at_gate(candidate, latest).replace(
                rechecked=aligned_parts
            )
        )
        serving.update(
            lambda latest: swapped(
                require_still_at_gate(serving, latest), candidate, promotion
            )
        )
    else:
        logger.warning("promotion refused: %s", promotion)
        verdict = _serialize_verdict(serving, promotion)
        candidate.update(
            lambda latest: latest.replace(rechecked=aligned_parts).note(
                proof=None, rechecked=verdict
            )
        )
    return promotion


def _find_next_gate(jobs: Sequence[Replica], log: ChangeLog, fence: str) -> int | None:
    return find_fence_gates(
        log.barrier_markers,
        fence,
        since=max(replica.job.next_offset for replica in jobs),
    )[0]


def _pause_at_gate(jobs: Sequence[Replica], log: ChangeLog, gate: int) -> list[Replica]:
    """Advance the jobs to ``gate``, publish them and leave them paused. A job's own stream may reach it first."""
    gated_replicas = set_gate(jobs, gate)
    changes = read_to_gates(gated_replicas, log, gate)
    return run_concurrently(
        jobs[0].spark,
        lambda replica: replica.update(
            lambda latest: advance_to_gate(latest, changes, gate)
        ),
        gated_replicas,
    )


def _serialize_verdict(serving: Replica, promotion: PromotionResult) -> dict:
    return {serving.folder.path: asdict(promotion)}


def _load_last_verdict(
    serving: Replica, candidate: Replica, phase: str
) -> PromotionResult | None:
    record = (candidate.facts.get(phase) or {}).get(serving.folder.path)
    return record and PromotionResult(**record)


def _load_final_verdict(serving: Replica, candidate: Replica) -> PromotionResult | None:
    """Load the final result. A swap is recorded atomically on the serving job, and a rejection on the candidate."""
    promotion = (
        get_recorded_promotion(serving, candidate)
        if "rechecked" in candidate.tables
        else None
    )
    return promotion or _load_last_verdict(serving, candidate, "rechecked")
