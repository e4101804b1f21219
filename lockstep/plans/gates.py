"""Pause running jobs at a log offset, and promote a rebuilt replica without stopping either stream.

A gate is the offset at which a job pauses, and is stored in the job's state. Setting it competes with the
job's own batches for the next version, so either the job sees the gate before passing it, or the gate is rejected.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from lockstep.errors import HistoryLost, NotReady
from lockstep.model import MIN_KEY
from lockstep.operators.changes import changed_keys
from lockstep.operators.compare import align_keys, differences
from lockstep.operators.log import ChangeLog
from lockstep.plans.promote import (
    FENCES,
    Fences,
    PromotionResult,
    determine_outcome,
    get_recorded_promotion,
    require_promotable,
    swapped,
)
from lockstep.plans.replicate import compact_stream
from lockstep.plans.verify import require_before_gates
from lockstep.sources.replica import Replica
from lockstep.sources.versions import VERSIONS_DIR
from lockstep.workspace import run_concurrently, stage

logger = logging.getLogger(__name__)

# Notification files in a job's versions directory that trigger its stream when the gate changes.
GATE_NOTICES = "*.gate"


@dataclass(frozen=True)
class GateComparison:
    """A replica's published state at a fence's gate, and the number of keys that differed from the source.

    At the second fence only changed keys are compared, and ``changed_keys`` holds their count.
    """

    fence: str
    replica: Replica
    diffs: int | None
    changed_keys: int | None = None


def set_gate(replicas: Sequence[Replica], gate: int | None) -> list[Replica]:
    """Set or move the offset at which the jobs pause. Raise ``NotReady`` if any job has passed it."""

    def apply_gate(replica: Replica) -> Replica:
        if gate is None:
            return replica.with_job(gate=None)
        if replica.job.next_offset > gate:
            raise NotReady(
                f"job {replica.job.job_id} is at {replica.job.next_offset}, past the gate {gate}"
            )
        has_reached_gate = replica.facts.get("read_until", MIN_KEY) >= gate
        return replica.with_job(
            gate=gate, next_offset=gate if has_reached_gate else replica.job.next_offset
        )

    for replica in replicas:
        apply_gate(replica.reopened())
    published = [replica.update(apply_gate) for replica in replicas]
    for replica in published:
        replica.folder.create(
            f"{VERSIONS_DIR}/{GATE_NOTICES.replace('*', uuid.uuid4().hex)}", str(gate)
        )
    return published


def clear_gate(replicas: Sequence[Replica]) -> list[Replica]:
    return set_gate(replicas, None)


def release_gates(replicas: Sequence[Replica], only_at: int | None = None) -> None:
    """Clear any gates set on the jobs. If ``only_at`` is given, clear only gates at that offset."""
    gated_replicas = [
        replica
        for replica in map(Replica.reopened, replicas)
        if replica.job.gate is not None
    ]
    clear_gate(
        [replica for replica in gated_replicas if only_at in (None, replica.job.gate)]
    )


def _pause() -> None:
    time.sleep(1)


def await_gate(
    replica: Replica, timeout: float, wait: Callable[[], None] = _pause
) -> Replica:
    """Return the replica once it reaches its gate, calling ``wait`` between polls. Raise if a fault stops it first."""
    deadline = time.monotonic() + timeout
    while (replica := replica.reopened()).job.next_offset != replica.job.gate:
        if replica.job.gate is None or (
            replica.fault and replica.fault.position < replica.job.gate
        ):
            raise NotReady(
                f"job {replica.job.job_id} will not wait at a gate: {replica.fault or 'it has none'}"
            )
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"job {replica.job.job_id} did not reach its gate in {timeout} seconds; is it running?"
            )
        wait()
    return replica


def compact_below_gate(
    replica: Replica,
    gate: int,
    timeout: float = 3600.0,
    wait: Callable[[], None] = _pause,
) -> Replica:
    """Compact exactly the changes below ``gate`` into a running job's table, regardless of batch boundaries.

    The stream pauses only until it is observed at the gate, and keeps publishing during compaction.
    If a fault stops it earlier, all applied changes are compacted. Raises if the job is past the gate.
    """
    set_gate([replica], gate)
    try:
        paused_replica = await_gate(replica, timeout, wait)
    except NotReady:
        if (paused_replica := replica.reopened()).job.gate != gate:
            raise
    finally:
        release_gates([replica], only_at=gate)
    return compact_stream(paused_replica)


def cut_over(
    serving: Replica,
    candidate: Replica,
    log: ChangeLog,
    fences: Fences,
    max_delta_keys: int | None = None,
    timeout: float = 3600.0,
    wait: Callable[[], None] = _pause,
) -> tuple[PromotionResult, list[GateComparison]]:
    """Pause two running jobs at each fence, compare them with the source, and promote the candidate if it matches.

    The swap is metadata-only, so the streams pause only for the duration of the comparisons.
    The candidate is then deactivated, which ends its stream. The gates are cleared regardless of the outcome.
    """
    serving, candidate = replicas = serving.reopened(), candidate.reopened()
    promotion, comparisons = get_recorded_promotion(serving, candidate), []
    try:
        if promotion is None:
            require_promotable(serving, candidate)
            require_before_gates(replicas, log, *fences.gates)
            for comparison in _pause_and_compare(replicas, log, fences, timeout, wait):
                comparisons.append(comparison)
            _, candidate_full_check, serving_delta_check, candidate_delta_check = (
                comparisons
            )
            counts = (
                candidate_full_check.diffs,
                candidate_delta_check.changed_keys,
                candidate_delta_check.diffs,
            )
            promotion = PromotionResult(
                candidate.job.job_id,
                *fences.gates,
                *counts,
                determine_outcome(*counts, max_delta_keys),
            )
            if promotion.outcome == "promoted":
                serving.update(
                    lambda latest: swapped(
                        require_still_at_gate(serving_delta_check.replica, latest),
                        candidate_delta_check.replica,
                        promotion,
                    )
                )
        if promotion.outcome == "promoted":
            candidate.update(lambda latest: latest.with_job(active=False))
    except (NotReady, HistoryLost) as error:
        logger.warning("job %s cannot be promoted: %s", candidate.job.job_id, error)
        promotion = PromotionResult(candidate.job.job_id, *fences.gates)
    finally:
        if serving.folder.path != candidate.folder.path:
            release_gates(replicas)
    return promotion, comparisons


def _pause_and_compare(
    replicas: Sequence[Replica],
    log: ChangeLog,
    fences: Fences,
    timeout: float,
    wait: Callable[[], None],
) -> Iterator[GateComparison]:
    spark = replicas[0].spark
    table = replicas[0].table
    validation_fence, promotion_fence = FENCES

    paused_replicas = [
        await_gate(replica, timeout, wait)
        for replica in set_gate(replicas, fences.validation_gate)
    ]
    diff_dfs = [
        differences(fences.at_validation, replica.rows, table.key)
        for replica in paused_replicas
    ]
    counts = run_concurrently(spark, lambda df: df.count(), diff_dfs)
    yield from (
        GateComparison(validation_fence, replica, diff_count)
        for replica, diff_count in zip(paused_replicas, counts)
    )

    paused_replicas = [
        await_gate(replica, timeout, wait)
        for replica in set_gate(replicas, fences.promotion_gate)
    ]
    keys = stage(
        changed_keys(log.covering(*fences.gates).changes(table), *fences.gates)
    )
    aligned_dfs = [
        align_keys(fences.at_promotion, replica, keys, table.key)
        for replica in paused_replicas
    ]
    counts = run_concurrently(
        spark, lambda df: df.selectExpr("count(kind)", "count(*)").first(), aligned_dfs
    )
    yield from (
        GateComparison(promotion_fence, replica, *metrics)
        for replica, metrics in zip(paused_replicas, counts)
    )


def require_still_at_gate(expected: Replica, latest: Replica) -> Replica:
    """Return ``latest``, or raise ``NotReady`` if its job state differs from that of ``expected``."""
    if latest.job != expected.job:
        raise NotReady(
            f"job {expected.job.job_id} was moved while it was being compared"
        )
    return latest
