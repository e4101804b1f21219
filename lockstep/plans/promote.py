"""Replace the serving replica with a rebuilt one without stopping replication.

The source is frozen briefly at two barriers. At the first, the full candidate is compared with the
source snapshot, which can be slow but does not block writes. At the second, only the keys written
between the barriers are compared, which is fast. The serving job then switches to the candidate's
rows atomically, so readers see either the old table or the new one.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from lockstep.errors import HistoryLost, NotReady
from lockstep.model import MIN_KEY
from lockstep.operators.changes import changed_keys, find_fence_gates
from lockstep.operators.compare import align_keys, differences
from lockstep.operators.log import ChangeLog
from lockstep.plans.replicate import apply_log
from lockstep.plans.verify import advance_to_gate, read_to_gates, require_serving
from lockstep.sources.replica import Replica
from lockstep.workspace import run_concurrently, stage

logger = logging.getLogger(__name__)

FENCES = ("validation", "promotion")
MAX_DELTA_KEYS = 100_000


@dataclass(frozen=True)
class Fences:
    """The gate offsets of the two barriers (None if not logged) and the source snapshot at each."""

    validation_gate: int | None
    promotion_gate: int | None
    at_validation: DataFrame
    at_promotion: DataFrame

    @classmethod
    def find(
        cls,
        log: ChangeLog,
        at_validation: DataFrame,
        at_promotion: DataFrame,
        since: int = MIN_KEY,
    ) -> Fences:
        """Find the first barrier of each kind. Use ``since`` to skip barriers from earlier promotions."""
        return cls(
            *find_fence_gates(log.barrier_markers, *FENCES, since=since),
            at_validation,
            at_promotion,
        )

    @property
    def gates(self) -> tuple[int | None, int | None]:
        return self.validation_gate, self.promotion_gate


@dataclass(frozen=True)
class PromotionResult:
    """The result of a promotion attempt. Nothing was changed unless ``outcome`` is ``promoted``."""

    candidate: str
    validation_gate: int | None
    promotion_gate: int | None
    full_diffs: int | None = None
    delta_keys: int | None = None
    delta_diffs: int | None = None
    outcome: str = "not_ready"


def converge(
    first: Replica, second: Replica, log: ChangeLog
) -> tuple[Replica, Replica]:
    """Advance two replicas of the same log to the later of their checkpoints, and publish both."""
    gate = max(first.job.next_offset, second.job.next_offset)
    changes = read_to_gates([first, second], log, gate)
    return tuple(
        run_concurrently(
            first.spark,
            lambda replica: advance_to_gate(replica, changes, gate).fold().publish(),
            [first, second],
        )
    )


def require_promotable(serving: Replica, candidate: Replica) -> None:
    """Raise unless the jobs are distinct, active, backfilled and replicate the same source."""
    _require_distinct_jobs(serving, candidate)
    require_serving(serving)
    require_serving(candidate)
    if serving.job.identity != candidate.job.identity:
        raise NotReady("the jobs pin different sources")


def _require_distinct_jobs(serving: Replica, candidate: Replica) -> None:
    if serving.folder.path == candidate.folder.path:
        raise NotReady(f"job {serving.job.job_id} cannot replace itself")


def promote(
    serving: Replica,
    candidate: Replica,
    log: ChangeLog,
    fences: Fences,
    max_delta_keys: int | None = MAX_DELTA_KEYS,
) -> PromotionResult:
    """Promote ``candidate`` if both jobs are eligible and it matches the source; otherwise change nothing."""
    try:
        if not get_recorded_promotion(serving, candidate):
            require_promotable(serving, candidate)
        return _cut_over(serving, candidate, log, fences, max_delta_keys)[1]
    except (NotReady, HistoryLost) as error:
        logger.warning("job %s cannot be promoted: %s", candidate.job.job_id, error)
        return PromotionResult(candidate.job.job_id, *fences.gates)


def resync(
    serving: Replica, candidate: Replica, log: ChangeLog, fences: Fences
) -> tuple[Replica, PromotionResult]:
    """Promote ``candidate`` if it matches the source, then apply the rest of the log to the serving job either way.

    There is no limit on changed keys, and eligibility depends only on the comparison.
    """
    _require_distinct_jobs(serving, candidate)
    remaining_log = log.covering(
        min(serving.job.next_offset, candidate.job.next_offset)
    )
    serving, promotion = _cut_over(serving, candidate, log, fences, max_delta_keys=None)
    return apply_log(serving, remaining_log).fold().publish(), promotion


def get_recorded_promotion(
    serving: Replica, candidate: Replica
) -> PromotionResult | None:
    """Return the candidate's recorded promotion, if any. Records are keyed by folder because rebuilds reuse job names."""
    record = serving.facts.get("promotions", {}).get(candidate.folder.path)
    return record and PromotionResult(**record)


def swapped(
    serving: Replica, candidate: Replica, promotion: PromotionResult
) -> Replica:
    """Return the serving job's unpublished state, with the candidate's rows swapped in and the promotion recorded."""
    promotions = {
        **serving.facts.get("promotions", {}),
        candidate.folder.path: asdict(promotion),
    }
    return serving.swap_in(candidate).note(promotions=promotions, proof=None)


def determine_outcome(
    full_diffs: int, delta_keys: int, delta_diffs: int, max_delta_keys: int | None
) -> str:
    if full_diffs:
        return "full_mismatch"
    if max_delta_keys is not None and delta_keys > max_delta_keys:
        return "too_many_keys"
    return "delta_mismatch" if delta_diffs else "promoted"


def _cut_over(
    serving: Replica,
    candidate: Replica,
    log: ChangeLog,
    fences: Fences,
    max_delta_keys: int | None,
) -> tuple[Replica, PromotionResult]:
    promotion = get_recorded_promotion(serving, candidate)
    if promotion is None:
        changes = read_to_gates([serving, candidate], log, *fences.gates)
        validated_candidate, promotion = _validate(
            candidate, changes, fences, max_delta_keys
        )
        if promotion.outcome != "promoted":
            logger.warning("promotion refused: %s", promotion)
            return serving, promotion
        serving_at_gate = advance_to_gate(
            serving, changes, fences.promotion_gate
        ).fold()
        serving = swapped(
            serving_at_gate, validated_candidate.fold(), promotion
        ).publish()
    # The swap above is the commit point. If the run fails before this line, a retry deactivates the candidate.
    candidate.with_job(active=False).publish()
    return serving, promotion


def _validate(
    candidate: Replica, changes: DataFrame, fences: Fences, max_delta_keys: int | None
) -> tuple[Replica, PromotionResult]:
    key = candidate.table.key
    at_validation = advance_to_gate(candidate, changes, fences.validation_gate)
    at_promotion = advance_to_gate(at_validation, changes, fences.promotion_gate)
    diff_df = differences(fences.at_validation, at_validation.rows, key)
    aligned_df = align_keys(
        fences.at_promotion,
        at_promotion,
        stage(changed_keys(changes, *fences.gates)),
        key,
    )
    (full_diffs,), (delta_keys, delta_diffs) = run_concurrently(
        candidate.spark,
        lambda counts: counts.first(),
        [
            diff_df.selectExpr("count(*)"),
            aligned_df.selectExpr("count(*)", "count(kind)"),
        ],
    )
    outcome = determine_outcome(full_diffs, delta_keys, delta_diffs, max_delta_keys)
    return at_promotion, PromotionResult(
        candidate.job.job_id,
        *fences.gates,
        full_diffs,
        delta_keys,
        delta_diffs,
        outcome,
    )
