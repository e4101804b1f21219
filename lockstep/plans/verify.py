"""Reconcile a replica with its source: verify equality, diagnose differences and repair them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import HistoryLost, NotReady, VerificationFailed
from lockstep.operators.changes import (
    IS_ROW_CHANGE,
    TRANSACTION_KEY_COLUMNS,
    between,
    find_replayed_transactions,
    filter_new_changes,
    get_latest_changes,
    summarize_transactions,
)
from lockstep.operators.compare import differences, compute_repair_edits
from lockstep.operators.log import ChangeLog, find_first_faults, require_history
from lockstep.operators.merge import apply_edits
from lockstep.plans.backfill import is_backfilled
from lockstep.plans.replicate import admit, read_until_fault
from lockstep.sources.replica import Replica
from lockstep.sources.versions import Version
from lockstep.workspace import run_concurrently, stage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerificationResult:
    """The outcome of verifying a job at a gate: ``not_ready``, ``equal`` or ``different``."""

    job_id: str
    gate: int | None
    status: str
    reason: str | None = None
    rows_checked: int = 0
    differences: DataFrame | None = None


def require_serving(replica: Replica) -> None:
    """Raise unless the job is active and has finished its backfill."""
    replica.require_active()
    if not is_backfilled(replica):
        raise NotReady(f"job {replica.job.job_id} has not finished its backfill")


def require_before_gates(
    replicas: Sequence[Replica], log: ChangeLog, *gates: int | None
) -> None:
    """Raise unless the log still covers each job's checkpoint and ``gates`` follow it in order."""
    if None in gates:
        raise NotReady("the log lacks a barrier")
    for job in (replica.job for replica in replicas):
        require_history(job, log.oldest_offset)
        if [job.next_offset, *gates] != sorted([job.next_offset, *gates]):
            raise NotReady(
                f"job {job.job_id} at {job.next_offset} cannot move forward through {gates}"
            )


def read_to_gates(
    replicas: Sequence[Replica], log: ChangeLog, *gates: int | None
) -> DataFrame:
    """Read the changes needed to advance the jobs through ``gates`` in order. Raise if a job cannot reach them."""
    require_before_gates(replicas, log, *gates)
    jobs = [replica.job for replica in replicas]
    start_offset = min(job.next_offset for job in jobs)
    decoded = log.covering(start_offset, gates[-1])
    changes = between(decoded.changes(replicas[0].table), start_offset, gates[-1])
    for job, fault in zip(jobs, find_first_faults(decoded.hazards(changes), jobs)):
        if fault and fault.position < gates[-1]:
            raise NotReady(f"job {job.job_id} stops before {gates[-1]}: {fault}")
    return stage(
        changes.select(
            "log_offset", "seq", *TRANSACTION_KEY_COLUMNS, "xid", "op", "key", "row"
        )
    )


def advance_to_gate(replica: Replica, changes: DataFrame, gate: int) -> Replica:
    """Apply exactly the ``changes`` before ``gate`` and return the unpublished replica."""
    if replica.job.next_offset >= gate:
        return replica
    advanced, new_changes = admit(
        replica, between(changes, replica.job.next_offset, gate), with_past=False
    )
    advanced = advanced.with_job(next_offset=gate)
    return (
        advanced
        if new_changes is None
        else advanced.with_edits(stage(get_latest_changes(new_changes)))
    )


def verify_at_gate(
    replica: Replica, log: ChangeLog, gate: int | None, snapshot: DataFrame
) -> VerificationResult:
    """Compare a replica at a barrier's ``gate`` with the source ``snapshot`` taken at that barrier.

    Comparing two live tables reports false differences caused by replication lag. At the same log
    offset, every difference is real. The stored replica and its checkpoint are not modified.
    """
    job_id = replica.job.job_id
    try:
        require_serving(replica)
        changes = read_to_gates([replica], log, gate)
    except (NotReady, HistoryLost) as error:
        logger.warning("job %s cannot be verified: %s", job_id, error)
        return VerificationResult(job_id, gate, "not_ready", str(error))
    diffs = stage(
        differences(
            snapshot, advance_to_gate(replica, changes, gate).rows, replica.table.key
        )
    )
    diff_count, extra_count = diffs.selectExpr(
        "count(*)", "count_if(kind = 'extra')"
    ).first()
    result = VerificationResult(
        job_id,
        gate,
        "different" if diff_count else "equal",
        None,
        snapshot.count() + extra_count,
        diffs,
    )
    logger.info(
        "job %s is %s at %d over %d rows",
        job_id,
        result.status,
        gate,
        result.rows_checked,
    )
    return result


def verify_all_at_gate(
    replicas: Sequence[Replica], log: ChangeLog, gate: int | None, snapshot: DataFrame
) -> list[VerificationResult]:
    """Verify a few replicas of the same log concurrently, parsing the required offset range only once."""
    if replicas and gate is not None:
        log.covering(min(replica.job.next_offset for replica in replicas), gate)
    return run_concurrently(
        snapshot.sparkSession,
        lambda replica: verify_at_gate(replica, log, gate, snapshot),
        replicas,
    )


def get_pending_changes(
    replica: Replica, log: ChangeLog, gate: int | None
) -> DataFrame:
    """Return the changes the job has yet to apply before ``gate`` or its first fault."""
    if gate is None:
        raise NotReady("the log lacks a barrier")
    _, readable_changes = read_until_fault(
        replica, log.covering(replica.job.next_offset, gate)
    )
    changes = between(readable_changes, replica.job.next_offset, gate)
    return filter_new_changes(
        changes,
        find_replayed_transactions(
            stage(summarize_transactions(changes)), replica.ledger
        ),
    )


def with_diff_causes(diffs: DataFrame, pending: DataFrame) -> DataFrame:
    """Classify each differing key as ``lag`` if it has a ``pending`` change, or as ``drift`` otherwise."""
    pending_counts = (
        pending.filter(IS_ROW_CHANGE)
        .groupBy("key")
        .agg(F.expr("count(*) as pending_changes"))
    )
    return (
        diffs.join(pending_counts, "key", "left")
        .fillna(0, ["pending_changes"])
        .selectExpr("*", "if(pending_changes > 0, 'lag', 'drift') as cause")
    )


def repair(source: DataFrame, target: DataFrame, key: str, folder: str) -> Version:
    """Publish the minimal ``edits`` that repair ``target``, and the repaired ``rows``, once they pass verification."""
    version = Version.latest(source.sparkSession, folder)
    [edits] = version.write(edits=compute_repair_edits(source, target, key))
    [rows] = version.write(rows=apply_edits(target, edits.read(version.spark), key))
    if diff_count := differences(source, rows.read(version.spark), key).count():
        raise VerificationFailed(f"{diff_count} rows still differ after the repair")
    return version.replace(edits=edits, rows=rows).publish()
