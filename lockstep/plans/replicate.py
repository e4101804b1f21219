"""Incremental replication: apply each logged transaction atomically and exactly once."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import StaleWriter
from lockstep.model import ANY_ROW_BYTES, Job, Source, Table
from lockstep.operators.changes import (
    TRANSACTION_KEY_COLUMNS,
    between,
    find_replayed_transactions,
    flag_new_changes,
    filter_new_changes,
    get_latest_changes,
    get_new_transactions,
    summarize_transactions,
)
from lockstep.operators.log import (
    DecodedLog,
    find_first_faults,
    first_offset,
    require_history,
)
from lockstep.plans.capture import CapturedLog, capture
from lockstep.sources.jdbc import Database, RelationalReplica
from lockstep.sources.ledger import (
    compact_ledger,
    read_candidate_entries,
    with_bloom_filters,
)
from lockstep.sources.replica import Replica
from lockstep.workspace import stage_with_metrics, stage

logger = logging.getLogger(__name__)


def admit(
    replica: Replica, changes: DataFrame, with_past: bool = True
) -> tuple[Replica, DataFrame | None]:
    """Deduplicate ``changes`` and start a step that advances the ledger and checkpoint past them.

    Returns the updated replica and the changes to apply: the first delivery of each transaction between
    the checkpoint and the job's gate that is not in the ledger. If that offset range is empty, returns
    the unchanged replica and ``None``. With ``with_past=False``, the caller guarantees that no change
    precedes the checkpoint. The replica's ``totals`` count deliveries as ``applied`` or ``skipped``.
    """
    pending = between(changes, replica.job.next_offset, replica.job.gate)
    transactions, last_offset, delivery_count = stage_with_metrics(
        summarize_transactions(pending, deliveries="count_if(seq = 0)"),
        "max(last_offset)",
        "sum(greatest(deliveries, 1))",
    )
    if last_offset is None:
        return replica, None
    replays = find_replayed_transactions(
        transactions,
        get_seen_transactions(replica, transactions, changes if with_past else None),
    )
    new_transactions, last_lsn, applied_count = stage_with_metrics(
        get_new_transactions(transactions, replays),
        "max_by(lsn, log_offset)",
        "count(*)",
    )
    advanced = replica.next_step().with_job(
        next_offset=last_offset + 1, last_lsn=last_lsn or replica.job.last_lsn
    )
    updated = advanced.count(
        applied=applied_count, skipped=delivery_count - applied_count
    )
    return updated.with_ledger_entries(new_transactions), filter_new_changes(
        pending, replays
    )


def get_seen_transactions(
    replica: Replica, transactions: DataFrame, archive: DataFrame | None = None
) -> DataFrame | None:
    """Return a superset of the ``transactions`` found in the ledger, or in ``archive`` before the checkpoint."""
    entries = read_candidate_entries(replica, transactions)
    if archive is None:
        return entries
    archived_keys = archive.filter(f"log_offset < {replica.job.next_offset}").select(
        *TRANSACTION_KEY_COLUMNS
    )
    return (
        archived_keys
        if entries is None
        else entries.select(*TRANSACTION_KEY_COLUMNS).union(archived_keys)
    )


def apply_changes(
    replica: Replica, changes: DataFrame, with_past: bool = True
) -> Replica:
    """Apply decoded ``changes``, skipping replays, and return the unpublished replica."""
    replica, new_changes = admit(replica, changes, with_past)
    return (
        replica
        if new_changes is None
        else replica.with_edits(get_latest_changes(new_changes))
    )


def apply_log(replica: Replica, log: DecodedLog, check_replays: bool = True) -> Replica:
    """Apply ``log`` up to its first fault and return the unpublished replica."""
    return apply_changes(
        *read_until_fault(replica, log, check_replays), with_past=False
    )


def read_until_fault(
    replica: Replica, log: DecodedLog, check_replays: bool = True
) -> tuple[Replica, DataFrame]:
    """Record the job's first fault in ``log`` and return the changes from its checkpoint to that fault or its gate.

    With ``check_replays=False``, a row that is invalid for the table does not count as a fault
    if its transaction would be skipped as a replay anyway.
    """
    job = replica.job
    changes_to_check = changes = between(
        log.changes(replica.table), job.next_offset, job.gate
    )
    if not check_replays:
        transactions = stage(summarize_transactions(changes))
        replays = find_replayed_transactions(
            transactions, get_seen_transactions(replica, transactions)
        )
        changes_to_check = flag_new_changes(changes, replays).withColumn(
            "rule", F.expr("if(is_new, rule, null)")
        )
    [fault] = find_first_faults(
        between(log.hazards(changes_to_check), job.next_offset, job.gate), [job]
    )
    if fault:
        logger.warning("job %s stopped: %s", job.job_id, fault)
    return replica.with_fault(fault), between(
        changes, job.next_offset, fault and fault.position
    )


def catch_up(
    replica: Replica,
    records: DataFrame,
    gate: int | None = None,
    check_replays: bool = True,
) -> Replica:
    """Apply the raw log from the checkpoint up to a gate or the first fault, and publish the new table.

    Stops at ``gate`` or the job's own gate, whichever comes first. Records before the checkpoint
    are not parsed. If the table is partitioned by key range, only changed ranges are rewritten.
    Any fault is reported in ``Replica.fault``.
    """
    job = replica.job
    replica.require_active()
    require_history(job, first_offset(records))
    end_offset = min(
        (limit for limit in (gate, job.gate) if limit is not None), default=None
    )
    log = DecodedLog.decode(records, job.next_offset, end_offset, job.max_record_bytes)
    updated = apply_log(replica, log, check_replays).fold()
    return (with_bloom_filters(updated) if updated.changed else updated).publish()


def compact_stream(replica: Replica, ranges: int | None = None) -> Replica:
    """Merge the edits appended by a stream into a published replica's table, and compact its ledger.

    Schedule this as a maintenance task to reduce read cost. The stream can keep running: edits
    appended after this version are preserved on top of the compacted tables. Readers switch over
    atomically, so a compaction that fails before the switch is invisible to them. ``ranges``
    repartitions the table into that many key ranges.
    """
    if not (pending_steps := replica.facts["unfolded"]) and not ranges:
        return replica
    compacted = replica.fold(ranges).written()

    def apply_compaction(latest: Replica) -> Replica:
        if latest.tables["rows"].paths != replica.tables["rows"].paths:
            raise StaleWriter(
                f"another job has written the rows of {latest.folder.path}"
            )
        rebased = latest.with_rows_of(compacted).replace(
            edits=latest.appended_since(replica, "edits")
        )
        return rebased.note(unfolded=latest.facts["unfolded"] - pending_steps)

    return compact_ledger(replica.update(apply_compaction))


def replicate(
    messages: DataFrame,
    table: Table,
    source: Source,
    initial_rows: DataFrame,
    destination: str,
) -> tuple[CapturedLog, Replica]:
    """Capture ``messages`` into ``destination/log`` and apply that log to ``destination/replica``.

    ``initial_rows`` is a snapshot of the source just before the first message. The log's ``fault``
    identifies a message that stopped capture; the replica's identifies a row that cannot be converted
    losslessly. No broker is involved, so log records can be as large as any row requires.
    """
    log = capture(
        messages, table, source, f"{destination}/log", max_record_bytes=ANY_ROW_BYTES
    )
    job = replace(Job.fresh(table.name, table, source), max_record_bytes=ANY_ROW_BYTES)
    replica = Replica.adopt(f"{destination}/replica", table, job, initial_rows)
    return log, catch_up(replica, log.records, check_replays=False)


def load_relational(
    database: Database, replica: Replica, changes: DataFrame
) -> RelationalReplica:
    """Merge the archived ``changes`` into a database table, starting from that table's own checkpoint.

    The initial load copies the rows and checkpoint of ``replica``, whose ledger is still used for deduplication.
    """
    target = RelationalReplica(database, replica.table, replica.job.job_id)
    start_offset = target.next_offset()
    if start_offset is None:
        start_offset = replica.job.next_offset
        target.merge(
            replica.rows.selectExpr("'insert' as op", "struct(*) as row"),
            None,
            start_offset,
        )
    advanced, new_changes = admit(replica.with_job(next_offset=start_offset), changes)
    if new_changes is not None:
        target.merge(
            stage(get_latest_changes(new_changes)),
            start_offset,
            advanced.job.next_offset,
        )
    return target
