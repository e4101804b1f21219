"""Streaming jobs that write or read the raw log. Batch boundaries may fall anywhere."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from lockstep.errors import Inactive
from lockstep.model import MAX_WRITE_BYTES, MIN_KEY, Source, Table
from lockstep.operators.changes import between
from lockstep.operators.envelopes import get_rejected_records
from lockstep.operators.log import DecodedLog, require_history
from lockstep.operators.runs import find_run_start
from lockstep.plans.capture import CapturedLog, extend_log
from lockstep.plans.replicate import apply_log
from lockstep.sources.replica import Replica
from lockstep.sources.versions import Version
from lockstep.streaming.admission import RECORD_BYTES_EXPR, plan_step_boundaries
from lockstep.streaming.consumer import Consumer, union_with_buffered


class Capture(Consumer[CapturedLog]):
    """Publishes each transaction when its commit arrives, buffering the open transaction across batches."""

    position = "msg_no"

    def __init__(
        self,
        log: CapturedLog,
        table: Table,
        source: Source,
        max_record_bytes: int = MAX_WRITE_BYTES,
    ):
        super().__init__(log)
        self.table = table
        self.source = source
        self.max_record_bytes = max_record_bytes

    def step(
        self, state: CapturedLog, batch: DataFrame, last_position: int | None
    ) -> CapturedLog:
        return extend_log(
            state,
            batch,
            self.table,
            self.source,
            max_record_bytes=self.max_record_bytes,
        )


class TransactionAssembler(Consumer[Version]):
    """Writes complete transactions to ``changes`` and invalid records to ``quarantine``.

    Records of the last run are buffered in ``pending`` because its final fragment may not have arrived yet.
    """

    def step(
        self, state: Version, batch: DataFrame, last_position: int | None
    ) -> Version:
        records = union_with_buffered(state, "pending", batch)
        log = DecodedLog.decode(records)
        orphans = records.join(log.findings.filter("finding = 'orphan'"), "log_offset")
        changes = log.raw_changes
        quarantine = get_rejected_records(log.envelopes).union(
            orphans.select("log_offset", "finding", "record_value")
        )
        if (last_seen := state.facts.get("seen_through")) is not None:
            changes = changes.filter(f"log_offset > {last_seen}")
            quarantine = quarantine.filter(f"log_offset > {last_seen}")
        pending = (
            records
            if last_position is None
            else _get_records_from_run_start(records, last_position + 1)
        )
        return state.append(changes=changes, quarantine=quarantine).replace(
            pending=pending
        )


class ChangeApplier(Consumer[Replica]):
    """Keeps a replica up to date. Readers only see states at transaction boundaries.

    A running stream picks up any gate, promotion or deactivation that its owner publishes.
    Records at or after the gate are buffered in ``pending`` until it is moved or cleared, and are then
    processed in steps like any backlog. The replica's ``totals`` count the ``records`` read, and
    their ``bytes`` when a byte limit is set.
    """

    def __init__(
        self,
        replica: Replica,
        max_records: int | None = None,
        check_replays: bool = True,
    ):
        super().__init__(replica, max_records)
        self.check_replays = check_replays
        self._release_starts: list[int] = []

    def apply(self, state: Replica, log: DecodedLog) -> Replica:
        """Apply one step's complete transactions and return the unpublished state."""
        return apply_log(state, log, self.check_replays)

    def _consume(self, batch: DataFrame, last_position: int | None) -> None:
        try:
            self.state.require_active()
        except Inactive as error:
            self.stopped_by = error
            raise
        super()._consume(batch, last_position)

    def needed(self, unseen: DataFrame) -> tuple[DataFrame, int]:
        """Skip records before the checkpoint, except for a run that may span it."""
        start_offset = self.state.job.next_offset
        is_checkpoint_ahead = start_offset > self.state.facts.get("read_until", MIN_KEY)
        return (
            _get_records_from_run_start(unseen, start_offset)
            if is_checkpoint_ahead
            else unseen
        ), start_offset

    def begin(self, retained: DataFrame) -> None:
        """Raise if the log has lost records that the job has neither applied nor buffered as pending."""
        job = self.state.job
        last_seen = self.state.facts.get("seen_through")
        required_offset = (
            job.next_offset
            if last_seen is None
            else max(job.next_offset, last_seen + 1)
        )
        earliest_offset = retained.selectExpr(
            f"coalesce(min(log_offset), {MIN_KEY})"
        ).first()[0]
        require_history(replace(job, next_offset=required_offset), earliest_offset)

    def is_behind(self) -> bool:
        metadata = self.state.facts
        if "read_until" not in metadata:
            return super().is_behind()
        return metadata["read_until"] < _get_read_end_offset(
            self.state, metadata["seen_through"]
        )

    def step(
        self, state: Replica, batch: DataFrame, last_position: int | None
    ) -> Replica:
        if last_position is None:
            return state
        job = state.job
        read_until = state.facts.get("read_until", MIN_KEY)
        start_offset = max(job.next_offset, read_until)
        end_offset = _get_read_end_offset(state, last_position)
        if "pending" in state.tables and end_offset <= read_until:
            return state.append(pending=batch)
        records = union_with_buffered(state, "pending", batch)
        has_backlog = (
            "pending" in state.tables and read_until <= state.facts["seen_through"]
        )
        next_step_offset = (
            self._first_left_over(records, start_offset, end_offset)
            if has_backlog
            else None
        )
        end_offset = end_offset if next_step_offset is None else next_step_offset
        if end_offset > job.next_offset:
            # Skip already processed records while catching up to the checkpoint or after pausing at a gate.
            should_skip = has_backlog or job.next_offset > read_until
            state = self.apply(
                state,
                DecodedLog.decode(
                    records,
                    start_offset if should_skip else None,
                    end_offset,
                    job.max_record_bytes,
                ),
            )
            state = self._counted(
                state,
                between(
                    records,
                    start_offset,
                    state.fault.position if state.fault else end_offset,
                ),
            )
            if state.fault:
                return state
            if end_offset == job.gate:
                state = state.with_job(next_offset=end_offset)
        if next_step_offset is not None:
            return state.append(pending=batch).note(read_until=end_offset)
        return state.replace(
            pending=_get_records_from_run_start(records, end_offset)
        ).note(read_until=end_offset)

    def _first_left_over(
        self, records: DataFrame, start_offset: int, end_offset: int
    ) -> int | None:
        """Return the offset of the first record released by a gate that does not fit in this step, if any.

        Measuring record sizes requires a scan, so one scan plans many steps. The plan is recomputed after a restart.
        """
        released_records = between(records, start_offset, end_offset)
        if self.max_bytes is None:
            return _offset_after(released_records, self.max_records)
        remaining_boundaries = [
            offset for offset in self._release_starts if offset > start_offset
        ]
        self._release_starts = remaining_boundaries or plan_step_boundaries(
            released_records, self.position, self.max_records, self.max_bytes
        )
        return next(
            (offset for offset in self._release_starts if offset < end_offset), None
        )

    def _counted(self, state: Replica, records: DataFrame) -> Replica:
        if self.max_bytes is None:
            return state.count(records=records.count())
        record_count, total_bytes = records.selectExpr(
            "count(*)", f"coalesce(sum({RECORD_BYTES_EXPR}), 0)"
        ).first()
        return state.count(records=record_count, bytes=total_bytes)


def _offset_after(records: DataFrame, limit: int | None) -> int | None:
    """Return the offset of the next record after the first ``limit``, or None if there is no limit or no such record."""
    next_record = (
        limit
        and records.select("log_offset").orderBy("log_offset").offset(limit).first()
    )
    return next_record.log_offset if next_record else None


def _get_read_end_offset(replica: Replica, last_position: int) -> int:
    gate = replica.job.gate
    return last_position + 1 if gate is None else min(last_position + 1, gate)


def _get_records_from_run_start(records: DataFrame, offset: int) -> DataFrame:
    """Return the records from ``offset`` onward, plus the preceding run that they may continue or interrupt."""
    return between(records, find_run_start(records, offset), None)
