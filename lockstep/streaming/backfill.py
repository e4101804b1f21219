"""Streaming jobs that run and track a backfill from the raw log or decoded changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.errors import NotReady
from lockstep.model import MAX_KEY, MIN_KEY, Job, Table
from lockstep.operators.changes import (
    IS_ROW_CHANGE,
    LOG_ORDER,
    between,
    get_latest_changes,
    start_gate,
)
from lockstep.operators.chunks import RANGE_COLUMNS
from lockstep.operators.log import DecodedLog
from lockstep.operators.manifests import IS_COMPLETED, MANIFEST_COLUMNS, KeyFrontier
from lockstep.operators.ordered import max_before, scan, sum_before
from lockstep.operators.ranges import join_ranges
from lockstep.operators.windows import (
    WINDOW_KEY_COLUMNS,
    get_candidates,
    reconcile,
    filter_scans_by_range,
)
from lockstep.plans.backfill import complete_chunks
from lockstep.plans.replicate import admit, read_until_fault
from lockstep.sources.replica import Replica
from lockstep.sources.versions import Version
from lockstep.streaming.consumer import Consumer, union_with_buffered
from lockstep.streaming.log import ChangeApplier
from lockstep.workspace import empty, stage_with_metrics, stage

_EVICTIONS_SCHEMA = (
    "job_id string, attempt string, chunk_min bigint, chunk_max bigint, key bigint"
)


class Backfill(Consumer[Replica]):
    """Runs ``advance_windows`` on a stream of decoded changes. Batches may split between any two offsets.

    ``read_scans`` is called for each batch and must return a chunk's rows once its high marker is logged.
    """

    def __init__(self, replica: Replica, read_scans: Callable[[], DataFrame]):
        super().__init__(replica)
        self.read_scans = read_scans

    def step(
        self, state: Replica, batch: DataFrame, last_position: int | None
    ) -> Replica:
        if state.job.gate is not None:
            raise NotReady(
                f"job {state.job.job_id} can wait at a gate only if it reads the raw log"
            )
        state, new_changes = admit(state, batch)
        return (
            state
            if new_changes is None
            else advance_windows(state, new_changes, self.read_scans)
        )


class InitialLoad(ChangeApplier):
    """Loads an empty replica from the raw log and chunk scans, then keeps it up to date.

    The job starts at the gate of its first barrier and ignores all earlier records, including faults.
    Each step publishes its rows and ledger atomically with the incomplete transaction's fragments, the
    open windows and the newly completed chunks, so batch boundaries may fall anywhere. Like any replica,
    it pauses at a gate, leaving its windows open.
    """

    def __init__(
        self,
        replica: Replica,
        read_scans: Callable[[], DataFrame],
        max_records: int | None = None,
    ):
        super().__init__(replica, max_records)
        self.read_scans = read_scans

    @classmethod
    def open(
        cls,
        job: Job,
        table: Table,
        manifest: DataFrame,
        read_scans: Callable[[], DataFrame],
        destination: str,
    ) -> InitialLoad:
        """Start the initial load for ``job`` in an empty ``destination``, or resume the one stored there.

        Only scans that match one of the job's chunks in ``manifest``, including its attempt, are used.
        """
        existing = Replica.latest(manifest.sparkSession, destination)
        if "start_gate" in existing.facts and (
            existing.job.job_id,
            existing.job.identity,
        ) == (job.job_id, job.identity):
            return cls(existing, read_scans)
        chunks = manifest.filter(F.col("job_id") == job.job_id).selectExpr(
            *WINDOW_KEY_COLUMNS, "'pending' as status"
        )
        replica = Replica.create(
            existing.spark, destination, table, replace(job, next_offset=MIN_KEY)
        )
        return cls(
            replica.with_manifest(chunks).note(start_gate=None).publish(), read_scans
        )

    def begin(self, retained: DataFrame) -> None:
        """Skip the retention check until the job has read records, since a new job needs only its barrier."""
        if self.state.facts.get("seen_through") is not None:
            super().begin(retained)

    def apply(self, state: Replica, log: DecodedLog) -> Replica:
        if state.facts["start_gate"] is None:
            gate = start_gate(
                between(log.raw_changes, state.job.next_offset, None), state.job.job_id
            )
            if gate is None:
                return state
            state = state.with_job(next_offset=gate).note(start_gate=gate)
        state, new_changes = admit(*read_until_fault(state, log), with_past=False)
        return (
            state
            if new_changes is None
            else advance_windows(state, new_changes, self.read_scans)
        )


def advance_windows(
    state: Replica, new_changes: DataFrame, read_scans: Callable[[], DataFrame]
) -> Replica:
    """Apply a step's ``new_changes`` immediately, and a chunk's non-evicted rows when its window closes.

    A chunk in the replica's manifest opens at its first ``low`` marker and completes at the next
    ``high`` marker. A step writes only the newly completed chunks, the ``open_chunks``, and the keys
    changed in open chunks (``evictions``). The manifest itself is never rewritten.
    """
    job_markers = new_changes.filter(
        (F.col("job_id") == state.job.job_id) & F.col("marker_kind").isin("low", "high")
    )
    markers, first_chunk_min, last_chunk_min = stage_with_metrics(
        job_markers.selectExpr(
            *WINDOW_KEY_COLUMNS, "marker_kind", f"{LOG_ORDER} as at"
        ),
        "min(chunk_min)",
        "max(chunk_min)",
    )
    if first_chunk_min is None and not state.facts.get("has_open_chunks"):
        return state.with_edits(get_latest_changes(new_changes))
    is_open = "high_offset is null"
    is_closed = "high_offset is not null"
    windows, min_open_offset, min_closed_key, max_closed_key, last_closed_chunk_min = (
        stage_with_metrics(
            _get_active_windows(
                state,
                markers,
                F.col("chunk_min").between(
                    F.lit(first_chunk_min), F.lit(last_chunk_min)
                ),
            ),
            f"min(if({is_open}, low_offset, null))",
            f"min(if({is_closed}, chunk_min, null))",
            f"max(if({is_closed}, chunk_max, null))",
            f"max(if({is_closed}, chunk_min, null))",
        )
    )
    if last_closed_chunk_min is not None:
        state = complete_chunks(state, windows.filter(is_closed), last_closed_chunk_min)
    state = state.replace(
        open_chunks=windows.filter(is_open).select(*WINDOW_KEY_COLUMNS, "low")
    )
    evictions = (
        state.read("evictions")
        if "evictions" in state.tables
        else empty(state.spark, _EVICTIONS_SCHEMA)
    )

    scans = filter_scans_by_range(
        read_scans(), state.job.job_id, min_closed_key, max_closed_key
    )
    candidates = get_candidates(scans, windows.filter(is_closed))
    edits = reconcile(
        new_changes,
        candidates.join(evictions, [*WINDOW_KEY_COLUMNS, "key"], "left_anti"),
    )
    evictions = evictions.join(windows.filter(is_open), WINDOW_KEY_COLUMNS, "left_semi")
    if min_open_offset is not None:
        evictions = evictions.union(
            _get_open_window_changed_keys(
                between(new_changes, min_open_offset, None), windows.filter(is_open)
            )
        ).distinct()
    return (
        state.with_edits(edits)
        .replace(evictions=evictions)
        .note(has_open_chunks=min_open_offset is not None)
    )


def _get_open_window_changed_keys(
    changes: DataFrame, open_windows: DataFrame
) -> DataFrame:
    """Return the keys in each open window whose latest change is at or after its ``low`` marker offset."""
    last_writes = (
        changes.filter(IS_ROW_CHANGE)
        .groupBy("key")
        .agg(F.expr("max(log_offset) as last_write"))
    )
    in_range = join_ranges(stage(last_writes), "key", open_windows, *RANGE_COLUMNS)
    return in_range.filter("last_write >= low_offset").select(
        *WINDOW_KEY_COLUMNS, "key"
    )


def _get_active_windows(
    state: Replica, markers: DataFrame, chunk_filter: Column
) -> DataFrame:
    """Return the windows already open or opened by ``markers``, with a high offset for any that close."""
    incomplete_chunks = state.chunks.filter(chunk_filter).filter(f"not {IS_COMPLETED}")
    low_markers = (
        markers.filter("marker_kind = 'low'")
        .join(incomplete_chunks, WINDOW_KEY_COLUMNS, "left_semi")
        .selectExpr(*WINDOW_KEY_COLUMNS, "at as low")
    )
    return (
        union_with_buffered(state, "open_chunks", low_markers)
        .groupBy(*WINDOW_KEY_COLUMNS)
        .agg(F.expr("min(low) as low"))
        .join(markers.filter("marker_kind = 'high'"), WINDOW_KEY_COLUMNS, "left")
        .groupBy(*WINDOW_KEY_COLUMNS, "low")
        .agg(F.expr("min(at.log_offset) filter (where at > low) as high_offset"))
        .selectExpr("*", "low.log_offset as low_offset")
    )


class FrontierTracker(Consumer[Version]):
    """Appends a ``progress`` row with the job's key frontier each time a chunk finishes.

    ``read_manifest`` returns the current chunks of a single job. A range finishes at its first high
    marker from an attempt that the manifest lists as completed. A worker completes its chunk only
    after writing that marker, so the marker may need to be buffered in ``waiting``. Its range then
    finishes at the start of the first batch that sees the chunk as completed.
    """

    def __init__(self, state: Version, read_manifest: Callable[[], DataFrame]):
        super().__init__(state)
        self.read_manifest = read_manifest

    def step(
        self, state: Version, batch: DataFrame, last_position: int | None
    ) -> Version:
        high_markers = union_with_buffered(
            state,
            "waiting",
            batch.filter("marker_kind = 'high'").select(
                *WINDOW_KEY_COLUMNS, "log_offset"
            ),
        )
        last_chunk_min = high_markers.selectExpr("max(chunk_min)").first()[0]
        if state.number and last_chunk_min is None:
            return state
        frontier = KeyFrontier(**state.facts.get("frontier", {}))
        chunk_filter = frontier.in_play(
            MIN_KEY if last_chunk_min is None else last_chunk_min
        )
        last_seen = state.facts.get("seen_through")
        done_count = state.facts.get("done_count", 0)
        start_offset = MIN_KEY if last_seen is None else last_seen + 1

        chunks = stage(
            self.read_manifest().filter(chunk_filter).select(*MANIFEST_COLUMNS)
        )
        confirmed_markers = high_markers.join(
            chunks.filter(IS_COMPLETED), WINDOW_KEY_COLUMNS, "left_semi"
        )
        completions = confirmed_markers.selectExpr(
            *RANGE_COLUMNS, f"greatest(log_offset, {start_offset}) as log_offset"
        )
        known_ranges = (
            union_with_buffered(state, "finished", completions)
            .filter(chunk_filter)
            .union(chunks.selectExpr(*RANGE_COLUMNS, "null"))
        )
        ranges, previous_count, new_count = stage_with_metrics(
            known_ranges.groupBy(*RANGE_COLUMNS).agg(
                F.expr("min(log_offset) as log_offset")
            ),
            f"count_if(log_offset < {start_offset})",
            f"count_if(log_offset >= {start_offset})",
        )
        progress = frontier_history(ranges).selectExpr(
            "log_offset",
            f"done_count + {done_count - previous_count} as done_count",
            f"greatest(completed_through, {frontier.through}) as completed_through",
        )
        statuses = ranges.selectExpr(
            "'' as job_id",
            *RANGE_COLUMNS,
            "if(log_offset is null, 'pending', 'completed') as status",
        )
        incomplete_chunks = chunks.join(
            ranges.filter("log_offset is null"), RANGE_COLUMNS, "left_semi"
        )
        return (
            state.append(
                finished=between(ranges, start_offset, None),
                progress=between(progress, start_offset, None),
            )
            .replace(
                waiting=high_markers.join(
                    incomplete_chunks, ["job_id", *RANGE_COLUMNS], "left_semi"
                ).select(*high_markers.columns)
            )
            .note(
                frontier=asdict(frontier.advance(statuses, MAX_KEY)),
                done_count=done_count + new_count,
            )
        )


def frontier_history(ranges: DataFrame) -> DataFrame:
    """Return the cumulative completed count and key frontier at each ``log_offset`` where a range finished.

    The frontier advances past a range once it and all preceding ranges have finished.
    """
    completion_offset_expr = f"coalesce(log_offset, {MAX_KEY})"
    ordered_ranges = scan(
        ranges, *RANGE_COLUMNS, slowest_before=max_before(completion_offset_expr)
    )
    events_expr = f"stack(2, log_offset, 1, null, greatest({completion_offset_expr}, slowest_before), 0, chunk_max)"
    events = stage(
        ordered_ranges.selectExpr(f"{events_expr} as (log_offset, done, passed)")
        .groupBy("log_offset")
        .agg(F.expr("sum(done) as done"), F.expr("max(passed) as passed"))
        .filter("log_offset is not null and done > 0")
    )
    cumulative = scan(
        events,
        "log_offset",
        done_before=sum_before("done"),
        passed_before=max_before("passed"),
    )
    return cumulative.selectExpr(
        "log_offset",
        "done_before + done as done_count",
        f"greatest(passed_before, passed, {MIN_KEY}) as completed_through",
    )
