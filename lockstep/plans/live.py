"""Backfill from a live source: run parallel scans between low and high markers, and merge them with the change log."""

from __future__ import annotations

import math
import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import NotReady
from lockstep.model import MAX_READ_BYTES, Job, Table
from lockstep.operators.changes import get_barriers, between, to_keyed_rows
from lockstep.operators.chunks import CHUNK_ROWS, RANGE_COLUMNS
from lockstep.operators.log import ChangeLog, first_offset, require_history
from lockstep.operators.manifests import IS_COMPLETED
from lockstep.operators.ranges import join_ranges
from lockstep.operators.windows import WINDOW_KEY_COLUMNS
from lockstep.plans.backfill import complete_chunks, merge_windows
from lockstep.plans.planning import plan_backfill
from lockstep.plans.restart import begin_next_attempt
from lockstep.sources.live import LiveSource
from lockstep.sources.replica import Replica
from lockstep.workspace import scratch_scope, stage

# Target number of waves (batches of chunks) per manifest, and the minimum and maximum chunks per wave.
_WAVES = 256
_SMALLEST_WAVE, _LARGEST_WAVE = 1_024, 65_536
_POLL_SECONDS = 1.0


def backfill_live(
    job: Job,
    table: Table,
    source: LiveSource,
    destination: str,
    chunk_rows: int = CHUNK_ROWS,
    chunks_per_wave: int | None = None,
    timeout: float = 300.0,
) -> Replica:
    """Backfill a table without pausing its writers, publishing after each wave of chunks.

    A restart keeps the completed chunks and rescans the rest under a new attempt. The wave size
    scales with the manifest unless ``chunks_per_wave`` is given. ``timeout`` is the number of seconds
    to wait for a barrier to reach the log.
    """
    records = source.records()
    replica = Replica.latest(records.sparkSession, destination)
    if replica.number and (replica.job.job_id, replica.table) == (job.job_id, table):
        replica = begin_next_attempt(
            replica, first_offset(records), job.system_id, table
        ).publish()
    else:
        # Read the keys only after a barrier confirms that the log captures every later change.
        log_end = records.selectExpr("coalesce(max(log_offset), 0)").first()[0]
        _, gate = await_barrier(
            source, source.barrier(job), log_end, timeout, job.max_record_bytes
        )
        replica = plan_backfill(
            replace(job, next_offset=gate),
            table,
            stage(source.keys()),
            destination,
            chunk_rows,
        )

    remaining_count = replica.chunks.filter(f"not {IS_COMPLETED}").count()
    wave_size = chunks_per_wave or min(
        max(math.ceil(remaining_count / _WAVES), _SMALLEST_WAVE), _LARGEST_WAVE
    )
    for _ in range(0, remaining_count, wave_size):
        with scratch_scope(replica.spark):
            chunks = stage(
                replica.chunks.filter(f"not {IS_COMPLETED}")
                .select(*WINDOW_KEY_COLUMNS)
                .orderBy(*RANGE_COLUMNS)
                .limit(wave_size)
            )
            replica = _copy_wave(replica, source, chunks, timeout)
    return replica.fold().publish()


def _copy_wave(
    replica: Replica, source: LiveSource, chunks: DataFrame, timeout: float
) -> Replica:
    job = replica.job
    source.mark(job, "low", chunks)
    # Spark evaluates lazily and retries tasks, so materialize the rows to disk before the windows close.
    rows = stage(to_keyed_rows(source.scan(chunks), replica.table))
    source.mark(job, "high", chunks)
    log, _ = await_barrier(
        source, source.barrier(job), job.next_offset, timeout, job.max_record_bytes
    )
    require_history(job, first_offset(source.records()))
    replica, outcomes = merge_windows(
        replica,
        log.covering(),
        join_ranges(rows, "key", chunks, *RANGE_COLUMNS),
        chunks,
    )
    last_chunk_min, incomplete_count = outcomes.selectExpr(
        "max(chunk_min)", f"count_if(not {IS_COMPLETED})"
    ).first()
    replica = complete_chunks(
        replica, outcomes.filter(IS_COMPLETED), last_chunk_min
    ).publish()
    if incomplete_count:
        raise NotReady(
            f"job {job.job_id} could not close its windows: {replica.fault or 'faulty markers'}"
        )
    return replica


def await_barrier(
    source: LiveSource,
    marker_id: str,
    start_offset: int,
    timeout: float,
    max_record_bytes: int = MAX_READ_BYTES,
) -> tuple[ChangeLog, int]:
    """Poll until capture has logged a barrier. Return the log from ``start_offset`` and the barrier's gate."""
    deadline = time.monotonic() + timeout
    while True:
        log = ChangeLog(between(source.records(), start_offset, None), max_record_bytes)
        if (
            matches := get_barriers(log.barrier_markers)
            .filter(F.col("marker_id") == marker_id)
            .select("gate")
            .collect()
        ):
            return log, matches[0].gate
        if time.monotonic() >= deadline:
            raise NotReady(
                f"barrier {marker_id} did not reach the log in {timeout} seconds; is capture running?"
            )
        time.sleep(_POLL_SECONDS)
