"""Backfill metrics, derived from the log and the scans rather than tracked by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.changes import count_changes_per_offset
from lockstep.operators.ranges import sum_over_ranges
from lockstep.operators.skew import hint_job_join
from lockstep.operators.windows import (
    OFFSET_RANGE_COLUMNS,
    WINDOW_KEY_COLUMNS,
    get_candidates,
    get_completed_windows,
    flag_evictions,
    pair_markers,
)
from lockstep.workspace import stage


def _count_survivors(
    changes: DataFrame, scans: DataFrame, windows: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        flag_evictions(changes, get_candidates(scans.drop("row"), windows))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) as candidates"),
            F.expr("count_if(not evicted) as survivors"),
        )
    )


def compute_chunk_metrics(
    changes: DataFrame, scans: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Count each completed chunk's candidate rows, non-evicted rows and all row changes during its window."""
    windows = stage(
        get_completed_windows(pair_markers(changes), manifest).select(
            *WINDOW_KEY_COLUMNS, *OFFSET_RANGE_COLUMNS
        )
    )
    change_counts = sum_over_ranges(
        stage(count_changes_per_offset(changes)),
        "log_offset",
        windows,
        *OFFSET_RANGE_COLUMNS,
        changes_in_window="count",
    )
    return (
        change_counts.join(
            _count_survivors(changes, scans, windows, *WINDOW_KEY_COLUMNS),
            WINDOW_KEY_COLUMNS,
            "left",
        )
        .fillna(0, ["candidates", "survivors"])
        .select(*WINDOW_KEY_COLUMNS, "candidates", "survivors", "changes_in_window")
    )


def compute_job_metrics(
    changes: DataFrame, scans: DataFrame, manifest: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Compute totals for each started job, from its first barrier up to its checkpoint."""
    job_ranges = stage(
        changes.filter("marker_kind = 'barrier'")
        .groupBy("job_id")
        .agg(F.expr("min(log_offset) + 1 as started_at"))
        .join(
            jobs.selectExpr(
                "job_id", "try_subtract(next_offset, 1) as applied_through"
            ),
            "job_id",
        )
    )
    windows = stage(
        get_completed_windows(pair_markers(changes), manifest)
        .join(hint_job_join(job_ranges), "job_id")
        .filter("low_offset >= started_at and high_offset <= applied_through")
    )
    change_counts = sum_over_ranges(
        stage(count_changes_per_offset(changes)),
        "log_offset",
        job_ranges,
        "started_at",
        "applied_through",
        changes_applied="count",
    )
    return (
        change_counts.join(
            windows.groupBy("job_id").agg(F.expr("count(*) as chunks")),
            "job_id",
            "left",
        )
        .join(_count_survivors(changes, scans, windows, "job_id"), "job_id", "left")
        .selectExpr(
            "job_id",
            "changes_applied",
            "coalesce(chunks, 0) as chunks_completed",
            "coalesce(candidates, 0) as candidates_seen",
            "coalesce(survivors, 0) as survivors_written",
        )
    )
