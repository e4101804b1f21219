"""Merge chunk scans with concurrent changes from the log.

A worker writes a ``low`` marker before scanning a key range and a ``high`` marker afterwards. Each
row is read at an unknown point within that *window*. A scanned row, or *candidate*, is therefore
valid only if its key did not change during the window, in which case it takes effect at ``high``.
This prevents it from overwriting a newer change or resurrecting a deleted row.

All ``changes`` must have replays removed. ``scans`` has the ``WINDOW_KEY_COLUMNS``, ``key`` and ``row``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.rules import first_matching_rule
from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators.changes import (
    IS_ROW_CHANGE,
    LOG_ORDER,
    get_committed_writes,
    deduplicate_row_changes,
    build_key_history_blocks,
)
from lockstep.operators.ordered import (
    RunningAggregate,
    first_after,
    last_before,
    scan,
    sum_before,
)
from lockstep.operators.ranges import join_ranges
from lockstep.operators.skew import salted_join
from lockstep.workspace import stage_with_metrics, stage

WINDOW_KEY_COLUMNS = ["job_id", "attempt", "chunk_min", "chunk_max"]
OFFSET_RANGE_COLUMNS = ["low_offset", "high_offset"]
IN_RANGE = "key between chunk_min and chunk_max"
_PERIOD_COLUMNS = ["scale", "period"]
_WRITE_OFFSET = "if(side = 0, log_offset, null)"


def pair_markers(changes: DataFrame) -> DataFrame:
    """Return one row per window with its state: ``closed`` (one low marker, then one high), ``open`` or ``faulty``."""
    state_rules = {
        "closed": "marker_count = 2 and low < high",
        "open": "marker_count = 1 and low is not null",
    }
    return (
        changes.filter("marker_kind != 'barrier'")
        .dropna(subset=WINDOW_KEY_COLUMNS)
        .select(*WINDOW_KEY_COLUMNS, "log_offset", "seq", "marker_kind")
        .distinct()
        .groupBy(*WINDOW_KEY_COLUMNS)
        .agg(
            F.expr("count(*) as marker_count"),
            *(
                F.expr(
                    f"min({LOG_ORDER}) filter (where marker_kind = '{kind}') as {kind}"
                )
                for kind in ("low", "high")
            ),
        )
        .selectExpr(
            *WINDOW_KEY_COLUMNS,
            "marker_count",
            "low.log_offset as low_offset",
            "high.log_offset as high_offset",
            f"{first_matching_rule(state_rules, otherwise='faulty')} as state",
        )
    )


def get_completed_windows(windows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the closed windows whose chunk is marked completed in the manifest for the same attempt."""
    return windows.filter("state = 'closed'").join(
        manifest.filter("status = 'completed'"), WINDOW_KEY_COLUMNS, "left_semi"
    )


def filter_scans_by_range(
    scans: DataFrame, job_id: str, min_key: int | None, max_key: int | None
) -> DataFrame:
    """Filter scans to one job and key range, allowing file skipping. Return no rows if either bound is None."""
    return scans.filter(
        (F.col("job_id") == job_id)
        & F.col("key").between(F.lit(min_key), F.lit(max_key))
    )


def get_candidates(scans: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the scanned rows within the key range of one of ``windows``, with its offsets. Duplicates are kept."""
    return salted_join(
        scans.filter(IN_RANGE),
        windows.select(*WINDOW_KEY_COLUMNS, *OFFSET_RANGE_COLUMNS),
        WINDOW_KEY_COLUMNS,
        spread_by=["key"],
    )


def _lookup_as_of(
    changes: DataFrame,
    writes: DataFrame,
    probes: DataFrame,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Evaluate running aggregates over each key's history of ``writes``, as of the offsets in ``probes``.

    A probe's ``side`` is -1 to evaluate just before its ``log_offset`` and 1 to evaluate just after.
    Writes and probes are sorted together to avoid joining a key's changes to all of its windows.
    """
    history = writes.selectExpr("*", "0 as side").unionByName(
        probes, allowMissingColumns=True
    )
    blocks = build_key_history_blocks(changes)
    return scan(
        history, "log_offset", "side", within=["key"], blocks=blocks, **aggregates
    ).filter("side != 0")


def _build_high_offset_probes(candidates: DataFrame) -> DataFrame:
    return candidates.distinct().selectExpr(
        "*", "high_offset as log_offset", "1 as side"
    )


def join_keys_by_period(
    writes: DataFrame, windows: DataFrame, last_write_offset: int
) -> DataFrame:
    """Join each window to the keys in its range that were written in the log periods it overlaps.

    A *period* is an offset bucket sized to the next power of four above the window's length, so a window
    spans at most two. Only keys written in those periods are joined, however many windows cover the same keys.
    """
    end_offset_expr = f"greatest(least(high_offset, {last_write_offset}), low_offset)"
    scale_expr = f"int(least(length(bin(coalesce(try_subtract({end_offset_expr}, low_offset), {MAX_KEY}))) + 1, 62) div 2 * 2)"
    window_periods, scale_bitmask = stage_with_metrics(
        windows.selectExpr(
            *WINDOW_KEY_COLUMNS, *OFFSET_RANGE_COLUMNS, f"{scale_expr} as scale"
        ).selectExpr(
            "*",
            f"explode(sequence(shiftright(low_offset, scale), shiftright({end_offset_expr}, scale))) as period",
        ),
        "bit_or(shiftleft(1L, scale))",
    )
    used_scales = ", ".join(
        str(scale) for scale in range(63) if (scale_bitmask or 1) >> scale & 1
    )
    key_periods = (
        writes.selectExpr(
            "key", "log_offset", f"explode(array({used_scales})) as scale"
        )
        .selectExpr("key", "scale", "shiftright(log_offset, scale) as period")
        .distinct()
        .join(window_periods, _PERIOD_COLUMNS, "left_semi")
    )
    return (
        join_ranges(
            stage(key_periods),
            "key",
            window_periods,
            "chunk_min",
            "chunk_max",
            _PERIOD_COLUMNS,
        )
        .drop(*_PERIOD_COLUMNS)
        .distinct()
    )


def find_keys_changed_in_windows(changes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the keys in each window's range that changed while it was open, whether or not they were scanned."""
    writes, last_write_offset = stage_with_metrics(
        deduplicate_row_changes(changes).groupBy("key", "log_offset").count(),
        "max(log_offset)",
    )
    boundary_probes = stage(
        join_keys_by_period(
            writes, windows, MIN_KEY if last_write_offset is None else last_write_offset
        )
    ).selectExpr(
        *WINDOW_KEY_COLUMNS,
        "key",
        f"stack(2, low_offset, -1, coalesce(high_offset, {MAX_KEY}), 1) as (log_offset, side)",
    )
    return (
        _lookup_as_of(
            changes,
            writes,
            boundary_probes,
            earlier=sum_before("count"),
            next_write=first_after(_WRITE_OFFSET),
        )
        .groupBy(*WINDOW_KEY_COLUMNS, "key")
        .agg(
            F.expr("sum(side * earlier) as touch_count"),
            F.expr("min(next_write) as first_offset"),
        )
        .filter("touch_count > 0")
    )


def flag_evictions(changes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate the ``candidates`` of closed windows and flag as ``evicted`` those whose key changed in the window."""
    writes = get_committed_writes(changes).drop("last")
    return _lookup_as_of(
        changes,
        writes,
        _build_high_offset_probes(candidates),
        last_write=last_before(_WRITE_OFFSET),
    ).selectExpr(
        *candidates.columns, "coalesce(last_write >= low_offset, false) as evicted"
    )


def reconcile(changes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge changes and the ``candidates`` of closed windows into net ``(key, op, row, origin, log_offset)`` edits.

    A candidate can only be the latest version if its window opened after the key's last change: a
    change within the window evicts it, and a later one supersedes it. Eviction therefore needs no
    join, and the whole merge is one aggregation by key, with partial aggregation before the shuffle.
    """
    versions = (
        changes.filter(IS_ROW_CHANGE)
        .selectExpr("key", "struct(log_offset, seq, op, row) as change")
        .unionByName(
            candidates.selectExpr(
                "key", "struct(high_offset, low_offset, row) as scan"
            ),
            allowMissingColumns=True,
        )
    )
    # The set has one entry per completed chunk containing the key, so just one unless ranges overlap.
    return (
        versions.groupBy("key")
        .agg(F.expr("max(change) as change"), F.expr("collect_set(scan) as scans"))
        .selectExpr(
            "*",
            "array_max(filter(scans, s -> change is null or s.low_offset > change.log_offset)) as scan",
        )
        .selectExpr(
            "key",
            "if(scan is null, change.op, 'insert') as op",
            "coalesce(scan.row, change.row) as row",
            "if(scan is null, 'log', 'scan') as origin",
            "coalesce(scan.high_offset, change.log_offset) as log_offset",
        )
    )


def stage_candidates(
    changes: DataFrame,
    scans: DataFrame,
    manifest: DataFrame,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Build the staging table for unfinished windows, merged with any previously ``staged`` rows.

    A changed key that was not scanned is kept as a tombstone without a row, so its eviction
    applies whether the change or the scan arrives first. Entries for completed chunks are removed.
    """
    completed_chunks = manifest.filter("status = 'completed'")
    windows = stage(
        pair_markers(changes)
        .filter("state != 'faulty'")
        .join(completed_chunks, WINDOW_KEY_COLUMNS, "left_anti")
    )
    entries = (
        get_candidates(scans, windows)
        .selectExpr(
            *WINDOW_KEY_COLUMNS, "key", "row", "false as evicted", "true as is_new"
        )
        .unionByName(
            find_keys_changed_in_windows(changes, windows).selectExpr(
                *WINDOW_KEY_COLUMNS, "key", "true as evicted"
            ),
            allowMissingColumns=True,
        )
    )
    if staged is not None:
        retained_entries = staged.join(
            completed_chunks, WINDOW_KEY_COLUMNS, "left_anti"
        ).selectExpr("*", "false as is_new")
        entries = entries.unionByName(retained_entries)
    return entries.groupBy("key", *WINDOW_KEY_COLUMNS).agg(
        F.expr("max_by(row, is_new) as row"), F.expr("bool_or(evicted) as evicted")
    )


def find_races(changes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the ``candidates`` that would overwrite a concurrent change if a naive load wrote them at ``high``.

    ``healed`` indicates whether a later change would have corrected the stale row.
    """
    last_change = last_before(
        "if(side = 0, struct(log_offset, last.op, last.row), null)"
    )
    conflict_rules = {
        "revived_delete": "undone.op = 'delete'",
        "stale_overwrite": "undone.row != row",
    }
    return (
        _lookup_as_of(
            changes,
            get_committed_writes(changes),
            _build_high_offset_probes(candidates),
            undone=last_change,
            next=first_after(_WRITE_OFFSET),
        )
        .filter("undone.log_offset >= low_offset")
        .selectExpr(
            *WINDOW_KEY_COLUMNS,
            "key",
            f"{first_matching_rule(conflict_rules)} as harm",
            "row as scanned_row",
            "if(undone.op = 'delete', null, undone.row) as right_row",
            "undone.log_offset as change_offset",
            "next is not null as healed",
        )
        .filter("harm is not null")
    )
