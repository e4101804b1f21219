"""Validation and reporting for chunk manifests, across any number of jobs.

A manifest has one row per ``job_id``, ``attempt`` and key range, with a ``status``. A completed
chunk keeps the attempt that finished it; the others are rescheduled under the next attempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.rules import matches_fully
from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators.chunks import RANGE_COLUMNS
from lockstep.operators.ordered import Blocks, first_after, last_before, scan
from lockstep.operators.skew import hint_job_join

MANIFEST_COLUMNS = ["job_id", "attempt", *RANGE_COLUMNS, "status"]
IS_COMPLETED = "status = 'completed'"
_POSITION = "struct(chunk_min, chunk_max)"

# The next attempt ID, or null if ``attempt`` does not match the format gen:G:attempt:N.
NEXT_ATTEMPT = f"""if({matches_fully("attempt", "gen:[0-9]{1,9}:attempt:[0-9]{1,9}")},
    concat('gen:', int(split_part(attempt, ':', 2)), ':attempt:', int(split_part(attempt, ':', 4)) + 1), null)"""


def get_unfinished_chunks(manifest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the unfinished chunks of each job's current attempt, joined with the job's columns."""
    return (
        manifest.select(*MANIFEST_COLUMNS)
        .filter(f"not {IS_COMPLETED}")
        .join(hint_job_join(jobs), ["job_id", "attempt"])
    )


def find_coverage_violations(manifest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find every case where a job's ranges fail to cover the keys up to its ``upper_bound`` exactly once."""
    bounds = jobs.select("job_id", "upper_bound")
    ranges = (
        manifest.join(hint_job_join(bounds), "job_id")
        .select("job_id", *RANGE_COLUMNS, "upper_bound")
        .distinct()
    )
    rules = {
        "wrong_start": f"previous_max is null and chunk_min != {MIN_KEY}",
        "inverted": "chunk_min > chunk_max",
        "gap": "chunk_min > try_add(previous_max, 1)",
        "overlap": "chunk_min <= previous_max",
        "wrong_end": "next_min is null and chunk_max != upper_bound",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in rules.items()
    )
    ranges_with_neighbours = scan(
        ranges,
        *RANGE_COLUMNS,
        within=["job_id"],
        blocks=Blocks.of(manifest, "chunk_min"),
        previous_max=last_before("chunk_max"),
        next_min=first_after("chunk_min"),
    )
    jobs_without_ranges = bounds.join(
        manifest.select("job_id").distinct(), "job_id", "left_anti"
    )
    return (
        ranges_with_neighbours.selectExpr(
            "job_id", *RANGE_COLUMNS, f"explode(array({violations_sql})) as rule"
        )
        .filter("rule is not null")
        .unionByName(
            jobs_without_ranges.selectExpr("job_id", "'empty' as rule"),
            allowMissingColumns=True,
        )
    )


def exact_coverage_sql(upper_bound: int) -> str:
    """Build a SQL aggregate that checks whether one job's ranges cover the keys up to ``upper_bound`` exactly once.

    This holds if no range is inverted, one starts at the minimum key, one ends at the bound, and the remaining
    starts equal the remaining ends plus one. These are compared by a sum of hashes to avoid a sort.
    """

    def build_checksum_sql(key_expr: str) -> str:
        return f"sum(if({key_expr} is null, 0, cast(xxhash64({key_expr}) as decimal(28, 0))))"

    starts = f"nullif(chunk_min, {MIN_KEY}L)"
    expected_starts = f"try_add(nullif(chunk_max, {upper_bound}L), 1)"
    return f"""count_if(chunk_min > chunk_max or chunk_max > {upper_bound}) = 0
        and count_if(chunk_min = {MIN_KEY}) = 1 and count_if(chunk_max = {upper_bound}) = 1
        and {build_checksum_sql(starts)} = {build_checksum_sql(expected_starts)}"""


def get_range_states(manifest: DataFrame) -> DataFrame:
    """Return each job's distinct ranges, flagged as ``done`` if any attempt has completed them."""
    return manifest.groupBy("job_id", *RANGE_COLUMNS).agg(
        F.expr(f"bool_or({IS_COMPLETED}) as done")
    )


@dataclass(frozen=True)
class KeyFrontier:
    """Progress through one job's manifest, where ``through`` is the maximum key of the leading completed ranges.

    All ranges starting before ``resume_at`` are completed, and none starting after ``reach`` are,
    so advancing the frontier only requires reading the in-progress chunks.
    """

    through: int = MIN_KEY
    resume_at: int = MIN_KEY
    reach: int = MAX_KEY

    def in_play(self, max_completed_start: int) -> str:
        """Build SQL for the ranges that can advance the frontier, given newly completed ones up to ``max_completed_start``."""
        return f"chunk_min between {self.resume_at} and {max(self.reach, max_completed_start)}"

    def advance(
        self, chunks: DataFrame, max_completed_start: int = MIN_KEY
    ) -> KeyFrontier:
        chunks = chunks.filter(self.in_play(max_completed_start))
        agg_exprs = (
            f"min({_POSITION}) filter (where not done)",
            "max(chunk_min) filter (where done)",
            "max(chunk_max)",
        )
        first_unfinished, last_completed_start, completed_through = (
            get_range_states(chunks).selectExpr(*agg_exprs).first()
        )
        if first_unfinished is not None:
            in_completed_prefix = f"{_POSITION} < (bigint({first_unfinished.chunk_min}), bigint({first_unfinished.chunk_max}))"
            completed_through = (
                chunks.filter(in_completed_prefix)
                .selectExpr("max(chunk_max)")
                .first()[0]
            )
        last_completed_start = (
            self.resume_at if last_completed_start is None else last_completed_start
        )
        return KeyFrontier(
            (
                self.through
                if completed_through is None
                else max(completed_through, self.through)
            ),
            (
                last_completed_start
                if first_unfinished is None
                else first_unfinished.chunk_min
            ),
            last_completed_start,
        )


def compute_completed_frontier(manifest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute, for each job, the key up to which all chunks are completed. Chunks may finish out of order."""
    attempts = hint_job_join(jobs.selectExpr("job_id", "attempt as current_attempt"))
    ranges = get_range_states(
        manifest.join(attempts, "job_id").filter(
            f"{IS_COMPLETED} or attempt = current_attempt"
        )
    )
    first_unfinished = (
        ranges.filter("not done")
        .groupBy("job_id")
        .agg(F.expr(f"min({_POSITION}) as blocker"))
    )
    in_completed_prefix = f"blocker is null or {_POSITION} < blocker"
    counts = (
        ranges.join(hint_job_join(first_unfinished, jobs), "job_id", "left")
        .groupBy("job_id")
        .agg(
            F.expr("count(*) as range_count"),
            F.expr("count_if(done) as done_count"),
            F.expr(f"count_if({in_completed_prefix}) as leading_count"),
            F.expr(f"max(chunk_max) filter (where {in_completed_prefix}) as frontier"),
        )
    )
    return jobs.join(counts, "job_id", "left").selectExpr(
        "job_id",
        *(
            f"coalesce({name}, 0) as {name}"
            for name in ("range_count", "done_count", "leading_count")
        ),
        f"coalesce(frontier, {MIN_KEY}) as completed_through",
        f"coalesce(frontier, {MIN_KEY}) >= upper_bound as reached_bound",
    )


def with_backfilled(jobs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``backfilled``, which is true if discovery is complete, chunks exist and every range is completed."""
    completion_status = (
        get_range_states(manifest)
        .groupBy("job_id")
        .agg(F.expr("bool_and(done) as all_done"))
    )
    return jobs.join(completion_status, "job_id", "left").selectExpr(
        *jobs.columns, "discovery_complete and all_done <=> true as backfilled"
    )


def summarize_chunk_status(manifest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count chunks and errors by job, attempt and status, and flag attempts with unfinished chunks."""
    return (
        manifest.groupBy("job_id", "attempt", "status")
        .agg(
            F.expr("count(*) as chunk_count"),
            F.expr("count(error_message) as error_count"),
        )
        .join(
            jobs.selectExpr("job_id", "attempt", "true as is_current"),
            ["job_id", "attempt"],
            "left",
        )
        .fillna(False, ["is_current"])
        .withColumn(
            "attempt_unfinished",
            F.expr(f"max(not {IS_COMPLETED})").over(
                Window.partitionBy("job_id", "attempt")
            ),
        )
    )


def begin_next_attempts(manifest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the active jobs that have unfinished chunks, each with its ``next_attempt``."""
    unfinished_attempts = (
        manifest.filter(f"not {IS_COMPLETED}").select("job_id", "attempt").distinct()
    )
    return (
        jobs.filter("active")
        .selectExpr("*", f"{NEXT_ATTEMPT} as next_attempt")
        .filter("next_attempt is not null")
        .join(unfinished_attempts, ["job_id", "attempt"], "left_semi")
    )


def reschedule_chunks(manifest: DataFrame, restarted_jobs: DataFrame) -> DataFrame:
    """Build manifests for the jobs returned by ``begin_next_attempts``. Completed chunks are never retried."""
    completed = (
        manifest.filter(IS_COMPLETED)
        .select(*MANIFEST_COLUMNS)
        .join(hint_job_join(restarted_jobs), "job_id", "left_semi")
    )
    rescheduled = (
        get_unfinished_chunks(manifest, restarted_jobs)
        .join(completed, ["job_id", *RANGE_COLUMNS], "left_anti")
        .selectExpr(
            "job_id", "next_attempt as attempt", *RANGE_COLUMNS, "'pending' as status"
        )
    )
    return completed.unionByName(rescheduled)
