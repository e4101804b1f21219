"""Build and publish the chunk manifests used by backfills."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lockstep.errors import InvalidManifest
from lockstep.model import MIN_KEY, Job, Table
from lockstep.operators import manifests
from lockstep.operators.catalog import require_replicable
from lockstep.operators.chunks import (
    CHUNK_ROWS,
    discover_chunks,
    key_pages,
    pages_to_contiguous_ranges,
)
from lockstep.operators.compare import require_same_schema
from lockstep.operators.keys import upper_bound
from lockstep.operators.windows import WINDOW_KEY_COLUMNS
from lockstep.sources import schemas
from lockstep.sources.replica import Replica
from lockstep.sources.versions import Version
from lockstep.workspace import (
    run_concurrently,
    stage_with_metrics,
    create_literal_table,
    stage,
)


def plan_backfill(
    job: Job,
    table: Table,
    source_df: DataFrame,
    destination: str,
    chunk_rows: int = CHUNK_ROWS,
    catalog: DataFrame | None = None,
) -> Replica:
    """Start a new job: pin its schema and upper key bound, and publish a complete, gap-free manifest.

    ``source_df`` is the source table or just its key column. ``catalog`` is an optional source column
    catalog to validate the table against. Nothing is published unless all checks pass.
    """
    spark = source_df.sparkSession
    replica = Replica.create(spark, destination, table, job)
    require_same_schema(
        source_df,
        (
            replica.rows.select(table.key)
            if source_df.columns == [table.key]
            else replica.rows
        ),
    )

    def validate_table() -> None:
        if catalog is not None:
            require_replicable(catalog, table.namespace, table.name)

    def paginate_keys() -> tuple[DataFrame, int]:
        pages = key_pages(source_df.select(F.col(table.key).alias("key")), chunk_rows)
        return stage_with_metrics(
            pages.withColumn("job_id", F.lit(job.job_id)), upper_bound("max_key")
        )

    _, (pages, key_bound) = run_concurrently(
        spark, lambda action: action(), [validate_table, paginate_keys]
    )
    replica = replica.with_job(
        upper_bound=key_bound, discovery_cursor=key_bound, discovery_complete=True
    )
    job_ranges = create_literal_table(
        spark, [asdict(replica.job)], schemas.JOBS
    ).selectExpr("*", f"{MIN_KEY} as first_key")
    manifest = pages_to_contiguous_ranges(pages, job_ranges).selectExpr(
        *WINDOW_KEY_COLUMNS, "'pending' as status", "chunk_no", "row_count"
    )
    coverage = Observation()
    [chunks] = replica.write(
        chunks=manifest.observe(
            coverage, F.expr(f"{manifests.exact_coverage_sql(key_bound)} as is_whole")
        )
    )
    if not coverage.get["is_whole"]:
        raise InvalidManifest(
            f"the chunks of job {job.job_id} do not cover its keys exactly once"
        )
    return replica.replace(chunks=chunks).publish()


def resume_discovery(
    jobs: DataFrame, keys: DataFrame, folder: str, chunk_rows: int = CHUNK_ROWS
) -> Version:
    """Complete chunk discovery for every interrupted job, publishing the new ``chunks`` and the updated ``jobs``.

    Reruns are idempotent because they start from the jobs already published in ``folder``.
    """
    state = Version.latest(jobs.sparkSession, folder)
    if state.number:
        stored_jobs = state.read("jobs")
        jobs = stored_jobs.unionByName(jobs.join(stored_jobs, "job_id", "left_anti"))
        if jobs.filter("not discovery_complete").isEmpty():
            return state
    cursor = F.expr(
        "if(discovery_complete, discovery_cursor, greatest(discovery_cursor, upper_bound))"
    )
    updated_jobs = jobs.withColumns(
        {"discovery_cursor": cursor, "discovery_complete": F.lit(True)}
    )
    return (
        state.append(chunks=discover_chunks(keys, jobs, chunk_rows))
        .replace(jobs=updated_jobs)
        .publish()
    )


def reschedule_jobs(jobs: DataFrame, manifest: DataFrame, folder: str) -> Version:
    """Publish each interrupted job under its next attempt, together with its rescheduled ``chunks``."""
    restarted_jobs = stage(manifests.begin_next_attempts(manifest, jobs))
    return (
        Version.latest(jobs.sparkSession, folder)
        .replace(
            jobs=restarted_jobs.withColumn("attempt", F.col("next_attempt")).select(
                *jobs.columns
            ),
            chunks=manifests.reschedule_chunks(manifest, restarted_jobs),
        )
        .publish()
    )
