"""Queries that plan, size, scan and validate the key-range chunks of a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.model import Job
from lockstep.operators import chunks, manifests
from lockstep.operators.changes import to_keyed_rows
from lockstep.operators.chunks import RANGE_COLUMNS
from lockstep.operators.skew import hint_job_join
from lockstep.operators.splitting import split_oversized
from lockstep.operators.windows import WINDOW_KEY_COLUMNS
from lockstep.plans import planning
from lockstep.queries.warehouse import (
    ACCOUNTS,
    ACCOUNTS_SOURCE,
    Warehouse,
    empty_if_job_unavailable,
)
from lockstep.sources.scans import write_scans


@empty_if_job_unavailable(
    """chunk_no bigint, chunk_min bigint, chunk_max bigint, row_count bigint,
    upper_bound bigint, attempt string, status string"""
)
def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a new backfill of ``accounts`` and return its finalized manifest."""
    tables = Warehouse(spark, data_dir)
    job = Job.fresh("rebuild", ACCOUNTS, ACCOUNTS_SOURCE)
    plan = planning.plan_backfill(
        job,
        ACCOUNTS,
        tables.snapshot("validation"),
        tables.output(job.job_id),
        catalog=tables.catalog("source"),
    )
    return plan.chunks.selectExpr(
        "chunk_no",
        *RANGE_COLUMNS,
        "row_count",
        f"bigint({plan.job.upper_bound}) as upper_bound",
        "attempt",
        "status",
    )


def scan_range(
    spark: SparkSession, data_dir: str, min_key: int = -12, max_key: int = 2**53 + 1
) -> DataFrame:
    """Return the widgets in an inclusive key range, comparing keys as exact 64-bit integers."""
    return chunks.scan_range(Warehouse(spark, data_dir).widgets, "id", min_key, max_key)


def scan_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the unfinished chunks of all running jobs in one pass, and store the rows per attempt."""
    tables = Warehouse(spark, data_dir)
    unfinished_chunks = manifests.get_unfinished_chunks(
        tables.manifests, tables.jobs.filter("active and discovery_complete")
    )
    scanned_rows = chunks.scan_chunks(
        to_keyed_rows(tables.snapshot("validation"), ACCOUNTS),
        unfinished_chunks.select(*WINDOW_KEY_COLUMNS, "upper_bound"),
    )
    return write_scans(
        scanned_rows.select(*WINDOW_KEY_COLUMNS, "row.*"), tables.output("scans")
    )


def keyset_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each job's replica keys, up to its upper bound, into fixed-size pages."""
    tables = Warehouse(spark, data_dir)
    bounded_rows = tables.replicas.join(hint_job_join(tables.jobs), "job_id").filter(
        "id <= upper_bound"
    )
    pages = chunks.key_pages(
        bounded_rows.selectExpr("job_id", "id as key"), chunks.CHUNK_ROWS, ["job_id"]
    )
    return pages.withColumnsRenamed({"min_key": "min_id", "max_key": "max_id"})


def resume_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each interrupted chunk discovery from its cursor and return the new chunks."""
    tables = Warehouse(spark, data_dir)
    keys = tables.snapshot("validation").selectExpr("id as key")
    return (
        planning.resume_discovery(tables.jobs, keys, tables.output("discovery"))
        .read("chunks")
        .drop("status")
    )


def fixed_width_chunks(
    spark: SparkSession, data_dir: str, width: int = 1_000
) -> DataFrame:
    """Count ``widgets`` rows per fixed-width key range. Sparse keys produce skewed counts."""
    return chunks.plan_fixed_width_chunks(
        Warehouse(spark, data_dir).widgets.selectExpr("id as key"), width
    )


def approx_chunk_bounds(
    spark: SparkSession, data_dir: str, num_chunks: int = 64
) -> DataFrame:
    """Split ``accounts`` into ``num_chunks`` approximately balanced key ranges without sorting."""
    return chunks.plan_balanced_chunks(
        Warehouse(spark, data_dir).snapshot("validation").selectExpr("id as key"),
        num_chunks,
    )


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, inverted ranges and incorrect bounds in finalized manifests."""
    tables = Warehouse(spark, data_dir)
    return manifests.find_coverage_violations(
        tables.manifests, tables.jobs.filter("discovery_complete")
    )


def chunk_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and byte size that each chunk of job ``live`` would have if scanned now."""
    tables = Warehouse(spark, data_dir)
    return chunks.compute_chunk_sizes(
        chunks.compute_row_sizes(tables.snapshot("validation"), ACCOUNTS),
        tables.manifest_of("live"),
    )


def split_oversized_chunks(
    spark: SparkSession, data_dir: str, max_bytes: int = 4_096
) -> DataFrame:
    """Bisect the chunks of job ``standby`` until each scan fits within ``max_bytes``."""
    tables = Warehouse(spark, data_dir)
    return split_oversized(
        chunks.compute_row_sizes(tables.snapshot("validation"), ACCOUNTS),
        tables.manifest_of("standby"),
        max_bytes,
    )


def reschedule_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each interrupted job to its next attempt and return the updated manifests."""
    tables = Warehouse(spark, data_dir)
    return planning.reschedule_jobs(
        tables.jobs, tables.manifests, tables.output("attempts")
    ).read("chunks")
