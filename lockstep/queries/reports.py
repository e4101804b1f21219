"""Progress, lag, traffic and cost reports over all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.model import MIN_KEY
from lockstep.operators import fleet, manifests, metrics, traffic
from lockstep.operators.changes import drop_replays
from lockstep.operators.chunks import MAX_SCAN_ROWS
from lockstep.operators.log import DecodedLog, first_offset
from lockstep.operators.scan_cost import (
    ScanCost,
    suggest_chunk_rows,
    get_chunk_durations,
)
from lockstep.operators.skew import find_hot_values
from lockstep.queries.warehouse import ACCOUNTS, ACCOUNTS_SOURCE, Warehouse
from lockstep.workspace import stage


def _get_earliest_offset(warehouse: Warehouse) -> int:
    """Return the earliest log offset, or ``MIN_KEY`` for an empty log, which is no evidence of lost history."""
    return warehouse.records.selectExpr(
        f"coalesce(min(log_offset), {MIN_KEY})"
    ).first()[0]


def restart_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stopped job can restart, and under which attempt."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.check_restart_eligibility(
        warehouse.jobs,
        warehouse.manifests,
        ACCOUNTS,
        ACCOUNTS_SOURCE,
        _get_earliest_offset(warehouse),
    )


def promotion_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which jobs are eligible to replace job ``live``, before comparing any rows."""
    warehouse = Warehouse(spark, data_dir)
    destination_columns = warehouse.catalog("destination").filter(
        "schema_name = 'public'"
    )
    return fleet.check_promotion_eligibility(
        warehouse.jobs,
        warehouse.manifests,
        destination_columns,
        "live",
        _get_earliest_offset(warehouse),
    )


def completed_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key up to which each job's backfill is complete."""
    warehouse = Warehouse(spark, data_dir)
    return manifests.compute_completed_frontier(warehouse.manifests, warehouse.jobs)


def chunk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks by job, attempt and status, and flag unfinished attempts."""
    warehouse = Warehouse(spark, data_dir)
    return manifests.summarize_chunk_status(warehouse.manifests, warehouse.jobs)


def chunk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate rows, surviving rows and concurrent writes for each completed chunk."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.compute_chunk_metrics(
        drop_replays(warehouse.archive), warehouse.scans, warehouse.manifests
    )


def replication_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applied changes, completed chunks, candidate rows and surviving rows for each job."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.compute_job_metrics(
        drop_replays(warehouse.archive),
        warehouse.scans,
        warehouse.manifests,
        warehouse.jobs,
    )


def replica_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint each active job can reach on the retained log, and its stop offset."""
    warehouse = Warehouse(spark, data_dir)
    jobs = fleet.get_readable_jobs(warehouse.jobs, first_offset(warehouse.records))
    return fleet.compute_reachable_checkpoints(
        DecodedLog.decode(warehouse.records), ACCOUNTS, jobs, warehouse.ledgers
    )


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's consumer lag and whether the history it needs is still retained."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.compute_lag(warehouse.jobs, warehouse.records)


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's ledger with its checkpoint to find transactions it could apply twice or miss."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.audit_ledgers(warehouse.ledgers, warehouse.archive, warehouse.jobs)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that receive at least 0.2% of writes, using a single-pass sketch."""
    return find_hot_values(Warehouse(spark, data_dir).archive, "key").toDF(
        "id", "approx_changes", "total_changes"
    )


def approx_delta_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keys changed since each barrier and need rechecking, to size a promotion's key limit."""
    return traffic.count_changes_since_barriers(
        Warehouse(spark, data_dir).archive
    ).withColumnRenamed("key_count", "approx_keys")


def apply_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's median and tail latency from log append to destination commit."""
    warehouse = Warehouse(spark, data_dir)
    return traffic.compute_apply_latency(warehouse.ledgers, warehouse.archive)


def fit_scan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted chunk durations for job ``shadow``, using a model fitted on all other jobs."""
    warehouse = Warehouse(spark, data_dir)
    durations = stage(get_chunk_durations(warehouse.manifests, warehouse.scans))
    cost_model = ScanCost.fit(durations.filter("job_id != 'shadow'"))
    held_out = durations.filter("job_id = 'shadow'").drop("job_id", "finished_at")
    return held_out.withColumn(
        "predicted_seconds", cost_model.seconds(F.col("row_count"))
    )


def suggest_chunk_sizes(
    spark: SparkSession,
    data_dir: str,
    target_seconds: float = 1.0,
    recent_chunks: int | None = None,
    warm_up_chunks: int = 1,
) -> DataFrame:
    """Suggest a chunk size in rows for each job so that a scan takes about ``target_seconds``.

    Uses all timed chunks unless restricted by ``recent_chunks`` or ``warm_up_chunks``.
    """
    warehouse = Warehouse(spark, data_dir)
    durations = get_chunk_durations(warehouse.manifests, warehouse.scans)
    return suggest_chunk_rows(
        durations, target_seconds, 1, MAX_SCAN_ROWS, recent_chunks, warm_up_chunks
    )
