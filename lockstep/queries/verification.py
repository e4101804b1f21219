"""Queries that verify replicas against their source, repair them and promote a rebuilt replica."""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import NotReady
from lockstep.operators import changes, compare
from lockstep.operators.log import ChangeLog
from lockstep.plans import phases, promote, verify
from lockstep.queries.warehouse import (
    ACCOUNT_COLUMNS,
    ACCOUNTS,
    Warehouse,
    empty_if_job_unavailable,
)
from lockstep.sources.aligned import AlignedTable, choose_num_buckets, compare_all
from lockstep.sources.replica import Replica
from lockstep.workspace import run_concurrently, empty, create_literal_table, stage

logger = getLogger(__name__)


def verify_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the ``widgets`` replica: row counts, first difference and an equality flag."""
    warehouse = Warehouse(spark, data_dir)
    return compare.summarize_diff(warehouse.widgets, warehouse.widgets_replica, "id")


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing, extra and changed row in the ``widgets`` replica, with the columns that differ."""
    warehouse = Warehouse(spark, data_dir)
    return compare.differences(
        warehouse.widgets, warehouse.widgets_replica, "id"
    ).selectExpr("key as id", "kind", "changed_columns")


def drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the differences in the ``widgets`` replica into key ranges to rescan."""
    warehouse = Warehouse(spark, data_dir)
    return compare.find_drift_ranges(warehouse.widgets, warehouse.widgets_replica, "id")


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the ``widgets`` replica, verify the result and return the applied changes."""
    warehouse = Warehouse(spark, data_dir)
    repaired = verify.repair(
        warehouse.widgets, warehouse.widgets_replica, "id", warehouse.output("repair")
    )
    return repaired.read("edits").select("op", "row.*")


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's row count with the source row count, as a cheap first check."""
    warehouse = Warehouse(spark, data_dir)
    return compare.compare_counts(
        warehouse.snapshot("validation"), warehouse.replicas, warehouse.jobs
    )


def verify_stored_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every snapshot and replica bucketed by key, then count each pair's differences without a shuffle."""
    warehouse = Warehouse(spark, data_dir)
    datasets = {"fence": warehouse.snapshots, "job_id": warehouse.replicas}
    num_buckets = choose_num_buckets(*datasets.values())
    aligned_tables = run_concurrently(
        spark,
        lambda name_col: AlignedTable.store_each(
            datasets[name_col], name_col, "id", warehouse.output("aligned"), num_buckets
        ),
        datasets,
    )
    return compare_all(spark, *aligned_tables).withColumnsRenamed(
        {"copy": "job_id", "source": "fence"}
    )


def verify_at_barrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row where ``live`` or ``shadow`` differs from the source at the validation barrier."""
    warehouse = Warehouse(spark, data_dir)
    log = ChangeLog(warehouse.records)
    [gate] = changes.find_fence_gates(log.barrier_markers, "validation")
    replicas = warehouse.known_replicas("live", "shadow", with_chunks=True)
    snapshot_df = warehouse.snapshot("validation")
    value_columns = [
        f"{side}.{column}"
        for side in ("source", "replica")
        for column in ("owner", "balance_cents")
    ]
    diff_dfs = (
        result.differences.select(F.lit(result.job_id), "key", "kind", *value_columns)
        for result in verify.verify_all_at_gate(replicas, log, gate, snapshot_df)
        if result.status == "different"
    )
    schema = """job_id string, id bigint, kind string, source_owner string, source_balance bigint,
        replica_owner string, replica_balance bigint"""
    return reduce(DataFrame.union, diff_dfs, empty(spark, schema))


def explain_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each difference in the stored ``live`` replica as drift or replication lag."""
    warehouse = Warehouse(spark, data_dir)
    diff_df = compare.differences(
        warehouse.snapshot("validation"), warehouse.rows_of("live"), "id"
    ).select("key", "kind")
    try:
        replica = warehouse.replica("live")
        log = ChangeLog(warehouse.records)
        pending_df = verify.get_pending_changes(
            replica, log, *changes.find_fence_gates(log.barrier_markers, "validation")
        )
    except NotReady as exc:
        logger.warning("no difference can be put down to lag: %s", exc)
        pending_df = empty(spark, "key bigint, op string")
    return verify.with_diff_causes(diff_df, pending_df).withColumnRenamed("key", "id")


def _get_changed_keys_between_fences(warehouse: Warehouse) -> DataFrame:
    log = ChangeLog(warehouse.records)
    start, end = changes.find_fence_gates(log.barrier_markers, *promote.FENCES)
    if start is None or end is None or end <= start:
        raise NotReady(
            f"the validation gate {start} and the promotion gate {end} enclose no stretch of the log"
        )
    return stage(
        changes.changed_keys(log.covering(start, end).changes(ACCOUNTS), start, end)
    )


@empty_if_job_unavailable("id bigint, change_count bigint, last_offset bigint")
def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys changed between the validation and promotion barriers."""
    keys_df = _get_changed_keys_between_fences(Warehouse(spark, data_dir))
    if (count := keys_df.count()) > promote.MAX_DELTA_KEYS:
        logger.warning(
            "%d changed keys exceed the promotion limit of %d",
            count,
            promote.MAX_DELTA_KEYS,
        )
    else:
        logger.info(
            "%d changed keys are within the promotion limit of %d",
            count,
            promote.MAX_DELTA_KEYS,
        )
    return keys_df.withColumnRenamed("key", "id")


@empty_if_job_unavailable(
    "id bigint, status string, source_balance bigint, replica_balance bigint"
)
def diff_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored ``shadow`` replica with the promotion snapshot on the keys changed between the barriers."""
    warehouse = Warehouse(spark, data_dir)
    aligned_df = compare.align_keys(
        warehouse.snapshot("promotion"),
        warehouse.rows_of("shadow"),
        _get_changed_keys_between_fences(warehouse),
        "id",
    )
    return aligned_df.selectExpr(
        "key as id",
        "coalesce(kind, 'equal') as status",
        "source.balance_cents as source_balance",
        "replica.balance_cents as replica_balance",
    )


@empty_if_job_unavailable(
    "id bigint, kind string, live_balance bigint, shadow_balance bigint, gate bigint"
)
def converge_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``live`` and ``shadow`` at the same log offset and return the rows that differ."""
    warehouse = Warehouse(spark, data_dir)
    stored_replicas = warehouse.replica("live"), warehouse.replica("shadow")
    live, shadow = promote.converge(*stored_replicas, ChangeLog(warehouse.records))
    return compare.differences(live.rows, shadow.rows, "id").selectExpr(
        "key as id",
        "case kind when 'missing' then 'live_only' when 'extra' then 'shadow_only' else kind end as kind",
        "source.balance_cents as live_balance",
        "replica.balance_cents as shadow_balance",
        f"bigint({max(replica.job.next_offset for replica in stored_replicas)}) as gate",
    )


def _load_log_and_fences(warehouse: Warehouse) -> tuple[ChangeLog, promote.Fences]:
    log = ChangeLog(warehouse.records)
    return log, promote.Fences.find(
        log, warehouse.snapshot("validation"), warehouse.snapshot("promotion")
    )


def promote_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt two independent promotions: ``shadow`` replacing ``live``, and ``live`` replacing ``shadow``."""
    warehouse = Warehouse(spark, data_dir)
    log, fences = _load_log_and_fences(warehouse)

    def attempt_promotion(job_ids: tuple[str, str]) -> dict:
        replicas = warehouse.known_replicas(*job_ids, with_chunks=True)
        if len(replicas) < len(job_ids):
            return asdict(promote.PromotionResult(job_ids[1], *fences.gates))
        return asdict(promote.promote(*replicas, log, fences))

    return create_literal_table(
        spark,
        run_concurrently(
            spark, attempt_promotion, [("live", "shadow"), ("shadow", "live")]
        ),
        """candidate string, validation_gate bigint, promotion_gate bigint,
        full_diffs bigint, delta_keys bigint, delta_diffs bigint, outcome string""",
    )


@empty_if_job_unavailable(
    "phase string, id bigint, status string, owner string, balance_cents bigint, promoted boolean"
)
def promote_in_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``shadow`` and promote it over ``live`` in separate runs; return the keys that decided the outcome."""
    warehouse = Warehouse(spark, data_dir)
    replicas = [
        warehouse.replica(job_id, with_chunks=True) for job_id in ("live", "shadow")
    ]
    fence = "validation"
    log = ChangeLog(warehouse.records)
    result = phases.validate(
        *replicas,
        log,
        warehouse.snapshot(fence),
        *changes.find_fence_gates(log.barrier_markers, fence),
    )

    replicas = [Replica.open(spark, replica.folder.path) for replica in replicas]
    [gate] = changes.find_fence_gates(log.barrier_markers, "promotion")
    if result.promotion.outcome == "validated":
        fence = "promotion"
        result = phases.finish(*replicas, log, warehouse.snapshot(fence), gate)
    else:
        # Report differences only if nothing else would have blocked the promotion.
        verify.read_to_gates(replicas, log, gate)
    return result.compared.selectExpr(
        f"'{fence}' as phase",
        "key as id",
        "coalesce(kind, 'equal') as status",
        "replica.owner",
        "replica.balance_cents",
        f"{result.promotion.outcome == 'promoted'} as promoted",
    )


@empty_if_job_unavailable(f"role string, {ACCOUNT_COLUMNS}")
def online_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut over from ``live`` to the rebuilt ``shadow``, resume replication and return the public and retired tables."""
    warehouse = Warehouse(spark, data_dir)
    serving_replica, _ = promote.resync(
        warehouse.replica("live"),
        warehouse.replica("shadow"),
        *_load_log_and_fences(warehouse),
    )
    dfs_by_role = {
        "public": serving_replica.rows,
        "retired": serving_replica.retired_rows,
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(role).alias("role"), "*")
            for role, df in dfs_by_role.items()
            if df is not None
        ),
    )
