"""Reports across all replication jobs: restart eligibility, lag and promotion eligibility.

Each job needs a single range of log offsets, so jobs are joined to the log with the range
operators, which avoids a cross join of jobs and records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.rules import first_matching_rule
from lockstep.model import MAX_KEY, Source, Table
from lockstep.operators.catalog import with_column_positions
from lockstep.operators.changes import TRANSACTION_KEY_COLUMNS
from lockstep.operators.log import DecodedLog, check_source_identity
from lockstep.operators.manifests import IS_COMPLETED, NEXT_ATTEMPT, with_backfilled
from lockstep.operators.ordered import scan, sum_before
from lockstep.operators.ranges import join_ranges, sum_over_ranges
from lockstep.operators.skew import hint_job_join
from lockstep.workspace import stage

MAX_LAG = 10_000


def get_readable_jobs(jobs: DataFrame, oldest_offset: int) -> DataFrame:
    """Return the active jobs whose checkpoint is still within log retention."""
    return jobs.filter(f"active and next_offset >= {oldest_offset}")


def _join_pending_jobs(
    df: DataFrame, offset_col: str, jobs: DataFrame, end_offset: int | None = None
) -> DataFrame:
    """Join each row of ``df`` before ``end_offset`` to every job that has not read it yet."""
    job_ranges = jobs.selectExpr(
        "*", f"{MAX_KEY if end_offset is None else end_offset - 1}L as last_wanted"
    )
    return join_ranges(df, offset_col, job_ranges, "next_offset", "last_wanted").drop(
        "last_wanted"
    )


def slice_deliveries(
    deliveries: DataFrame, jobs: DataFrame, end_offset: int | None
) -> DataFrame:
    """Return each job's complete transactions that end between its checkpoint and ``end_offset`` (exclusive)."""
    return _join_pending_jobs(
        deliveries, "final_offset", jobs.select("job_id", "next_offset"), end_offset
    ).drop("next_offset")


def with_waiting_jobs(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``waiting_jobs``, the number of ``jobs`` that have not read each record yet."""
    checkpoints = jobs.selectExpr("next_offset as log_offset", "false as is_record")
    events = records.selectExpr("*", "true as is_record").unionByName(
        checkpoints, allowMissingColumns=True
    )
    running_counts = scan(
        events, "log_offset", "is_record", waiting_jobs=sum_before("int(not is_record)")
    )
    return running_counts.filter("is_record").drop("is_record")


def check_restart_eligibility(
    jobs: DataFrame,
    manifest: DataFrame,
    table: Table,
    source: Source,
    oldest_offset: int,
) -> DataFrame:
    """Report whether each stopped job can restart, and under which attempt. Does not modify any state."""
    progress = (
        manifest.join(
            hint_job_join(jobs.selectExpr("job_id", "attempt as current_attempt")),
            "job_id",
        )
        .groupBy("job_id")
        .agg(
            F.expr(
                f"count_if(attempt = current_attempt and not {IS_COMPLETED}) as unfinished"
            ),
            F.expr(f"max(chunk_max) filter (where {IS_COMPLETED}) as highest_done"),
        )
    )
    rules = {
        "schema_drift": f"schema_id != '{table.fingerprint}'",
        "source_changed": "system_id != source_system",
        "inactive": "not active",
        "history_lost": f"next_offset < {oldest_offset}",
        "discover": "not discovery_complete",
        "short_manifest": "unfinished = 0 and (highest_done is null or highest_done < upper_bound)",
        "resume": "unfinished = 0",
        "bad_attempt": f"{NEXT_ATTEMPT} is null",
    }
    return (
        jobs.join(progress, "job_id", "left")
        .fillna(0, ["unfinished"])
        .withColumn("source_system", F.lit(source.system_id))
        .selectExpr(
            "*", f"{first_matching_rule(rules, otherwise='new_attempt')} as verdict"
        )
        .selectExpr(
            *("job_id", "unfinished", "verdict"),
            f"case verdict when 'resume' then attempt when 'new_attempt' then {NEXT_ATTEMPT} end as next_attempt",
        )
    )


def compute_lag(jobs: DataFrame, records: DataFrame, limit: int = MAX_LAG) -> DataFrame:
    """Compute each job's lag and whether the records it needs are still retained."""
    earliest_offset, end_offset = records.selectExpr(
        "coalesce(min(log_offset), 0)", "coalesce(max(log_offset) + 1, 0)"
    ).first()
    job_ranges = jobs.selectExpr("job_id", "next_offset", f"{MAX_KEY} as last_wanted")
    offset_lag = f"{end_offset}L - least(next_offset, {end_offset}L)"
    return sum_over_ranges(
        records,
        "log_offset",
        job_ranges,
        "next_offset",
        "last_wanted",
        records_behind="1",
    ).selectExpr(
        "job_id",
        f"{earliest_offset}L as earliest_offset",
        f"{end_offset}L as end_offset",
        f"{offset_lag} as offset_lag",
        "records_behind",
        f"{offset_lag} > {limit} as over_limit",
        f"next_offset < {earliest_offset} as history_lost",
    )


def _find_first_fault_offsets(
    log: DecodedLog, table: Table, jobs: DataFrame
) -> DataFrame:
    """Return the offset of each job's first fault at or after its checkpoint, omitting jobs with no fault."""
    potential_faults = stage(log.hazards(log.changes(table)).distinct())
    job_identities = jobs.selectExpr(
        "job_id", "next_offset", "struct(system_id, generation, schema_id) as pinned"
    )
    identity_mismatch = check_source_identity(
        F.col("pinned.system_id"), F.col("pinned.generation"), F.col("pinned.schema_id")
    )
    return (
        _join_pending_jobs(potential_faults, "log_offset", job_identities)
        .filter(F.coalesce("rule", identity_mismatch).isNotNull())
        .groupBy("job_id")
        .agg(F.expr("min(log_offset) as stop_offset"))
    )


def compute_reachable_checkpoints(
    log: DecodedLog, table: Table, jobs: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Compute the checkpoint each job would reach in ``log`` and the offset of any fault that would stop it."""
    job_ranges = stage(
        jobs.join(
            _find_first_fault_offsets(log, table, jobs), "job_id", "left"
        ).selectExpr(
            "job_id",
            "next_offset",
            "stop_offset",
            f"coalesce(stop_offset - 1, {MAX_KEY}) as last_wanted",
        )
    )
    deliveries = log.deliveries.select("final_offset", *TRANSACTION_KEY_COLUMNS)
    progress = (
        join_ranges(
            deliveries, "final_offset", job_ranges, "next_offset", "last_wanted"
        )
        .groupBy("job_id", *TRANSACTION_KEY_COLUMNS)
        .agg(
            F.expr("min(final_offset) as first"),
            F.expr("max(final_offset) as last"),
            F.expr("count(*) as deliveries"),
        )
        .join(
            ledgers.selectExpr("job_id", *TRANSACTION_KEY_COLUMNS, "true as known"),
            ["job_id", *TRANSACTION_KEY_COLUMNS],
            "left",
        )
        .groupBy("job_id")
        .agg(
            F.expr("max(last) + 1 as reached"),
            F.expr("max_by(lsn, first) filter (where known is null) as last_lsn"),
            F.expr("count_if(known is null) as applied"),
            F.expr("sum(deliveries) as deliveries"),
        )
    )
    return job_ranges.join(progress, "job_id", "left").selectExpr(
        "job_id",
        "coalesce(reached, next_offset) as next_offset",
        "last_lsn",
        "coalesce(applied, 0) as applied_count",
        "coalesce(deliveries - applied, 0) as skipped_count",
        "stop_offset",
    )


def audit_ledgers(ledgers: DataFrame, changes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find transactions for which a job's ledger and checkpoint are inconsistent.

    An ``unrecorded`` transaction would be applied twice if redelivered. One recorded ``ahead``
    of the checkpoint would be skipped without ever being applied.
    """
    transactions = stage(
        changes.groupBy(*TRANSACTION_KEY_COLUMNS).agg(
            F.expr("min(log_offset) as first_offset")
        )
    )
    checkpoints = hint_job_join(jobs.select("job_id", "next_offset"))
    recorded = (
        ledgers.select("job_id", *TRANSACTION_KEY_COLUMNS)
        .join(transactions, TRANSACTION_KEY_COLUMNS)
        .join(checkpoints, "job_id")
    )
    job_ranges = recorded.groupBy("job_id").agg(
        F.expr("min(first_offset) as start"),
        F.expr("try_subtract(max(next_offset), 1) as end"),
    )
    expected = join_ranges(
        transactions, "first_offset", stage(job_ranges), "start", "end"
    )
    unrecorded = expected.join(
        ledgers, ["job_id", *TRANSACTION_KEY_COLUMNS], "left_anti"
    )
    columns = ["job_id", *TRANSACTION_KEY_COLUMNS, "first_offset"]
    return unrecorded.selectExpr(*columns, "'unrecorded' as finding").union(
        recorded.filter("first_offset >= next_offset").selectExpr(*columns, "'ahead'")
    )


def check_promotion_eligibility(
    jobs: DataFrame,
    manifest: DataFrame,
    catalog_columns: DataFrame,
    serving_job_id: str,
    oldest_offset: int,
) -> DataFrame:
    """Report whether each non-serving job is eligible to replace the serving job, without comparing rows.

    ``catalog_columns`` is the catalog of the schema that contains the jobs' destination tables.
    """
    jobs = stage(with_backfilled(jobs, manifest))
    is_serving = F.col("job_id") == serving_job_id
    serving_job = jobs.filter(is_serving)
    dest_columns = catalog_columns.join(
        hint_job_join(jobs.selectExpr("dest_table as table_name")),
        "table_name",
        "left_semi",
    )
    layouts = stage(
        with_column_positions(dest_columns).selectExpr(
            "table_name as dest_table", "column_no", "layout"
        )
    )
    serving_layout = layouts.join(serving_job, "dest_table", "left_semi").selectExpr(
        "column_no", "layout as wanted"
    )
    layout_comparison = (
        layouts.join(serving_layout, "column_no", "left")
        .groupBy("dest_table")
        .agg(
            F.expr("bool_and(layout <=> wanted) as alike"), F.expr("count(*) as width")
        )
    )
    rules = {
        "inactive": "not (active and serving.active)",
        "identity": "(system_id, generation, schema_id) != (serving.system_id, serving.generation, serving.schema_id)",
        "history_lost": f"least(next_offset, serving.next_offset) < {oldest_offset}",
        "not_backfilled": "not (backfilled and serving.backfilled)",
        "layout": "not (alike and width = serving_width) <=> true",
    }
    return (
        jobs.filter(~is_serving)
        .join(layout_comparison, "dest_table", "left")
        .withColumns(
            {
                "serving": serving_job.selectExpr("struct(*)").scalar(),
                "serving_width": serving_layout.selectExpr("count(*)").scalar(),
            }
        )
        .filter("serving is not null")
        .selectExpr(
            "job_id",
            f"{first_matching_rule(rules, otherwise='ready')} as verdict",
            "greatest(next_offset, serving.next_offset) as common_offset",
        )
    )
