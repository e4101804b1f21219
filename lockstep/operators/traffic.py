"""Write traffic metrics for sizing jobs and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.model import MAX_KEY
from lockstep.operators.changes import (
    IS_ROW_CHANGE,
    LOG_ORDER,
    TRANSACTION_KEY_COLUMNS,
    get_barriers,
    deduplicate_row_changes,
)
from lockstep.operators.ranges import sum_over_ranges
from lockstep.workspace import stage


def count_changes_since_barriers(changes: DataFrame) -> DataFrame:
    """For each named barrier, count the row changes and distinct keys written from its ``gate`` offset onward.

    A key has changed since a barrier if its latest change is at or after that offset. Counting each key
    at its latest offset therefore reduces all the distinct counts to one exact running sum.
    """
    barrier_ranges = (
        get_barriers(changes)
        .filter("marker_id is not null")
        .selectExpr("marker_id", "gate", f"{MAX_KEY} as log_end")
    )
    last_writes = (
        changes.filter(IS_ROW_CHANGE)
        .groupBy("key")
        .agg(F.expr("max(log_offset) as log_offset"))
    )
    counts_by_offset = (
        deduplicate_row_changes(changes)
        .selectExpr("log_offset", "1 as changes", "0 as keys")
        .union(last_writes.selectExpr("log_offset", "0", "1"))
        .groupBy("log_offset")
        .agg(F.expr("sum(changes) as changes"), F.expr("sum(keys) as keys"))
    )
    return sum_over_ranges(
        stage(counts_by_offset),
        "log_offset",
        barrier_ranges,
        "gate",
        "log_end",
        change_count="changes",
        key_count="keys",
    ).drop("log_end")


def compute_apply_latency(
    ledgers: DataFrame, changes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute each job's latency from a transaction's first append to its commit, in microseconds.

    The percentiles are observed latencies with a relative rank error of at most ``1 / accuracy``.
    """
    append_times = changes.groupBy(*TRANSACTION_KEY_COLUMNS).agg(
        F.expr(f"min_by(appended_at, {LOG_ORDER}) as appended_at")
    )
    return (
        ledgers.join(append_times, TRANSACTION_KEY_COLUMNS)
        .selectExpr(
            "job_id", "unix_micros(applied_at) - unix_micros(appended_at) as delay"
        )
        .groupBy("job_id")
        .agg(
            F.expr("count(*) as tx_count"),
            F.expr(
                f"percentile_approx(delay, array(0.5, 0.95, 0.99), {accuracy}) as p"
            ),
            F.expr("max(delay) as max_micros"),
        )
        .selectExpr(
            "job_id",
            "tx_count",
            "p[0] as p50_micros",
            "p[1] as p95_micros",
            "p[2] as p99_micros",
            "max_micros",
        )
    )
