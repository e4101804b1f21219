"""Admission control: process a backlog of any size in steps bounded by record count and bytes.

Spark rate-limits a file stream by whole files, but a file may contain any part of the log. This module
limits each step to a range of positions instead, ranking only the positions to find step boundaries.
Each pass over the backlog then stages the rows for a batch of steps, partitioned by step. A step
therefore reads only its own rows regardless of source order, and neither the staged data nor the
latency of the first step grows with the backlog.

Log records range from a few hundred bytes to a megabyte, so record count is a poor measure of a step's
cost. With a byte limit, a step also ends wherever the backlog's cumulative size reaches a multiple of
the limit. A step thus exceeds the limit by less than its last record, and records of any size are admitted.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.rules import find_bound_index
from lockstep.model import MIN_KEY
from lockstep.operators.ordered import scan, sum_before, with_rank
from lockstep.workspace import scratch_path, scratch_scope, stage

RECORDS_PER_STEP = 1_000_000
STEPS_PER_PASS = 32
MAX_PLANNED_STEPS = 4_096

# SQL expression for the size of a log record in bytes.
RECORD_BYTES_EXPR = "coalesce(octet_length(record_value), 0)"

_STEP_COLUMN = "step-no"

# Called with a step's rows and their last position (None if empty). The rows are only valid until it returns.
StepHandler = Callable[[DataFrame, int | None], None]


def admit_in_single_step(
    spark: SparkSession, backlog: DataFrame, position: str, take: StepHandler
) -> None:
    """Pass ``backlog`` to ``take`` as one step. The source is read once; the step's repeated scans use a staged copy."""
    with scratch_scope(spark):
        rows = _stage_in_session(spark, backlog)
        take(rows, rows.selectExpr(f"max({position})").first()[0])


def admit_in_steps(
    spark: SparkSession,
    backlog: DataFrame,
    position: str,
    take: StepHandler,
    size: int,
    first_new: int = MIN_KEY,
    max_bytes: int | None = None,
) -> None:
    """Pass ``backlog`` to ``take`` in order, ``size`` positions at a time. Rows with the same position stay together.

    Rows before ``first_new`` only provide context. They are included in the first step and do not count toward its limits.
    ``max_bytes`` applies only to a backlog of log records.
    """
    is_new = f"{position} >= {first_new}"
    byte_limit_expr = (
        f"sum({RECORD_BYTES_EXPR}) filter (where {is_new}) > {max_bytes}"
        if max_bytes
        else "false"
    )
    new_count, last_position, exceeds_max_bytes = backlog.selectExpr(
        f"count_if({is_new})", f"max({position})", byte_limit_expr
    ).first()
    with scratch_scope(spark):
        if new_count <= size and not exceeds_max_bytes:
            return take(_stage_in_session(spark, backlog), last_position)
        steps = stage(
            step_ends(spark, backlog.filter(is_new), position, size, max_bytes)
        )
        start = MIN_KEY
        for step_numbers in batched(range(steps.count()), STEPS_PER_PASS):
            last_positions = sorted(
                step.last
                for step in steps.filter(
                    F.col("step_no").between(step_numbers[0], step_numbers[-1])
                ).collect()
            )
            _admit_pass(
                spark,
                backlog.filter(f"{position} between {start} and {last_positions[-1]}"),
                position,
                take,
                last_positions,
            )
            start = last_positions[-1] + 1


def step_ends(
    spark: SparkSession,
    rows: DataFrame,
    position: str,
    size: int,
    max_bytes: int | None,
) -> DataFrame:
    """Return each step's ``step_no`` and ``first`` and ``last`` positions. Only positions and sizes are shuffled."""
    boundary_aggs = F.min(position).alias("first"), F.max(position).alias("last")
    if not max_bytes:
        ranked = with_rank(
            _stage_in_session(spark, rows.select(position).distinct()), position, "rank"
        )
        return ranked.groupBy(F.expr(f"rank div {size} as step_no")).agg(*boundary_aggs)
    bytes_per_position = _stage_in_session(
        spark, rows.groupBy(position).agg(F.expr(f"sum({RECORD_BYTES_EXPR}) as bytes"))
    )
    running_totals = scan(
        bytes_per_position,
        position,
        rank=sum_before("1"),
        bytes_before=sum_before("bytes"),
    )
    steps = running_totals.groupBy(
        F.expr(f"rank div {size}"), F.expr(f"bytes_before div {max_bytes}")
    ).agg(*boundary_aggs)
    return with_rank(stage(steps.select("first", "last")), "last", "step_no")


def plan_step_boundaries(
    records: DataFrame, position: str, size: int, max_bytes: int
) -> list[int]:
    """Return the start position of each step after the first, for up to ``MAX_PLANNED_STEPS`` steps."""
    steps = step_ends(records.sparkSession, records, position, size, max_bytes)
    return sorted(
        step.first
        for step in steps.filter(
            F.col("step_no").between(1, MAX_PLANNED_STEPS)
        ).collect()
    )


def _admit_pass(
    spark: SparkSession,
    rows: DataFrame,
    position: str,
    take: StepHandler,
    lasts: list[int],
) -> None:
    with scratch_scope(spark):
        path = scratch_path(spark)
        rows.withColumn(
            _STEP_COLUMN, F.expr(find_bound_index(position, lasts))
        ).write.partitionBy(_STEP_COLUMN).parquet(path)
        for step_no, last_position in enumerate(lasts):
            take(
                spark.read.schema(rows.schema).parquet(
                    f"{path}/{_STEP_COLUMN}={step_no}"
                ),
                last_position,
            )


def _stage_in_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and read them back through ``spark``, since a micro-batch belongs to a separate session."""
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
