"""Hot key detection and joins that mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.workspace import input_bytes, parallelism, is_broadcastable

HOT_KEY_FRACTION = 0.002
MAX_PARTIAL_SKETCHES = 512
_MIN_HOT_KEY_FRACTION = 0.0001
_CONTROL_TABLE_BYTES = 1 << 20


def build_partial_sketches(
    frame: DataFrame, sketch_expr: str, **extra_aggregates: str
) -> DataFrame:
    """Aggregate ``frame`` into at most ``MAX_PARTIAL_SKETCHES`` rows of ``sketch``, ``rows`` and ``extra_aggregates``.

    Each row merges the sketches of a subset of the input partitions, so no task has to read them all.
    """
    bucketed = frame.withColumn("_way", F.spark_partition_id() % MAX_PARTIAL_SKETCHES)
    aggregates = {"sketch": sketch_expr, "rows": "count(*)", **extra_aggregates}
    return bucketed.groupBy("_way").agg(
        *(F.expr(f"{expr} as {name}") for name, expr in aggregates.items())
    )


def find_hot_values(
    frame: DataFrame, value_expr: str, min_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Find every value in at least ``min_fraction`` of the non-null rows, and none below half that fraction.

    Returns ``value``, its approximate row count ``estimate`` and the exact ``total``. Uses a single pass with
    a frequent-items sketch, so raw values are not shuffled and there are at most ``2 / min_fraction`` results.
    The sketch is sized to keep the error below ``min_fraction / 8``.
    """
    max_items_tracked = math.ceil(28 / min_fraction)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_fraction)})"
    return (
        build_partial_sketches(
            frame.filter(f"{value_expr} is not null"),
            f"approx_top_k_accumulate({value_expr}, {max_items_tracked})",
        )
        # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to combine.
        .groupBy(F.lit(True))
        .agg(F.expr(f"{top_k_expr} as top"), F.expr("sum(rows) as total"))
        .selectExpr("inline(top) as (value, estimate)", "total")
        .filter(f"estimate >= {0.75 * min_fraction} * total")
    )


def build_hot_key_condition(frame: DataFrame, columns: Sequence[str]) -> str | None:
    """Return a SQL condition matching the keys frequent enough to skew a task, or None if there are none."""
    hash_expr = f"xxhash64({', '.join(columns)})"
    min_fraction = max(0.25 / parallelism(frame.sparkSession), _MIN_HOT_KEY_FRACTION)
    hot_key_hashes = [
        str(row.value)
        for row in find_hot_values(frame, hash_expr, min_fraction).collect()
    ]
    return f"{hash_expr} in ({', '.join(hot_key_hashes)})" if hot_key_hashes else None


def hint_job_join(frame: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Prepare a table with one row per job for a join that may be skewed toward a single job.

    The table is broadcast if ``jobs``, which bounds its row count, is at most 1 MiB.
    Otherwise it is shuffled, and adaptive query execution splits the skewed partitions.
    """
    return (
        F.broadcast(frame)
        if input_bytes(frame if jobs is None else jobs) <= _CONTROL_TABLE_BYTES
        else frame
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join, where ``left`` may be skewed on ``join_keys`` and ``right`` is not.

    Rows with a hot key are distributed across all tasks by a hash of ``spread_by``, and only the matching
    rows of ``right`` are replicated. Salting is skipped if either side is small enough to broadcast.
    ``like`` is a cheaper table to use in place of ``left`` for hot key detection.
    """
    skew_source = left if like is None else like
    hot_key_condition = (
        None
        if is_broadcastable(right) or is_broadcastable(skew_source)
        else build_hot_key_condition(skew_source, join_keys)
    )
    if hot_key_condition is None:
        return left.join(right, list(join_keys), how)
    salt_count_expr = f"if({hot_key_condition}, {parallelism(left.sparkSession)}, 1)"
    salted_left = left.withColumn(
        "_salt", F.expr(f"pmod(hash({', '.join(spread_by)}), {salt_count_expr})")
    )
    replicated_right = right.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count_expr} - 1))")
    )
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")
