"""Partition a sparse 64-bit key space into inclusive ranges and assign rows to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.canonical import render_text
from lockstep.functions.rules import find_bound_index
from lockstep.model import MIN_KEY, Table
from lockstep.operators.ordered import with_rank
from lockstep.operators.ranges import join_ranges, sum_over_ranges
from lockstep.operators.skew import build_partial_sketches, hint_job_join
from lockstep.workspace import empty, stage

RANGE_COLUMNS = ["chunk_min", "chunk_max"]

# Default chunk size, per-scan limits and estimated per-row overhead.
CHUNK_ROWS = 1_000
MAX_SCAN_ROWS = 1_000_000
MAX_SCAN_BYTES = 268_435_456
ROW_OVERHEAD_BYTES = 96

_SKETCH_SIZE = 16_384


def scan_range(df: DataFrame, key: str, low: int, high: int) -> DataFrame:
    """Return the rows with ``low <= key <= high``. The filter is pushed down to Parquet and JDBC scans."""
    return df.filter(F.col(key).between(low, high))


def key_pages(keys: DataFrame, size: int, within: Sequence[str] = ()) -> DataFrame:
    """Split each group's unique ``key`` values into pages of ``size``, in ascending order."""
    return (
        with_rank(keys.select(*within, "key"), "key", "rank", within)
        .groupBy(*within, F.expr(f"rank div {size} as page_no"))
        .agg(
            F.expr("min(key) as min_key"),
            F.expr("max(key) as max_key"),
            F.expr("count(*) as row_count"),
        )
    )


def pages_to_contiguous_ranges(pages: DataFrame, job_ranges: DataFrame) -> DataFrame:
    """Expand each job's pages into non-overlapping ranges covering ``first_key`` to ``upper_bound``.

    Keys inserted later must belong to a chunk, so each range starts immediately after the
    previous one. Any key space after the last page becomes an empty range ending at the bound.
    """
    next_starts = (
        pages.join(hint_job_join(job_ranges), "job_id")
        .filter("max_key < upper_bound")
        .selectExpr(
            *job_ranges.columns, "page_no + 1 as page_no", "max_key + 1 as chunk_min"
        )
    )
    return (
        next_starts.unionByName(
            job_ranges.selectExpr("*", "0L as page_no", "first_key as chunk_min")
        )
        .join(pages, ["job_id", "page_no"], "left")
        .selectExpr(
            *job_ranges.columns,
            "page_no as chunk_no",
            "chunk_min",
            "coalesce(max_key, upper_bound) as chunk_max",
            "coalesce(row_count, 0) as row_count",
            "min_key",
        )
    )


def discover_chunks(
    keys: DataFrame, jobs: DataFrame, size: int = CHUNK_ROWS
) -> DataFrame:
    """Return the pending chunks after the cursor of each job whose discovery is incomplete."""
    incomplete_jobs = jobs.filter(
        "not discovery_complete and (discovery_cursor is null or discovery_cursor < upper_bound)"
    )
    job_ranges = incomplete_jobs.selectExpr(
        "job_id",
        "attempt",
        f"coalesce(try_add(discovery_cursor, 1), {MIN_KEY}) as first_key",
        "upper_bound",
    )
    job_keys = stage(
        join_ranges(
            keys.select("key"), "key", job_ranges, "first_key", "upper_bound"
        ).select("job_id", "key")
    )
    return pages_to_contiguous_ranges(
        stage(key_pages(job_keys, size, ["job_id"])), job_ranges
    ).selectExpr(
        "job_id", "attempt", *RANGE_COLUMNS, "row_count", "'pending' as status"
    )


def plan_fixed_width_chunks(keys: DataFrame, width: int) -> DataFrame:
    """Return the non-empty ranges of ``width`` keys, starting at the minimum key, with their row counts."""
    min_key, max_key = keys.selectExpr(
        "coalesce(min(key), 0)", "coalesce(max(key), 0)"
    ).first()
    # Use modular arithmetic because subtracting two keys could overflow.
    return (
        keys.groupBy(
            F.expr(
                f"key - pmod(pmod(key, {width}) - {min_key % width}, {width}) as chunk_min"
            )
        )
        .agg(F.expr("count(*) as row_count"))
        .selectExpr(
            "chunk_min",
            f"least(try_add(chunk_min, {width - 1}), {max_key}) as chunk_max",
            "row_count",
        )
    )


def plan_balanced_chunks(keys: DataFrame, num_chunks: int) -> DataFrame:
    """Return ``num_chunks`` contiguous ranges of nearly equal row count, or one per key if there are fewer keys.

    Uses two scans and does not shuffle the keys. The first picks bounds with a KLL sketch, which unlike
    ``percentile_approx`` preserves 64-bit precision, and the second computes exact counts.
    Intended for up to a few hundred ranges; ``key_pages`` supports any number.
    """
    partial_sketches = build_partial_sketches(
        keys, f"kll_sketch_agg_bigint(key, {_SKETCH_SIZE})", top="max(key)"
    )
    merge_expr = f"kll_merge_agg_bigint(sketch, {_SKETCH_SIZE}) as sketch"
    sketch = stage(
        partial_sketches.selectExpr(
            merge_expr, "coalesce(sum(rows), 0) as n", "max(top) as top"
        )
    )
    total_rows, max_key = sketch.select("n", "top").first()
    if total_rows == 0:
        return empty(
            keys.sparkSession,
            "chunk_no int, chunk_min bigint, chunk_max bigint, row_count bigint",
        )
    num_chunks = min(num_chunks, total_rows)
    ranks = F.lit(
        [
            (i * total_rows // num_chunks - 0.5) / total_rows
            for i in range(1, num_chunks + 1)
        ]
    )
    quantiles = sketch.select(
        F.kll_sketch_get_quantile_bigint("sketch", ranks)
    ).first()[0]
    upper_bounds = sorted({*quantiles[:-1], max_key})
    lower_bounds = [MIN_KEY, *(bound + 1 for bound in upper_bounds[:-1])]
    return (
        keys.groupBy(F.expr(f"{find_bound_index('key', upper_bounds)} as chunk_no"))
        .agg(F.expr("max(key) as chunk_max"), F.expr("count(*) as row_count"))
        .select(
            "chunk_no",
            F.get(F.lit(lower_bounds), "chunk_no").alias("chunk_min"),
            "chunk_max",
            "row_count",
        )
    )


def scan_chunks(df: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join keyed rows to every chunk that contains their key, capped at the chunk's ``upper_bound``."""
    scan_ranges = chunks.selectExpr(
        "* except (upper_bound)", "least(chunk_max, upper_bound) as last_key"
    )
    return join_ranges(df, "key", scan_ranges, "chunk_min", "last_key").drop("last_key")


def estimate_row_bytes(table: Table) -> Column:
    """Estimate a row's scan size as a fixed overhead plus the text bytes of its non-integer columns."""
    text_exprs = (
        render_text(f"`{field.name}`", field.spark_type)
        for field in table.fields
        if not field.is_integer
    )
    return F.expr(
        " + ".join(
            [
                f"{ROW_OVERHEAD_BYTES}L",
                *(f"coalesce(octet_length({expr}), 0)" for expr in text_exprs),
            ]
        )
    )


def compute_row_sizes(df: DataFrame, table: Table) -> DataFrame:
    """Return each row's ``key`` and its estimated scan size as ``bytes``."""
    return df.select(
        F.col(table.key).alias("key"), estimate_row_bytes(table).alias("bytes")
    )


def compute_chunk_sizes(
    row_sizes: DataFrame,
    chunks: DataFrame,
    max_rows: int = MAX_SCAN_ROWS,
    max_bytes: int = MAX_SCAN_BYTES,
) -> DataFrame:
    """Compute the row count and byte size of each distinct range, flagging those over the scan limits."""
    chunk_sizes = sum_over_ranges(
        row_sizes,
        "key",
        chunks.select(*RANGE_COLUMNS).distinct(),
        *RANGE_COLUMNS,
        row_count="1",
        size_bytes="bytes",
    )
    return chunk_sizes.selectExpr(
        "*", f"row_count > {max_rows} or size_bytes > {max_bytes} as over_limit"
    )
