"""A cost model for chunk scans, fitted on completed backfills.

Each chunk has a fixed overhead for its markers and commit, plus a cost per row. The model is a
linear regression, which Spark fits in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.operators.manifests import IS_COMPLETED
from lockstep.operators.windows import IN_RANGE, WINDOW_KEY_COLUMNS


def get_chunk_durations(manifest: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the completed, non-empty chunks with their ``row_count`` and duration in ``seconds``."""
    row_counts = (
        scans.filter(IN_RANGE)
        .groupBy(*WINDOW_KEY_COLUMNS)
        .agg(F.expr("count(distinct key) as row_count"))
    )
    return (
        manifest.filter(f"{IS_COMPLETED} and updated_at > lease_start")
        .join(row_counts, WINDOW_KEY_COLUMNS)
        .selectExpr(
            *WINDOW_KEY_COLUMNS,
            "row_count",
            "(unix_micros(updated_at) - unix_micros(lease_start)) / 1e6 as seconds",
            "updated_at as finished_at",
        )
    )


@dataclass(frozen=True)
class ScanCost:
    """Scan cost in seconds per chunk and per row. Both are None if there was no training data."""

    per_chunk: float | None
    per_row: float | None

    @classmethod
    def fit(cls, examples: DataFrame) -> ScanCost:
        """Fit least squares to ``get_chunk_durations`` output, or use the mean duration if all row counts are equal."""
        return cls(
            *examples.selectExpr(
                "coalesce(regr_intercept(seconds, row_count), avg(seconds))",
                "coalesce(regr_slope(seconds, row_count), 0 * avg(seconds))",
            ).first()
        )

    def seconds(self, row_count: Column) -> Column:
        return (
            F.lit(self.per_chunk).cast("double")
            + F.lit(self.per_row).cast("double") * row_count
        )


def suggest_chunk_rows(
    examples: DataFrame,
    target_seconds: float,
    smallest: int,
    largest: int,
    recent_chunks: int | None = None,
    warm_up_chunks: int = 1,
) -> DataFrame:
    """Suggest a chunk size per job that would take ``target_seconds``, based on ``get_chunk_durations`` output.

    Uses medians for robustness to outliers, and at most halves or doubles the size. All chunks are used
    by default. Set ``recent_chunks`` to track the current load using only that many of the latest chunks,
    and ``warm_up_chunks`` to keep the size unchanged until that many have been measured.
    """
    if recent_chunks is not None:
        recency_rank = "row_number() over (partition by job_id order by finished_at desc, attempt, chunk_min, chunk_max)"
        examples = examples.selectExpr("*", f"{recency_rank} as recency").filter(
            f"recency <= {recent_chunks}"
        )
    scale_factor = f"if(chunks < {warm_up_chunks}, 1, least(2, greatest(0.5, double({target_seconds}) / median_seconds)))"
    return (
        examples.groupBy("job_id")
        .agg(
            F.expr("count(*) as chunks"),
            F.expr("median(row_count) as median_rows"),
            F.expr("median(seconds) as median_seconds"),
        )
        .selectExpr(
            "*",
            f"least({largest}, greatest({smallest}, floor(median_rows * {scale_factor}))) as suggested_rows",
        )
    )
