"""Primary key validation for file-based tables, which do not enforce constraints as a database does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import KeyViolation


def upper_bound(key: str) -> str:
    """Build SQL for the maximum key, or 0 for an empty table. Larger keys come from the log, not the backfill."""
    return f"coalesce(max({key}), 0)"


def profile_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with exact null and duplicate key counts. ``is_keyed`` is true if both are zero."""
    return (
        df.groupBy(F.col(key).alias("key"))
        .agg(F.expr("count(*) as copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) as row_count",
            "coalesce(sum(copies) filter (where key is null), 0) as null_keys",
            "count_if(key is not null and copies > 1) as repeated_keys",
            "coalesce(sum(copies - 1) filter (where key is not null), 0) as surplus_rows",
            f"{upper_bound('key')} as upper_bound",
        )
        .selectExpr("*", "null_keys = 0 and repeated_keys = 0 as is_keyed")
    )


def require_primary_key(df: DataFrame, key: str) -> None:
    profile = profile_keys(df, key).first()
    if not profile.is_keyed:
        raise KeyViolation(
            f"{key} has {profile.null_keys} nulls and {profile.repeated_keys} repeated values"
        )
