"""Exact comparison of a keyed table with its replica.

Values are compared directly, without checksums. Equality is null-safe, NaN equals NaN, and text and bytes
must match exactly. Both tables need a primary key; ``keys.require_primary_key`` validates this for files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from lockstep.errors import SchemaMismatch
from lockstep.functions.rules import first_matching_rule
from lockstep.operators.lookup import IndexedTable, KeySet, fetch
from lockstep.operators.ordered import last_before, scan
from lockstep.workspace import stage

DIFF_KINDS = ("missing", "extra", "changed")


def require_same_schema(source: DataFrame, replica: DataFrame) -> None:
    """Raise if column names, order, types or precision differ. Ignore nullability, which files do not preserve."""
    if source.dtypes != replica.dtypes:
        raise SchemaMismatch(
            f"{source.schema.simpleString()} is not {replica.schema.simpleString()}"
        )


def _cells_differ(column: StructField) -> str:
    left = f"source.`{column.name}`"
    right = f"replica.`{column.name}`"
    if isinstance(column.dataType, FloatType | DoubleType):
        # Spark treats -0.0 and 0.0 as equal, but they are different stored values.
        return f"(not {left} <=> {right} or {left} <=> 0 and string({left}) != string({right}))"
    return f"(not {left} <=> {right})"


def align(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Full outer join the tables on ``key``, returning their rows as ``source`` and ``replica`` structs.

    ``kind`` is one of ``DIFF_KINDS``, or null for equal rows. ``changed_columns`` lists the columns
    that differ in a changed row.
    """
    require_same_schema(source, replica)
    diff_conditions = {column.name: _cells_differ(column) for column in source.schema}
    rules = {
        "missing": "replica is null",
        "extra": "source is null",
        "changed": " or ".join(diff_conditions.values()),
    }
    changed_columns = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in diff_conditions.items()
    )
    return (
        source.selectExpr(f"`{key}` as key", "struct(*) as source")
        .join(
            replica.selectExpr(f"`{key}` as key", "struct(*) as replica"), "key", "full"
        )
        .selectExpr("*", f"{first_matching_rule(rules)} as kind")
        .selectExpr(
            "*",
            f"if(kind = 'changed', concat_ws(',', {changed_columns}), null) as changed_columns",
        )
    )


def differences(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return the rows from ``align`` that are missing, extra or changed."""
    return align(source, replica, key).filter("kind is not null")


def align_keys(
    source: DataFrame | IndexedTable,
    replica: DataFrame | IndexedTable,
    keys: DataFrame,
    key: str,
) -> DataFrame:
    """Fetch and ``align`` the rows for the distinct ``keys.key`` values. Keys absent from both tables count as equal."""
    key_set = KeySet.of(keys)
    return key_set.table.join(
        align(fetch(source, key, key_set), fetch(replica, key, key_set), key),
        "key",
        "left",
    )


def count_diff_kinds(aligned: DataFrame) -> DataFrame:
    """Aggregate ``align`` output into one row of equal, missing, extra and changed counts and the first differing key."""
    count_exprs = (f"count_if(kind = '{kind}') as {kind}_count" for kind in DIFF_KINDS)
    return aligned.selectExpr(
        "count_if(kind is null) as equal_count",
        *count_exprs,
        "min(key) filter (where kind is not null) as first_id",
    )


def summarize_diff(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return one row with both row counts, the first difference by key and the number of equal rows before it."""
    summary = stage(
        align(source, replica, key).selectExpr(
            "count(source) as source_count",
            "count(replica) as replica_count",
            "min(key) filter (where kind is not null) as first_id",
            "min_by(kind, key) filter (where kind is not null) as first_kind",
        )
    )
    stats = summary.first()
    equal_count = (
        stats.source_count
        if stats.first_id is None
        else source.filter(F.col(key) < stats.first_id).count()
    )
    return summary.selectExpr(
        "*", f"{equal_count}L as equal_rows_before", "first_id is null as is_equal"
    )


def find_drift_ranges(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return the fewest key ranges to rescan that cover all differing rows and no equal rows."""
    diff_kinds = stage(align(source, replica, key).select("key", "kind"))
    return (
        scan(diff_kinds, "key", last_equal=last_before("if(kind is null, key, null)"))
        .filter("kind is not null")
        .groupBy("last_equal")
        .agg(
            F.expr("min(key) as min_id"),
            F.expr("max(key) as max_id"),
            *(
                F.expr(f"count_if(kind = '{kind}') as {kind}_count")
                for kind in DIFF_KINDS
            ),
        )
        .drop("last_equal")
    )


def compute_repair_edits(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return the minimal ``(key, op, row)`` edits that make ``replica`` equal to ``source``."""
    return differences(source, replica, key).selectExpr(
        "key",
        "case kind when 'missing' then 'insert' when 'extra' then 'delete' else 'update' end as op",
        "coalesce(source, replica) as row",
    )


def compare_counts(
    source: DataFrame, replicas: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Compare each job's row count with the source's. This is cheap, but equal counts do not imply equal data."""
    replica_counts = replicas.groupBy("job_id").agg(F.expr("count(*) as stored"))
    return (
        jobs.join(replica_counts, "job_id", "left")
        .selectExpr(
            "job_id",
            f"{source.count()}L as source_count",
            "coalesce(stored, 0) as replica_count",
        )
        .selectExpr(
            "*",
            "replica_count - source_count as difference",
            "replica_count = source_count as counts_equal",
        )
    )
