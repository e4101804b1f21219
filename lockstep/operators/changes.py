"""Operators for decoded changes: replay deduplication, compaction, row history and barriers.

A changes DataFrame has ``log_offset``, ``seq``, ``generation``, ``lsn``, ``xid``, ``op``, ``key``,
a ``row`` struct and the ``MARKER_COLUMNS``. Only ``(log_offset, seq)`` determines order. An LSN
only identifies a transaction: delivery is at-least-once, so a transaction can be replayed at any
later offset, and only its first delivery is applied.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.rules import first_matching_rule
from lockstep.model import MIN_KEY, Table
from lockstep.operators.ordered import Blocks, first_after, scan
from lockstep.operators.skew import salted_join
from lockstep.workspace import is_broadcastable, stage

MARKER_COLUMNS = (
    "marker_id",
    "marker_kind",
    "job_id",
    "attempt",
    "chunk_min",
    "chunk_max",
)
TRANSACTION_KEY_COLUMNS = ["generation", "lsn"]
IS_ROW_CHANGE = "key is not null and op in ('insert', 'update', 'delete')"
LOG_ORDER = "struct(log_offset, seq)"

_LSN_PREFIX_LENGTH = 10
_LSN_RANGES = 128


def to_keyed_rows(df: DataFrame, table: Table) -> DataFrame:
    """Extract ``key`` and nest the columns of ``table`` in a ``row`` struct to avoid name collisions."""
    other_columns = [column for column in df.columns if column not in table.names]
    return df.select(
        *other_columns,
        F.col(table.key).alias("key"),
        F.struct(*table.names).alias("row"),
    )


def summarize_transactions(changes: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return one row per transaction with its first and last delivery offsets and any ``extra_aggs``."""
    return changes.groupBy(*TRANSACTION_KEY_COLUMNS).agg(
        F.expr("min_by(xid, log_offset) as xid"),
        F.expr("min(log_offset) as log_offset"),
        F.expr("max(log_offset) as last_offset"),
        *(F.expr(f"{expr} as {name}") for name, expr in extra_aggs.items()),
    )


def find_replayed_transactions(
    transactions: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Stage the transactions from ``summarize_transactions`` that have a duplicate delivery.

    ``new_at`` is the offset of the delivery to apply, or null if the transaction is already in
    ``ledger``. Replays are usually few, so joining the changes to them needs no shuffle.
    """
    replays = transactions.filter("last_offset > log_offset").selectExpr(
        *TRANSACTION_KEY_COLUMNS, "log_offset as new_at"
    )
    if ledger is not None:
        if not is_broadcastable(ledger):
            ledger = ledger.filter(build_lsn_range_filter(transactions))
        applied = ledger.join(
            transactions, TRANSACTION_KEY_COLUMNS, "left_semi"
        ).selectExpr(*TRANSACTION_KEY_COLUMNS, "null")
        replays = (
            replays.union(applied)
            .groupBy(*TRANSACTION_KEY_COLUMNS)
            .agg(F.expr("if(count(*) = 1, max(new_at), null) as new_at"))
        )
    return stage(replays)


def build_lsn_range_filter(
    transactions: DataFrame, min_column: str = "lsn", max_column: str = "lsn"
) -> Column:
    """Build a range predicate covering every LSN in ``transactions``, for Parquet data skipping on a ledger.

    LSN strings have no meaningful sort order, but LSNs close in time share a prefix. They are grouped by
    the longest prefix that keeps the range count low, so a late replay gets its own narrow range. The
    predicate matches rows whose interval from ``min_column`` to ``max_column`` overlaps any range.
    """
    prefixes = transactions.selectExpr(
        "lsn", f"explode(sequence(0, {_LSN_PREFIX_LENGTH}, 2)) as width"
    )
    ranges = (
        prefixes.groupBy("width", F.expr("left(lsn, width)"))
        .agg(F.expr("min(lsn) as low"), F.expr("max(lsn) as high"))
        .orderBy("width")
        .take(_LSN_RANGES + 1)
    )
    truncated_width = ranges[-1].width if len(ranges) > _LSN_RANGES else None
    width = max(
        (row.width for row in ranges if row.width != truncated_width), default=0
    )
    predicates = (
        (F.col(max_column) >= row.low) & (F.col(min_column) <= row.high)
        for row in ranges
        if row.width == width
    )
    return reduce(operator.or_, predicates, F.lit(False))


def flag_new_changes(changes: DataFrame, replays: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true for changes in the first delivery of an unapplied transaction."""
    joined = salted_join(
        changes,
        replays.selectExpr("*", "true as repeats"),
        TRANSACTION_KEY_COLUMNS,
        ["log_offset", "seq"],
        "left",
    )
    return joined.selectExpr(
        *changes.columns, "repeats is null or log_offset <=> new_at as is_new"
    )


def filter_new_changes(changes: DataFrame, replays: DataFrame) -> DataFrame:
    return flag_new_changes(changes, replays).filter("is_new").drop("is_new")


def get_new_transactions(transactions: DataFrame, replays: DataFrame) -> DataFrame:
    """Return the transactions from ``summarize_transactions`` that still need to be added to the ledger."""
    return transactions.join(
        replays.filter("new_at is null"), TRANSACTION_KEY_COLUMNS, "left_anti"
    )


def drop_replays(changes: DataFrame) -> DataFrame:
    """Keep the first delivery of each transaction."""
    return filter_new_changes(
        changes, find_replayed_transactions(summarize_transactions(changes))
    )


def classify_deliveries(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per delivery, classified as ``new``, ``replay`` or already ``applied``."""
    deliveries = changes.groupBy("log_offset", *TRANSACTION_KEY_COLUMNS).agg(
        F.expr("count(distinct seq) as change_count"), F.expr("min(xid) as xid")
    )
    first_deliveries = (
        changes.groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(F.expr("min(log_offset) as first_offset"))
        .join(
            ledger.selectExpr(*TRANSACTION_KEY_COLUMNS, "true as in_ledger"),
            TRANSACTION_KEY_COLUMNS,
            "left",
        )
    )
    verdict = first_matching_rule(
        {"replay": "log_offset > first_offset", "applied": "in_ledger"}, otherwise="new"
    )
    return salted_join(
        deliveries,
        first_deliveries,
        TRANSACTION_KEY_COLUMNS,
        ["log_offset"],
        like=changes,
    ).selectExpr(
        "log_offset",
        *TRANSACTION_KEY_COLUMNS,
        "xid",
        "first_offset",
        "change_count",
        f"{verdict} as verdict",
    )


def get_latest_changes(
    changes: DataFrame, *group_columns: str, **extra_aggs: str
) -> DataFrame:
    """Return the latest row change per key and group, including deletes, with any ``extra_aggs``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return (
        changes.filter(IS_ROW_CHANGE)
        .groupBy("key", *group_columns)
        .agg(
            F.expr("max(struct(log_offset, seq, op, row)) as last"),
            *(F.expr(f"{expr} as {name}") for name, expr in extra_aggs.items()),
        )
        .select("key", *group_columns, "last.*", *extra_aggs)
    )


def deduplicate_row_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct row changes, selecting their log position, ``key`` and ``columns``."""
    return (
        changes.filter(IS_ROW_CHANGE)
        .select("log_offset", "seq", "key", *columns)
        .distinct()
    )


def count_changes_per_offset(changes: DataFrame) -> DataFrame:
    """Return the number of distinct row changes at each offset as ``count``."""
    return deduplicate_row_changes(changes).groupBy("log_offset").count()


def get_committed_writes(changes: DataFrame) -> DataFrame:
    """Return each transaction's ``last`` change to each key. Earlier changes were never visible."""
    return (
        changes.filter(IS_ROW_CHANGE)
        .groupBy("key", "log_offset")
        .agg(F.expr("max_by(struct(op, row), seq) as last"))
    )


def build_key_history_blocks(changes: DataFrame) -> Blocks:
    """Build blocks for an ordered scan of each key's changes, splitting the histories of hot keys."""
    return Blocks.of_hot_groups(changes.filter(IS_ROW_CHANGE), "log_offset", ["key"])


def build_row_versions(changes: DataFrame) -> DataFrame:
    """Return each committed row version with the offset range in which it was valid."""
    writes = get_committed_writes(changes)
    blocks = build_key_history_blocks(changes)
    return (
        scan(
            writes,
            "log_offset",
            within=["key"],
            blocks=blocks,
            to_offset=first_after("log_offset"),
        )
        .filter("last.op != 'delete'")
        .selectExpr("key", "log_offset as from_offset", "to_offset", "last.row")
    )


def find_keys_corrupted_by_replay(changes: DataFrame) -> DataFrame:
    """Find the keys that a consumer would corrupt by applying replays as new changes."""
    change_struct = "struct(log_offset, seq, lsn, op = 'delete' as deletes, row)"
    corruption_rules = {
        "revived_delete": "correct.deletes and not naive.deletes",
        "lost_row": "naive.deletes and not correct.deletes",
        "stale_overwrite": "not correct.deletes and correct.row != naive.row",
    }
    return (
        flag_new_changes(
            changes, find_replayed_transactions(summarize_transactions(changes))
        )
        .filter(IS_ROW_CHANGE)
        .groupBy("key")
        .agg(
            F.expr(f"max({change_struct}) filter (where is_new) as correct"),
            F.expr(f"max({change_struct}) as naive"),
        )
        .selectExpr(
            "key",
            f"{first_matching_rule(corruption_rules)} as harm",
            "correct.log_offset as right_offset",
            "naive.log_offset as naive_offset",
            "naive.lsn as replayed_lsn",
        )
        .filter("harm is not null")
    )


def get_barriers(changes: DataFrame) -> DataFrame:
    """Return one row per barrier, where ``gate`` is the offset immediately after its first delivery."""
    return (
        changes.filter("marker_kind = 'barrier'")
        .groupBy("marker_id")
        .agg(
            F.expr("min(struct(log_offset, seq, job_id, attempt, lsn)) as first"),
            F.expr("count(distinct log_offset) as deliveries"),
        )
        .selectExpr(
            "marker_id",
            "first.log_offset + 1 as gate",
            "first.job_id",
            "first.attempt",
            "first.lsn",
            "deliveries",
        )
    )


def find_fence_gates(
    changes: DataFrame, *fences: str, since: int = MIN_KEY
) -> list[int | None]:
    """Return each fence's first gate offset at or after ``since``, matching barriers by ``attempt`` prefix."""
    gate_exprs = [
        F.min(F.when(F.col("attempt").startswith(fence), F.expr("log_offset + 1")))
        for fence in fences
    ]
    return list(
        changes.filter(f"marker_kind = 'barrier' and log_offset + 1 >= {since}")
        .agg(*gate_exprs)
        .first()
    )


def start_gate(changes: DataFrame, job_id: str) -> int | None:
    """Return a new job's starting offset, which is the gate of its first barrier."""
    job_barriers = changes.filter("marker_kind = 'barrier'").filter(
        F.col("job_id") == job_id
    )
    return job_barriers.selectExpr("min(log_offset) + 1").first()[0]


def between(df: DataFrame, start: int, end: int | None) -> DataFrame:
    """Return the rows with offsets in ``[start, end)``, with no upper bound if ``end`` is None."""
    from_start = df.filter(f"log_offset >= {start}")
    return from_start if end is None else from_start.filter(f"log_offset < {end}")


def changed_keys(changes: DataFrame, start: int, end: int) -> DataFrame:
    """Return the keys written between two gate offsets, including replays to keep rechecks conservative."""
    return (
        between(changes, start, end)
        .filter("key is not null")
        .groupBy("key")
        .agg(
            F.expr("count(*) as change_count"), F.expr("max(log_offset) as last_offset")
        )
    )
