"""Greedy, in-order packing of each transaction's changes into fragments of bounded size.

Each fragment boundary depends on the previous one, so dividing a running total by the budget
would give different boundaries. A typical transaction is packed with one fold over its change sizes.
In a longer one, each change gets a pointer (``hop``) to the next fragment start, assuming a fragment
starts at that change. The actual boundaries form the pointer chain from the first change, which pointer
doubling resolves in a logarithmic number of joins. No single task ever holds a whole long transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.ordered import first_after, scan, sum_before
from lockstep.workspace import rows_per_block, stage


def pack(
    changes: DataFrame, transaction_key: str, max_changes: int = 2**30
) -> DataFrame:
    """Add a zero-based ``fragment_index`` within each transaction.

    ``changes`` must have ``seq`` (0, 1, 2, ... per transaction), ``total_count``, a positive
    ``size_bytes`` and the transaction's ``budget``. A fragment holds at most ``max_changes`` changes,
    and a change that exceeds the budget gets its own fragment.
    """
    sizes = changes.selectExpr(
        transaction_key,
        "seq",
        "total_count",
        "least(size_bytes, budget) as size_bytes",
        "budget",
    )
    is_long = f"total_count > {rows_per_block(changes.sparkSession)}"
    fragment_ranges = _fragment_by_folding(
        sizes.filter(f"not {is_long}"), transaction_key, max_changes
    )
    if sizes.filter(is_long).count():
        fragment_ranges = fragment_ranges.unionByName(
            _fragment_by_pointer_doubling(
                sizes.filter(is_long), transaction_key, max_changes
            )
        )
    assignments = fragment_ranges.filter("fragment_index > 0").selectExpr(
        transaction_key, "fragment_index", "explode(sequence(seq, last_seq)) as seq"
    )
    return changes.join(stage(assignments), [transaction_key, "seq"], "left").fillna(
        0, ["fragment_index"]
    )


def _fragment_by_folding(
    sizes: DataFrame, transaction_key: str, max_changes: int
) -> DataFrame:
    """Return each fragment's first and last ``seq`` for transactions whose sizes fit in one row."""
    starts_expr = f"""aggregate(
        sort_array(changes),
        struct(0L as used, array(0) as starts),
        (open, change) -> if(
            open.used + change.size_bytes <= budget and change.seq - element_at(open.starts, -1) < {max_changes},
            struct(open.used + change.size_bytes as used, open.starts as starts),
            struct(bigint(change.size_bytes) as used, array_append(open.starts, change.seq) as starts)),
        packed -> packed.starts)"""
    return (
        sizes.filter("total_count > 1")
        .groupBy(transaction_key, "total_count", "budget")
        .agg(
            F.expr("collect_list(struct(seq, size_bytes)) as changes"),
            F.expr("sum(size_bytes) as total"),
        )
        .filter(f"total > budget or total_count > {max_changes}")
        .selectExpr(transaction_key, "total_count", f"{starts_expr} as starts")
        .selectExpr("*", "posexplode_outer(starts) as (fragment_index, seq)")
        .selectExpr(
            transaction_key,
            "fragment_index",
            "seq",
            "coalesce(get(starts, fragment_index + 1), total_count) - 1 as last_seq",
        )
    )


def _fragment_by_pointer_doubling(
    sizes: DataFrame, transaction_key: str, max_changes: int
) -> DataFrame:
    """Return each fragment's first and last ``seq`` for transactions of any length.

    Any two adjacent fragments together exceed the byte or count limit, which bounds the number of splits.
    """
    split_bound = F.expr(
        f"2 * sum(size_bytes) div min(budget) + count(*) div {max_changes} as cuts"
    )
    max_splits = (
        sizes.groupBy(transaction_key)
        .agg(split_bound)
        .selectExpr("max(cuts)")
        .first()[0]
    )
    hops = _compute_initial_hops(sizes, transaction_key, max_changes)
    for iteration in range(max_splits.bit_length()):
        hops = _double_hops(stage(hops), transaction_key, stride=2**iteration)
    return hops.filter("fragment_index is not null").select(
        transaction_key, "fragment_index", "seq", "last_seq"
    )


def _compute_initial_hops(
    sizes: DataFrame, transaction_key: str, max_changes: int
) -> DataFrame:
    """For each change, find the first later change that would not fit in a fragment starting there."""
    byte_offsets = scan(
        sizes, "seq", within=[transaction_key], start=sum_before("size_bytes")
    )
    events = byte_offsets.selectExpr(
        transaction_key,
        "seq",
        "total_count",
        "stack(2, start + size_bytes, false, start + budget, true) as (byte, is_limit)",
    )
    events_with_hops = scan(
        stage(events),
        "byte",
        "is_limit",
        within=[transaction_key],
        hop=first_after("if(is_limit, null, seq)"),
    )
    hop_expr = (
        f"least(hop, if(total_count - seq > {max_changes}, seq + {max_changes}, null))"
    )
    return events_with_hops.filter("is_limit").selectExpr(
        transaction_key,
        "seq",
        f"{hop_expr} as hop",
        f"coalesce({hop_expr}, total_count) - 1 as last_seq",
        "if(seq = 0, 0, null) as fragment_index",
    )


def _double_hops(hops: DataFrame, transaction_key: str, stride: int) -> DataFrame:
    """Double both the hop length and the number of known fragment starts, from ``stride`` to ``2 * stride``."""
    next_hops = hops.selectExpr(transaction_key, "seq as via", "hop as next_hop")
    new_starts = hops.filter(
        "fragment_index is not null and hop is not null"
    ).selectExpr(
        transaction_key, "hop as seq", f"fragment_index + {stride} as reached_index"
    )
    # Join changes without a hop to themselves to avoid null-key skew at the end of a transaction.
    return (
        hops.selectExpr("*", "coalesce(hop, seq) as via")
        .join(next_hops, [transaction_key, "via"])
        .join(new_starts, [transaction_key, "seq"], "left")
        .selectExpr(
            transaction_key,
            "seq",
            "next_hop as hop",
            "last_seq",
            "coalesce(fragment_index, reached_index) as fragment_index",
        )
    )


def summarize_fragments(
    packed_changes: DataFrame, *keys: str, **extra_aggregates: str
) -> DataFrame:
    """Return one row per fragment of each transaction identified by ``keys``, with any SQL ``extra_aggregates``."""
    return packed_changes.groupBy(*keys, "total_count", "fragment_index").agg(
        F.expr("int(count(*)) as change_count"),
        F.expr("max(seq) + 1 = total_count as is_final"),
        *(F.expr(f"{expr} as {name}") for name, expr in extra_aggregates.items()),
    )
