"""Group log records into transactions using only their headers.

A *run* starts at a valid record with fragment index 0 and continues through consecutive offsets
up to a final fragment, as long as each record has the same source and total and the next index.
A complete run whose change counts sum to the total is a *delivery*. A producer that crashes
leaves an unfinished run and resends the transaction, which is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lockstep.functions.rules import first_matching_rule
from lockstep.model import MIN_KEY
from lockstep.operators.ordered import (
    Blocks,
    first_after,
    last_before,
    scan,
    sum_before,
)

SOURCE_COLUMNS = ("system_id", "generation", "lsn", "xid")
RUNS_SCHEMA = """log_offset bigint, lsn string, fragment_index bigint, first_offset bigint, final_offset bigint,
    first_seq bigint, finding string"""

# True for a record that is a complete delivery on its own; null for an invalid record.
IS_SINGLE_FRAGMENT = "(fragment_index = 0 and is_final and change_count = total_count)"


def find_run_start(records: DataFrame, offset: int) -> int:
    """Return the offset to decode from so that results from ``offset`` onward match a full log decode.

    This is the first fragment of the run containing the last record before ``offset``.
    """
    previous_record = (
        records.select("log_offset")
        .filter(f"log_offset < {offset}")
        .orderBy("log_offset", ascending=False)
        .first()
    )
    if previous_record is None:
        return offset
    previous_offset = previous_record.log_offset
    fragment_index_df = records.filter(f"log_offset = {previous_offset}").selectExpr(
        "greatest(from_json(record_value, 'FragmentIndex bigint').FragmentIndex, 0)"
    )
    return max(previous_offset - fragment_index_df.collect()[0][0], MIN_KEY)


def trace_runs(envelopes: DataFrame, blocks: Blocks) -> DataFrame:
    """Return the records that have a ``finding`` or belong to a multi-fragment delivery.

    Each delivered fragment includes the delivery's ``first_offset`` and ``final_offset``, and
    ``first_seq``, the position of its first change within the delivery.
    """
    headers = envelopes.select(
        "log_offset",
        "version",
        *SOURCE_COLUMNS,
        "fragment_index",
        "is_final",
        "change_count",
        "total_count",
    )
    headers = blocks.assign(headers, "log_offset")
    single_or_invalid = headers.filter(f"{IS_SINGLE_FRAGMENT} is not false")
    annotated_headers = _assign_fragments_to_deliveries(
        headers.filter(f"not {IS_SINGLE_FRAGMENT}"), blocks
    ).unionByName(single_or_invalid, allowMissingColumns=True)
    return (
        _with_findings(annotated_headers, blocks)
        .filter("finding is not null or final_offset is not null")
        .select(
            "log_offset",
            "lsn",
            "fragment_index",
            "first_offset",
            "final_offset",
            "first_seq",
            "finding",
        )
    )


def _assign_fragments_to_deliveries(fragments: DataFrame, blocks: Blocks) -> DataFrame:
    """Add each fragment's position in its delivery, or a ``flaw`` explaining why its run is not a delivery.

    All records in a run share the same ``offset - index``. Within that group, the run is the
    contiguous sequence of indexes from 0 up to the first final fragment.
    """
    run_keys = ["first_offset", *SOURCE_COLUMNS, "total_count"]
    with_counts = scan(
        fragments.selectExpr(
            "*",
            f"coalesce(try_subtract(log_offset, fragment_index), {MIN_KEY}) as first_offset",
        ),
        "log_offset",
        within=run_keys,
        blocks=blocks,
        earlier=sum_before("1"),
        earlier_finals=sum_before("int(is_final)"),
        first_seq=sum_before("change_count"),
        next_index=first_after("fragment_index"),
    )
    validation_rules = {
        "orphan": "earlier != fragment_index or earlier_finals > 0",
        "wrong_total": "is_final and first_seq + change_count != total_count",
        "unfinished": "not is_final and not next_index <=> fragment_index + 1",
    }
    final_offset_expr = "if(is_final and flaw is null, log_offset, null)"
    validated = with_counts.selectExpr(
        "*", f"{first_matching_rule(validation_rules)} as flaw"
    )
    with_delivery_offset = scan(
        validated,
        "log_offset",
        within=run_keys,
        blocks=blocks,
        delivered_at=first_after(final_offset_expr),
    )
    return with_delivery_offset.selectExpr(
        "*", f"coalesce({final_offset_expr}, delivered_at) as final_offset"
    )


def _with_findings(records: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``finding``. An unfinished run is classified by the next log record, regardless of its type."""
    finding_rules = {
        "interrupted": "version = 1 and after_unfinished",
        "pending": "flaw = 'unfinished' and next_record is null",
        "abandoned": "flaw = 'unfinished'",
    }
    with_adjacent_records = scan(
        records,
        "log_offset",
        blocks=blocks,
        after_unfinished=last_before("flaw <=> 'unfinished'"),
        next_record=first_after("log_offset"),
    )
    return with_adjacent_records.selectExpr(
        "*", f"coalesce({first_matching_rule(finding_rules)}, flaw) as finding"
    )
