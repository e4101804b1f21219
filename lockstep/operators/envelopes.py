"""Decode log records into validated envelopes, and encode changes as log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions import envelope
from lockstep.functions.canonical import render_text
from lockstep.model import MAX_READ_BYTES, MAX_WRITE_BYTES, Source, Table
from lockstep.operators.changes import (
    IS_ROW_CHANGE,
    MARKER_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
)
from lockstep.operators.ordered import BLOCK_COLUMN, Blocks, scan, sum_before
from lockstep.operators.packing import pack, summarize_fragments
from lockstep.operators.skew import salted_join
from lockstep.workspace import repartition_for_parallelism, stage

# Conservative estimate of a change's JSON size: framing overhead plus worst-case escaping per text byte.
_FRAMING_BYTES = 400
_ESCAPE_BYTES = 6

_TRANSACTION_HEADER_COLUMNS = ("system_id", "generation", "lsn", "xid", "schema_id")

# A fragment's changes fit in one log record, so this list is bounded. JSON compresses so well that
# Spark would underestimate its size and broadcast gigabytes, so its joins use a sort-merge hint.
_JOINED_CHANGES = (
    "array_join(sort_array(collect_list(struct(seq, change))).change, ',')"
)


def decode_envelopes(records: DataFrame, max_bytes: int = MAX_READ_BYTES) -> DataFrame:
    """Parse and validate each record, storing the result in ``verdict``.

    A valid record has its header fields and ``changes``. An invalid one has only its raw
    ``rejected_value``. Stage the result before filtering it, or Spark parses the JSON again.
    """
    field_exprs = {
        "version": "int(head.version)",
        **{
            name: f"head.source.{name}"
            for name in ("system_id", "generation", "lsn", "xid")
        },
        **{
            name: f"head.{name}"
            for name in ("fragment_index", "is_final", "change_count", "total_count")
        },
        "changes": "parsed.Changes",
    }
    within_size_limit = f"octet_length(record_value) <= {max_bytes}"
    return (
        repartition_for_parallelism(
            records.select("log_offset", "record_value"), "log_offset"
        )
        .selectExpr(
            "*",
            f"if({within_size_limit}, {envelope.parse('record_value')}, null) as parsed",
        )
        .selectExpr("*", f"{envelope.extract_header('parsed')} as head")
        .selectExpr(
            "*",
            f"{envelope.verdict('record_value', 'parsed', 'head', max_bytes)} as verdict",
        )
        .selectExpr(
            "log_offset",
            "verdict",
            *(
                f"if(verdict = 'ok', {expr}, null) as {name}"
                for name, expr in field_exprs.items()
            ),
            "if(verdict = 'ok', null, record_value) as rejected_value",
        )
    )


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return one row per change with its ``position`` in the record, or one row at position 0 if the record is invalid.

    ``cells`` and ``schema_id`` are null if the change has no row, and the marker columns are null
    if it has no marker. A cell's ``number`` or ``text`` is set only when it matches the cell's ``kind``.
    """
    cell_struct = f"""struct(
        coalesce(v.Kind, {envelope.NULL_CELL}) as kind,
        if(v.Kind = {envelope.INT_CELL}, coalesce(v.Int, 0), null) as number,
        if(v.Kind = {envelope.TEXT_CELL}, coalesce(v.Text, ''), null) as text)"""
    marker_exprs = {
        "marker_id": "coalesce(change.Marker.ID, '')",
        "marker_kind": "coalesce(change.Marker.Kind, '')",
        "job_id": "coalesce(change.Marker.JobID, '')",
        "attempt": "coalesce(change.Marker.Attempt, '')",
        "chunk_min": "coalesce(change.Marker.ChunkMin, 0)",
        "chunk_max": "coalesce(change.Marker.ChunkMax, 0)",
    }
    return envelopes.selectExpr(
        "* except (changes)", "posexplode_outer(changes) as (place, change)"
    ).selectExpr(
        "* except (place, change)",
        "coalesce(place, 0) as position",
        "coalesce(change.Op, '') as op",
        "if(change.Row is null, null, coalesce(change.SchemaID, '')) as schema_id",
        f"if(change.Row is null, null, transform(coalesce(change.Row.Values, array()), v -> {cell_struct})) as cells",
        *(
            f"if(change.Marker is null, null, {expr}) as {name}"
            for name, expr in marker_exprs.items()
        ),
    )


def get_rejected_records(envelopes: DataFrame) -> DataFrame:
    """Return invalid records with their raw value and the rule they violate, for a quarantine table."""
    return envelopes.filter("verdict != 'ok'").selectExpr(
        "log_offset", "verdict as rule", "rejected_value as record_value"
    )


def encode_messages(
    messages: DataFrame, table: Table, source: Source, max_record_bytes: int
) -> DataFrame:
    """Replace the cells of inspected messages with a JSON ``change`` for each committed row.

    ``budget`` is the number of bytes available for changes in each record of the transaction. A larger change
    gets its own record, and is flagged as ``record_too_large`` if that would exceed ``max_record_bytes``.
    """
    row_json = envelope.encode_image(table, "image")
    longest_empty_record = envelope.encode_envelope(
        "''", "total_count", "false", "total_count"
    )
    single_change_record = envelope.encode_envelope(
        "change", "seq", "seq + 1 = total_count", "1"
    )
    is_too_large = f"size_bytes > budget and octet_length({single_change_record}) > {max_record_bytes}"
    return (
        messages.withColumns(
            {
                "system_id": F.lit(source.system_id),
                "generation": F.lit(source.generation),
                "schema_id": F.lit(table.fingerprint),
                "xid": F.expr("coalesce(begin_xid, 0)"),
            }
        )
        .selectExpr("*", "msg_type as op", f"if(is_marker, null, {row_json}) as row")
        .selectExpr(
            "*",
            f"if(commit_no is null, null, {envelope.encode_change('row', 'marker')}) as change",
        )
        .selectExpr(
            "*",
            "octet_length(change) + length(',') as size_bytes",
            f"{MAX_WRITE_BYTES} + length(',') - octet_length({longest_empty_record}) as budget",
        )
        .selectExpr(
            "msg_no",
            "msg_type",
            f"coalesce(fault, if({is_too_large}, 'record_too_large', null)) as fault",
            *(
                "commit_no",
                "begin_xid",
                "seq",
                "total_count",
                "is_marker",
                "change",
                "size_bytes",
                "budget",
            ),
            *_TRANSACTION_HEADER_COLUMNS,
        )
    )


def pack_records(changes: DataFrame, first_offset: int) -> DataFrame:
    """Pack committed ``encode_messages`` rows into log records with their ``commit_no``, starting at ``first_offset``.

    Only the headers are numbered, because a window buffers thousands of rows on the heap.
    The output is clustered by offset range so that readers can skip data they do not need.
    """
    packed = pack(changes, "commit_no")
    blocks = Blocks.of(changes, "msg_no")
    fragment_keys = [
        "commit_no",
        *_TRANSACTION_HEADER_COLUMNS,
        "total_count",
        "fragment_index",
    ]
    headers = blocks.assign(
        summarize_fragments(
            packed, "commit_no", *_TRANSACTION_HEADER_COLUMNS, msg_no="min(msg_no)"
        ),
        "msg_no",
    )
    numbered_headers = scan(headers, "msg_no", blocks=blocks, earlier=sum_before("1"))
    bodies = packed.groupBy(*fragment_keys).agg(F.expr(f"{_JOINED_CHANGES} as changes"))
    fragments = (
        bodies.join(numbered_headers.hint("merge"), fragment_keys)
        .repartition(BLOCK_COLUMN)
        .sortWithinPartitions("earlier")
    )
    records = _as_records(fragments, f"earlier + {first_offset}", "commit_no")
    return records.select("log_offset", "record_key", "record_value", "commit_no")


def encode_changes(
    changes: DataFrame,
    table: Table,
    system_id: str,
    changes_per_record: int,
    first_offset: int = 0,
) -> DataFrame:
    """Re-encode decoded changes as log records so that an archive can be republished as a log.

    Replays are preserved because consumers drop them. Identical rows are deduplicated. Each record holds up
    to ``changes_per_record`` changes, or fewer if their estimated size would exceed the record size limit.
    """
    delivery_keys = ["log_offset", "generation", "lsn", "xid"]
    value_exprs = [
        (
            f"row.`{field.name}`"
            if field.is_integer
            else render_text(f"row.`{field.name}`", field.spark_type)
        )
        for field in table.fields
    ]
    deduplicated = stage(
        changes.filter(f"{IS_ROW_CHANGE} or marker_kind is not null")
        .selectExpr(
            *delivery_keys, "seq as position", "op", "key", "row", *MARKER_COLUMNS
        )
        .distinct()
    )

    text_exprs = [*TRANSACTION_KEY_COLUMNS, "op", *MARKER_COLUMNS[:4]]
    text_exprs += [
        expr for field, expr in zip(table.fields, value_exprs) if not field.is_integer
    ]
    text_bytes = " + ".join(f"coalesce(octet_length({expr}), 0)" for expr in text_exprs)
    blocks = Blocks.of_hot_groups(deduplicated, "position", delivery_keys)
    numbered_changes = scan(
        deduplicated,
        "position",
        within=delivery_keys,
        blocks=blocks,
        earlier=sum_before("1"),
    )
    totals = deduplicated.groupBy(*delivery_keys).agg(
        F.expr("int(count(*)) as total_count")
    )
    sized_changes = salted_join(
        numbered_changes, totals, delivery_keys, ["position"], like=deduplicated
    ).selectExpr(
        "* except (earlier)",
        "int(earlier) as seq",
        f"struct({', '.join(delivery_keys)}) as delivery",
        f"{_FRAMING_BYTES} + {_ESCAPE_BYTES}L * ({text_bytes}) as size_bytes",
        f"{MAX_WRITE_BYTES} as budget",
    )
    packed = pack(stage(sized_changes), "delivery", changes_per_record)
    headers = stage(summarize_fragments(packed, *delivery_keys))
    numbered_headers = scan(
        headers, *delivery_keys, "fragment_index", earlier=sum_before("1")
    )

    metadata_columns = {
        "system_id": F.lit(system_id),
        "schema_id": F.lit(table.fingerprint),
    }
    bodies = (
        packed
        # Shuffle before encoding, because a change is many times larger as JSON.
        .repartition(*delivery_keys, "fragment_index")
        .withColumns(metadata_columns)
        .selectExpr(
            "*",
            f"if({IS_ROW_CHANGE}, {envelope.encode_row(table, value_exprs)}, null) as cells",
            f"struct({', '.join(MARKER_COLUMNS)}) as marker",
        )
        .selectExpr("*", f"{envelope.encode_change('cells', 'marker')} as change")
        .groupBy(*delivery_keys, "fragment_index")
        .agg(F.expr(f"{_JOINED_CHANGES} as changes"))
    )
    fragments = bodies.join(
        numbered_headers.hint("merge"), [*delivery_keys, "fragment_index"]
    ).withColumns(metadata_columns)
    return _as_records(fragments, f"{first_offset} + earlier")


def _as_records(
    fragments: DataFrame, offset_expr: str, *extra_columns: str
) -> DataFrame:
    return fragments.selectExpr(
        f"{offset_expr} as log_offset",
        f"{envelope.RECORD_KEY} as record_key",
        *("fragment_index", "change_count", "total_count", "is_final"),
        f"{envelope.encode_envelope('changes', 'fragment_index', 'is_final', 'change_count')} as record_value",
        *extra_columns,
    )
