"""Parsed replication messages: transaction framing, relation metadata and row images.

The stream is ordered by ``msg_no``. It contains ``begin`` and ``commit`` messages, ``relation``
messages that describe a table, and row messages for the replicated table and the marker table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lockstep.functions.canonical import parse_text
from lockstep.functions.cells import (
    HAS_FULL_OLD_IMAGE,
    ROW_IMAGE,
    cell_text,
    is_readable,
    text_bytes,
)
from lockstep.functions.rules import first_matching_rule
from lockstep.model import MAX_WRITE_BYTES, Field, Table
from lockstep.operators.ordered import (
    Blocks,
    first_after,
    last_before,
    scan,
    sum_before,
)

MAX_TRANSACTION_ROWS = 1_000_000
IS_ROW = "msg_type in ('insert', 'update', 'delete')"

# The source table that backfills write their low, high and barrier markers to.
MARKER_TABLE = "sync_marker"
MARKER_FIELDS = (
    Field("id", "text"),
    Field("job_id", "text"),
    Field("attempt", "text"),
    Field("kind", "text"),
    Field("chunk_min_id", "int8"),
    Field("chunk_max_id", "int8"),
    Field("created_at", "timestamptz"),
)
_MARKER_NAMES = (
    "marker_id",
    "job_id",
    "attempt",
    "marker_kind",
    "chunk_min",
    "chunk_max",
)


def frame_messages(messages: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Assign each row message to its transaction: a begin and a commit with no other boundary between them.

    Adds ``begin_no``, ``commit_no``, ``begin_xid``, ``lsn``, ``seq`` and ``total_count``, all null
    outside a transaction. Every message also gets ``previous_no``, the nearest preceding begin or
    commit, and ``framing_rule`` if it violates transaction framing.
    """
    boundary = "if(msg_type in ('begin', 'commit'), struct(msg_no, msg_type, xid, commit_lsn, rows_before), null)"
    blocks = blocks or Blocks.of(messages, "msg_no")
    with_row_counts = scan(
        blocks.assign(messages, "msg_no"),
        "msg_no",
        blocks=blocks,
        rows_before=sum_before(f"int({IS_ROW})"),
    )
    with_boundaries = scan(
        with_row_counts,
        "msg_no",
        blocks=blocks,
        opening=last_before(boundary),
        closing=first_after(boundary),
    )

    in_transaction = "opening.msg_type <=> 'begin'"
    is_committed_row = (
        f"{IS_ROW} and {in_transaction} and closing.msg_type <=> 'commit'"
    )
    transaction_columns = {
        "begin_no": "opening.msg_no",
        "commit_no": "closing.msg_no",
        "begin_xid": "opening.xid",
        "lsn": "closing.commit_lsn",
        "seq": "int(rows_before - opening.rows_before)",
        "total_count": "int(closing.rows_before - opening.rows_before)",
    }
    rules = {
        "nested_begin": f"msg_type = 'begin' and {in_transaction}",
        "stray_commit": f"msg_type = 'commit' and not {in_transaction}",
        "no_lsn": "msg_type = 'commit' and coalesce(commit_lsn, '') = ''",
        "stray_row": f"{IS_ROW} and not {in_transaction}",
    }
    return with_boundaries.selectExpr(
        "* except (rows_before, opening, closing)",
        "opening.msg_no as previous_no",
        f"{first_matching_rule(rules)} as framing_rule",
        *(
            f"if({is_committed_row}, {expr}, null) as {name}"
            for name, expr in transaction_columns.items()
        ),
    )


def _relation_verdict_sql(table: Table) -> str:
    is_data_table = f"relation.table_name <=> '{table.name}'"

    def build_expected_sql(attribute: str) -> str:
        data_values, marker_values = (
            ", ".join(repr(getattr(field, attribute)) for field in fields)
            for fields in (table.fields, MARKER_FIELDS)
        )
        return f"if({is_data_table}, array({data_values}), array({marker_values}))"

    rules = {
        "schema": f"not relation.schema_name <=> '{table.namespace}'",
        "table": f"not ({is_data_table} or relation.table_name <=> '{MARKER_TABLE}')",
        "replica_identity": f"{is_data_table} and not relation.replica_identity <=> 'f'",
        "column_count": f"not array_size(relation.cols) <=> array_size({build_expected_sql('name')})",
        "column_name": f"relation.cols.name != {build_expected_sql('name')}",
        "column_type": f"relation.cols.type_oid != {build_expected_sql('type_oid')}",
        "key_flag": f"not get(relation.cols, if({is_data_table}, {table.key_index}, 0)).is_key <=> true",
    }
    return first_matching_rule(rules, otherwise="ok")


def check_relations(messages: DataFrame, table: Table) -> DataFrame:
    """Validate each relation message against the pinned schema to detect schema drift mid-stream."""
    return messages.filter("msg_type = 'relation'").selectExpr(
        "msg_no",
        "relation_id",
        "relation.table_name",
        f"{_relation_verdict_sql(table)} as verdict",
    )


def _with_digest(messages: DataFrame, table: Table) -> DataFrame:
    return messages.selectExpr(
        "*",
        f"""if(msg_type = 'relation', struct(
            msg_no, relation.schema_name, relation.table_name,
            array_size(relation.cols) as column_count, {_relation_verdict_sql(table)} as verdict), null) as digest""",
    )


def _forward_fill_digests(
    messages: DataFrame, blocks: Blocks | None = None
) -> DataFrame:
    latest_digest = last_before("if(relation_id is null, null, digest)")
    return scan(
        messages,
        "msg_no",
        within=["relation_id"],
        blocks=blocks,
        described=latest_digest,
    )


def with_relation_digests(messages: DataFrame, table: Table) -> DataFrame:
    """Add ``described``, a digest of the latest preceding relation message with the same ``relation_id``."""
    return _forward_fill_digests(_with_digest(messages, table))


def get_latest_relations(messages: DataFrame) -> DataFrame:
    """Return the latest relation message for each relation, the only state needed to decode later rows."""
    return (
        messages.filter("msg_type = 'relation' and relation_id is not null")
        .groupBy("relation_id")
        .agg(F.max_by(F.struct(*messages.columns), "msg_no").alias("message"))
        .select("message.*")
    )


def _image_value_sql(field: Field, index: int) -> str:
    """Build SQL that reads one cell of ``image``, as a bigint for integer columns and as text otherwise."""
    text = cell_text(f"get(image, {index})")
    return parse_text(text, LongType()) if field.is_integer else text


def _image_marker_sql() -> str:
    """Build SQL that extracts the marker from ``image``. A deleted marker keeps only its ID."""
    fields = (
        f"if({index} = 0 or msg_type != 'delete', {_image_value_sql(MARKER_FIELDS[index], index)}, null) as {name}"
        for index, name in enumerate(_MARKER_NAMES)
    )
    return f"struct({', '.join(fields)})"


def _has_invalid_integer_sql(fields: tuple[Field, ...]) -> str:
    return " or ".join(
        f"get(image, {index}).tag = 't' and {_image_value_sql(field, index)} is null"
        for index, field in enumerate(fields)
        if field.is_integer
    )


def _check_rows(messages: DataFrame, table: Table) -> DataFrame:
    """Validate each row message as both a data row and a marker, before its relation is resolved.

    One of the two checks fails fast on the column count. Validating early avoids shuffling the cells
    with the stream, unless a later step selects ``image``.
    """
    key_index = table.key_index
    has_unreadable_cell = f"exists(image, cell -> not {is_readable('cell')})"
    is_oversized = f"{text_bytes('image')} > {MAX_WRITE_BYTES}"
    data_rules = {
        "key_only": "msg_type != 'insert' and old_kind = 'K'",
        "width": f"not array_size(image) <=> {len(table.fields)}",
        "cell": has_unreadable_cell,
        "integer": _has_invalid_integer_sql(table.fields),
        "key_change": f"""msg_type = 'update' and old_cells is not null
            and not get(old_cells, {key_index}).text <=> get(image, {key_index}).text""",
        "oversized": is_oversized,
    }
    marker_rules = {
        "width": f"not (array_size(image) <=> {len(MARKER_FIELDS)} or msg_type = 'delete' and array_size(image) <=> 1)",
        "cell": has_unreadable_cell,
        "integer": _has_invalid_integer_sql(MARKER_FIELDS),
        "marker_field": f"array_contains(slice(image.tag, 1, if(msg_type = 'delete', 1, {len(_MARKER_NAMES)})), 'n')",
        "oversized": is_oversized,
    }
    return (
        _with_digest(messages, table)
        .selectExpr("*", f"{ROW_IMAGE} as image")
        .selectExpr(
            "*",
            f"{first_matching_rule(data_rules)} as data_rule",
            f"{first_matching_rule(marker_rules)} as marker_rule",
            f"if({marker_rules['width']}, null, {_image_marker_sql()}) as marker",
        )
    )


def _resolve_row_rules(messages: DataFrame) -> DataFrame:
    is_marker = f"described.table_name <=> '{MARKER_TABLE}'"
    rule = f"if(described.verdict <=> 'ok', if({is_marker}, marker_rule, data_rule), 'no_relation')"
    return messages.selectExpr(
        "* except (data_rule, marker_rule)",
        f"{is_marker} as is_marker",
        f"if({IS_ROW}, {rule}, null) as row_rule",
    )


def decode_messages(messages: DataFrame, table: Table) -> DataFrame:
    """Add each row message's ``image``, its ``marker`` if ``is_marker`` is true, and any violated ``row_rule``."""
    return _resolve_row_rules(_forward_fill_digests(_check_rows(messages, table)))


def inspect_messages(
    messages: DataFrame, table: Table, max_rows: int = MAX_TRANSACTION_ROWS
) -> DataFrame:
    """Frame and decode the stream, and label each message with any validation failure.

    ``operation_rule`` flags operations the log cannot represent, such as a truncate or a key change.
    ``fault`` also covers framing errors and schema drift.
    """
    operation_rule = f"""case
        when {IS_ROW} then coalesce(row_rule, if(seq >= {max_rows}, 'too_many_rows', null))
        when msg_type not in ('begin', 'commit', 'relation') then 'unsupported'
    end"""
    blocks = Blocks.of(messages, "msg_no")
    framed_messages = frame_messages(_check_rows(messages, table), blocks)
    return (
        _resolve_row_rules(_forward_fill_digests(framed_messages, blocks))
        .selectExpr("*", f"{operation_rule} as operation_rule")
        .selectExpr(
            "*",
            "coalesce(framing_rule, operation_rule, nullif(digest.verdict, 'ok')) as fault",
        )
    )


def extract_named_cells(decoded_messages: DataFrame, table: Table) -> DataFrame:
    """Return the decodable row messages of ``table``, with cells mapped to column names in a ``row`` struct."""
    fields_sql = ", ".join(
        f"{_image_value_sql(field, index)} as `{field.name}`"
        for index, field in enumerate(table.fields)
    )
    return decoded_messages.filter(
        f"{IS_ROW} and row_rule is null and not is_marker"
    ).selectExpr("msg_no", "msg_type as op", f"struct({fields_sql}) as row")


def get_committed_markers(inspected_messages: DataFrame) -> DataFrame:
    """Return the decodable marker table rows that belong to a committed transaction."""
    return inspected_messages.filter(
        "commit_no is not null and is_marker and row_rule is null"
    ).selectExpr("msg_no", "lsn", "msg_type as op", "marker")


def find_unchanged_cells(messages: DataFrame) -> DataFrame:
    """Return each unchanged cell omitted from an update, with its value from that update's old image if available."""
    old_cell = "get(old_cells, position)"
    is_restorable = f"coalesce({HAS_FULL_OLD_IMAGE} and {is_readable(old_cell)}, false)"
    return (
        messages.filter("msg_type = 'update' and array_contains(new_cells.tag, 'u')")
        .selectExpr("*", "posexplode(new_cells.tag) as (position, tag)")
        .filter("tag = 'u'")
        .selectExpr(
            "msg_no",
            "position + 1 as cell_no",
            f"{is_restorable} as filled",
            f"if({is_restorable}, {cell_text(old_cell)}, null) as cell_text",
        )
    )
