"""Parse, validate and encode the JSON envelope for a logged transaction or transaction fragment.

Version 1 holds a whole transaction and version 2 an ordered fragment. Field names are case-sensitive,
unknown fields are ignored, and missing or null values default to zero, false or empty. Only ``Row``
and ``Marker`` stay null. Arguments and results are SQL expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from lockstep.functions.rules import first_matching_rule
from lockstep.model import Table

# Marks both ends of a record during parsing. Randomized so that record contents cannot spoof it.
_RANDOM_SENTINEL = secrets.randbits(63)

# Cell type codes used in the log.
NULL_CELL, INT_CELL, TEXT_CELL = 0, 1, 2


def _envelope_type(text_type: str) -> str:
    """Return the envelope's DDL schema, using ``text_type`` as the Spark type of its JSON strings."""
    source_type = f"struct<Generation: {text_type}, SystemID: {text_type}, XID: bigint, LSN: {text_type}>"
    row_type = (
        f"struct<Values: array<struct<Kind: bigint, Int: bigint, Text: {text_type}>>>"
    )
    marker_type = f"struct<ID: {text_type}, Kind: {text_type}, JobID: {text_type}, Attempt: {text_type}, ChunkMin: bigint, ChunkMax: bigint>"
    change_type = f"struct<Op: {text_type}, SchemaID: {text_type}, Row: {row_type}, Marker: {marker_type}, Source: {source_type}>"
    return (
        f"struct<Version: bigint, Source: {source_type}, SchemaID: {text_type}, FragmentIndex: bigint,"
        f" Final: boolean, Count: bigint, TotalCount: bigint, Changes: array<{change_type}>>"
    )


def parse(value: str) -> str:
    """Parse ``value`` as an envelope, yielding null unless it is exactly one correctly typed JSON object.

    ``from_json`` stops reading after the first JSON value, so the input is wrapped in an array between
    two sentinels. Trailing content or an early closing bracket then fails the sentinel check.
    """
    wrapped = f"""from_json(
        '{{"body":[{{"Version":{_RANDOM_SENTINEL}}},' || {value} || ',{{"Version":{_RANDOM_SENTINEL}}}]}}',
        'body array<{_envelope_type("string")}>, error string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error'))"""
    sentinels_intact = f"array_size(w.body) = 3 and get(w.body, 0).Version = {_RANDOM_SENTINEL} and get(w.body, 2).Version = {_RANDOM_SENTINEL}"
    validated = f"filter(array({wrapped}), w -> w.error is null and {sentinels_intact})"
    return f"if({_has_mistyped_text(value)}, null, get(get({validated}, 0).body, 1))"


def _has_escaped_letters(value: str) -> str:
    """Check the JSON for Unicode-escaped ASCII letters, which a substring search would miss."""
    return rf"(contains({value}, r'\u00') and {value} rlike r'\\u00[4-7]')"


def may_contain_barrier(value: str) -> str:
    """Prefilter records for barriers without parsing. Allows rare false positives but no false negatives."""
    return f"(contains({value}, 'barrier') or {_has_escaped_letters(value)})"


def _has_mistyped_text(value: str) -> str:
    """Check whether a string field holds another JSON type, which ``from_json`` would silently coerce.

    The exact check reparses the record with string fields typed as variants. A regex prefilter skips
    it for typical records: those with a string or null in every string field, no marker (whose ``Kind``
    is a string, unlike a cell's) and no escaped letters that could hide a field name.
    """
    prefilter_pattern = (
        r'"(?:Generation|SystemID|LSN|SchemaID|Op|Text|Marker)"\s*+:\s*+[^"n]'
    )

    def has_non_string(*fields: str) -> str:
        return " or ".join(
            f"schema_of_variant({field}) not in ('STRING', 'VOID')" for field in fields
        )

    def has_mistyped_header(parent: str) -> str:
        return has_non_string(
            f"{parent}.SchemaID",
            f"{parent}.Source.Generation",
            f"{parent}.Source.SystemID",
            f"{parent}.Source.LSN",
        )

    marker_mistyped = has_non_string(
        "c.Marker.ID", "c.Marker.Kind", "c.Marker.JobID", "c.Marker.Attempt"
    )
    change_mistyped = f"{has_mistyped_header('c')} or {has_non_string('c.Op')} or {marker_mistyped} or exists(c.Row.Values, v -> {has_non_string('v.Text')})"
    return f"""({value} rlike r'{prefilter_pattern}' or {_has_escaped_letters(value)})
        and exists(
            array(from_json({value}, '{_envelope_type("variant")}')),
            e -> {has_mistyped_header("e")} or exists(e.Changes, c -> {change_mistyped}))"""


def _extract_source(parent: str) -> str:
    return f"""struct(
        coalesce({parent}.Source.SystemID, '') as system_id,
        coalesce({parent}.Source.Generation, '') as generation,
        coalesce({parent}.Source.LSN, '') as lsn,
        coalesce({parent}.Source.XID, 0) as xid)"""


def extract_header(envelope: str) -> str:
    """Extract a parsed envelope's header with defaults applied. Version 1 is treated as a single final fragment."""
    change_count = f"coalesce({envelope}.Count, 0)"
    return f"""struct(
        coalesce({envelope}.Version, 0) as version,
        {_extract_source(envelope)} as source,
        if({envelope}.Version = 1, 0, coalesce({envelope}.FragmentIndex, 0)) as fragment_index,
        if({envelope}.Version = 1, true, coalesce({envelope}.Final, false)) as is_final,
        {change_count} as change_count,
        if({envelope}.Version = 1, {change_count}, coalesce({envelope}.TotalCount, 0)) as total_count)"""


def verdict(value: str, envelope: str, header: str, max_bytes: int) -> str:
    """Validate a record using its parsed envelope and header, yielding the first violated rule or ``ok``."""
    changes = f"{envelope}.Changes"
    schema_id = f"{envelope}.SchemaID"
    source_mismatch = f"{_extract_source('c')} != {header}.source"
    rules = {
        "too_large": f"octet_length({value}) > {max_bytes}",
        "malformed": f"{envelope} is null",
        "version": f"{header}.version not in (1, 2)",
        "identity": f"'' in ({header}.source.system_id, {header}.source.generation, {header}.source.lsn)",
        "count": f"{header}.change_count < 1 or not {header}.change_count <=> array_size({changes})",
        "fragment": f"{header}.fragment_index < 0 or {header}.total_count < {header}.change_count",
        "change_source": f"exists({changes}, c -> not c.Source <=> {envelope}.Source and {source_mismatch})",
        "no_payload": f"exists({changes}, c -> c.Row is null and c.Marker is null)",
        "schema_mix": f"{schema_id} != '' and exists({changes}, c -> c.SchemaID not in ('', {schema_id}))",
    }
    return first_matching_rule(rules, otherwise="ok")


def _to_json(fields: str) -> str:
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


_SOURCE_FIELD = "struct(generation as Generation, system_id as SystemID, xid as XID, lsn as LSN) as Source"


def encode_row(table: Table, values: Sequence[str]) -> str:
    """Build a ``Row`` from one value per column: a number for integer columns, otherwise canonical text."""
    cells = []
    for field, value in zip(table.fields, values, strict=True):
        kind, int_value, text_value = (
            (INT_CELL, value, "null")
            if field.is_integer
            else (TEXT_CELL, "null", value)
        )
        cells.append(f"""struct(
                if({value} is null, {NULL_CELL}, {kind}) as Kind,
                coalesce(bigint({int_value}), 0) as Int,
                coalesce({text_value}, '') as Text)""")
    return f"struct(array({', '.join(cells)}) as Values)"


def encode_image(table: Table, row_image: str) -> str:
    """Build a ``Row`` from a decodable message's tagged cells. Uses one ``transform`` regardless of table width."""
    integer_indexes = ", ".join(
        str(index) for index, field in enumerate(table.fields) if field.is_integer
    )
    cell_expr = f"""case
        when cell.tag = 'n' then struct({NULL_CELL} as Kind, 0L as Int, '' as Text)
        when index in ({integer_indexes}) then struct({INT_CELL} as Kind, try_cast(cell.text as bigint) as Int, '' as Text)
        else struct({TEXT_CELL} as Kind, 0L as Int, cell.text as Text)
    end"""
    return f"struct(transform({row_image}, (cell, index) -> {cell_expr}) as Values)"


def encode_change(row: str, marker: str) -> str:
    """Serialize a change to JSON, using ``row`` as the payload or the ``marker`` struct if ``row`` is null.

    Reads the columns ``op``, ``schema_id``, ``system_id``, ``generation``, ``lsn`` and ``xid``.
    """
    encoded_marker = f"""struct(
        coalesce({marker}.marker_id, '') as ID,
        coalesce({marker}.marker_kind, '') as Kind,
        coalesce({marker}.job_id, '') as JobID,
        coalesce({marker}.attempt, '') as Attempt,
        coalesce({marker}.chunk_min, 0) as ChunkMin,
        coalesce({marker}.chunk_max, 0) as ChunkMax)"""
    return _to_json(
        f"op as Op, if({row} is null, '', schema_id) as SchemaID, {row} as Row,"
        f" if({row} is null, {encoded_marker}, null) as Marker, {_SOURCE_FIELD}"
    )


def encode_envelope(
    changes: str, fragment_index: str, is_final: str, change_count: str
) -> str:
    """Wrap comma-separated, already encoded ``changes`` in a version 2 JSON envelope.

    Reads ``total_count`` and the same source columns as ``encode_change``.
    """
    header_json = _to_json(
        f"2 as Version, {_SOURCE_FIELD}, schema_id as SchemaID, {fragment_index} as FragmentIndex,"
        f" {is_final} as Final, {change_count} as Count, total_count as TotalCount"
    )
    return f"""trim(trailing '}}' from {header_json}) || ',"Changes":[' || {changes} || ']}}'"""


RECORD_KEY = "concat_ws(':', system_id, generation, lsn)"
