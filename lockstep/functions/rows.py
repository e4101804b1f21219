"""SQL expressions that validate the ``cells`` of a logged change and convert them to a typed row."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType

from lockstep.functions.canonical import parse_text
from lockstep.functions.envelope import INT_CELL, NULL_CELL, TEXT_CELL
from lockstep.functions.rules import first_matching_rule
from lockstep.model import Field, Table


def build_typed_row(table: Table) -> str:
    """Build a struct matching the schema of ``table``. Cells that cannot be converted exactly become null."""
    column_exprs = (
        f"{_parse_cell(field, index)} as `{field.name}`"
        for index, field in enumerate(table.fields)
    )
    return f"struct({', '.join(column_exprs)})"


def _parse_cell(field: Field, index: int) -> str:
    if field.is_integer:
        return (
            f"try_cast(get(cells, {index}).number as {field.spark_type.simpleString()})"
        )
    return parse_text(f"get(cells, {index}).text", field.spark_type)


def row_rule(table: Table) -> str:
    """Validate a change's ``cells`` and typed ``row`` against ``table``, yielding the first violated rule or null."""
    cell_kinds = {
        field: f"get(cells, {index}).kind" for index, field in enumerate(table.fields)
    }
    key_kind = cell_kinds[table.fields[table.key_index]]
    cast_failure_checks = [
        f"{kind} != {NULL_CELL} and row.`{field.name}` is null"
        for field, kind in cell_kinds.items()
        if not isinstance(field.spark_type, StringType | LongType)
    ]
    rules = {
        "operation": "op not in ('insert', 'update', 'delete')",
        "width": f"array_size(cells) != {len(cell_kinds)}",
        "null_key": f"{key_kind} = {NULL_CELL}",
        "key_type": f"{key_kind} != {INT_CELL}",
        "null_value": " or ".join(
            f"{kind} = {NULL_CELL}"
            for field, kind in cell_kinds.items()
            if not field.nullable
        ),
        "cell_kind": " or ".join(
            f"{kind} not in ({NULL_CELL}, {INT_CELL if field.is_integer else TEXT_CELL})"
            for field, kind in cell_kinds.items()
        ),
        "cell_value": " or ".join(cast_failure_checks) or "false",
    }
    return first_matching_rule(rules)
