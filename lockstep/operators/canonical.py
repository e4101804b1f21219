"""Convert DataFrames to and from the source database's canonical text format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.canonical import parse_text, render_text
from lockstep.functions.cells import cell_text
from lockstep.model import Table


def to_canonical(
    df: DataFrame, table: Table, payload_column: str = "payload"
) -> DataFrame:
    """Convert non-key columns to canonical text and add the serialized row as a staging payload.

    The payload is a JSON array of one object with every column as a string or an explicit null,
    which a relational database can natively expand into typed rows.
    """
    text_exprs = {
        field.name: f"{render_text(f'`{field.name}`', field.spark_type)} as `{field.name}`"
        for field in table.fields
    }
    return df.selectExpr(
        *(
            f"`{name}`" if name == table.key else expr
            for name, expr in text_exprs.items()
        ),
        f"to_json(array(struct({', '.join(text_exprs.values())})), map('ignoreNullFields', 'false')) as {payload_column}",
    )


def from_cells(df: DataFrame, cells_column: str, table: Table) -> DataFrame:
    """Parse tagged cells into a typed ``row``. Unparsable columns are null and listed in ``bad_columns``."""
    cell_exprs = [f"get({cells_column}, {index})" for index in range(len(table.fields))]
    return _parse_typed_row(
        df,
        table,
        [cell_text(cell) for cell in cell_exprs],
        [f"{cell}.tag <=> 'n'" for cell in cell_exprs],
    )


def from_payloads(df: DataFrame, payload_column: str, table: Table) -> DataFrame:
    """Parse ``to_canonical`` payloads like ``from_cells``. Missing columns are listed in ``bad_columns``."""
    parsed = df.selectExpr(
        "*",
        f"get(from_json({payload_column}, 'array<map<string, string>>'), 0) as _texts",
    )
    text_exprs = [f"try_element_at(_texts, '{name}')" for name in table.names]
    null_checks = [
        f"map_contains_key(_texts, '{name}') <=> true and {expr} is null"
        for name, expr in zip(table.names, text_exprs)
    ]
    return _parse_typed_row(parsed, table, text_exprs, null_checks).drop("_texts")


def _parse_typed_row(
    df: DataFrame, table: Table, text_exprs: Sequence[str], null_checks: Sequence[str]
) -> DataFrame:
    values = (
        f"{parse_text(expr, field.spark_type)} as `{field.name}`"
        for field, expr in zip(table.fields, text_exprs)
    )
    bad_columns = (
        f"if(row.`{name}` is null and not ({is_null}), '{name}', null)"
        for name, is_null in zip(table.names, null_checks)
    )
    return df.selectExpr("*", f"struct({', '.join(values)}) as row").selectExpr(
        "*", f"concat_ws(',', {', '.join(bad_columns)}) as bad_columns"
    )
