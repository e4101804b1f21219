"""Tests for loading, validating and comparing table schemas from a catalog export."""

import pytest

from lockstep.errors import UnsupportedTable
from lockstep.operators import catalog
from lockstep.sources import schemas
from tests.builders import row_multiset, table

KEY_COLUMN = ("id", "int8", 20, False, True)
NOTE_COLUMN = ("note", "text", 25, True, False)


def make_catalog_export(spark, tables, gap=1):
    rows = [
        ("source", "public", name, "f", 1 + gap * position, *column)
        for name, columns in tables.items()
        for position, column in enumerate(columns)
    ]
    return table(spark, reversed(rows), schemas.CATALOG)


def test_loaded_schema_fingerprint_matches_catalog(spark):
    catalog_df = make_catalog_export(
        spark, {"notes": [NOTE_COLUMN, KEY_COLUMN], "keyless": [NOTE_COLUMN]}, gap=3
    )
    table_schema = catalog.load_table(catalog_df, "public", "notes")
    assert (table_schema.names, table_schema.key_index) == (["note", "id"], 1)
    assert ("public", "notes", table_schema.fingerprint) in row_multiset(
        catalog.compute_schema_fingerprints(catalog_df)
    )
    for name in ("keyless", "absent"):
        with pytest.raises(UnsupportedTable):
            catalog.load_table(catalog_df, "public", name)


def test_reports_first_contract_violation_per_table(spark):
    tables = {
        "ok": [KEY_COLUMN, NOTE_COLUMN],
        "bad_name\n": [KEY_COLUMN],
        "no_key": [NOTE_COLUMN],
        "composite_key": [KEY_COLUMN, KEY_COLUMN],
        "unsupported_type": [KEY_COLUMN, ("cost", "text", 790, True, False)],
        "key_type": [("id", "int4", 23, False, True)],
        "nullable_key": [("id", "int8", 20, True, True)],
    }
    result_df = catalog.check_contracts(make_catalog_export(spark, tables)).select(
        "table_name", "verdict"
    )
    assert set(row_multiset(result_df)) == {(name, name.strip()) for name in tables}


def test_schema_diff_compares_columns_by_position_ignoring_ordinal_gaps(
    spark, either_scale
):
    shared_columns = [(f"c{i}", *NOTE_COLUMN[1:]) for i in range(40)]
    source = make_catalog_export(
        spark,
        {"wide": [*shared_columns, KEY_COLUMN, NOTE_COLUMN], "lost": [KEY_COLUMN]},
    )
    destination = make_catalog_export(
        spark,
        {
            "wide": [*shared_columns, ("id", "int4", 23, False, True)],
            "stray": [KEY_COLUMN],
        },
        gap=2,
    )
    diff_df = catalog.diff_schemas(source, destination).select(
        "table_name", "column_no", "difference"
    )
    assert sorted(row_multiset(diff_df)) == [
        ("lost", 0, "missing_table"),
        ("stray", 0, "extra_table"),
        ("wide", 41, "type"),
        ("wide", 42, "missing_column"),
    ]
