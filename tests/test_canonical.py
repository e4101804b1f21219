"""Tests that every supported type round-trips through text losslessly and that failed conversions are reported."""

import pytest

from lockstep import Field, Table
from lockstep.errors import UnsupportedTable
from lockstep.functions.canonical import parse_text, render_text
from lockstep.model import TYPE_OIDS
from lockstep.operators.canonical import from_cells, from_payloads, to_canonical
from lockstep.queries.warehouse import ACCOUNTS, WIDGETS
from lockstep.workspace import settings
from tests.builders import cells, table

KEY_FIELD = Field("id", "int8", nullable=False)

# Per type: (valid strings that must round-trip unchanged, deliberately invalid strings).
TEXT_CASES_BY_TYPE = {
    "bool": (["true", "false"], ["T", "yes", "1", ""]),
    "bytea": (
        ["\\x00ff", "\\x", "\\x" + "ab" * 50_000],
        ["\\xF0", "\\x0", "\\xzz", "\\x\u00e9\u00e9", "00", ""],
    ),
    "int2": (["-32768", "32767"], ["32768"]),
    "int4": (["-2147483648", "0"], ["2147483648", "1.0", " 1", "1\n", "٣"]),
    "int8": (
        ["9223372036854775807", "-9223372036854775808"],
        ["9223372036854775808", "1e3", ""],
    ),
    "float4": (
        ["0.1", "-0", "123456", "1e+06", "-1.25e+06", "0.0001", "3.4028235e+38", "NaN"],
        ["1e+39", "1e-60", "1f"],
    ),
    "float8": (
        ["1.5e-07", "0", "100", "123456789012345", "1e+15", "1e+100", "-Infinity"],
        ["1e+400", "inf", "0x1p3"],
    ),
    "date": (
        ["2024-02-29", "0001-01-01"],
        ["2023-02-29", "0044-03-15 BC", "infinity", "2024-2-9"],
    ),
    "timestamp": (
        ["2024-03-10 02:30:00", "1969-12-31 23:59:59.5"],
        ["2024-01-01 24:00:00", "2024-01-01T00:00:00"],
    ),
    "timestamptz": (
        [
            "2024-03-10 02:30:00+00",
            "2024-11-03 09:30:00.000001+00",
            "0001-01-01 00:00:00+00",
        ],
        [
            "2024-01-01 00:00:00+01",
            "2024-01-01 00:00:00.1234567+00",
            "2024-02-30 00:00:00+00",
            "-infinity",
        ],
    ),
    "numeric": (
        ["-9999999999.99", "0.00", "0.05"],
        ["1.005", "1.5", "NaN", "10000000000.00", "+1.00", ".50"],
    ),
}
VERBATIM_CASES = (['{"b": 1.0,  "a": null} ', "", "é"], [])


def field_of(type_name):
    return Field(f"a_{type_name}", type_name, precision=12, scale=2)


@pytest.mark.parametrize("type_name", TYPE_OIDS)
def test_text_round_trips_or_parses_to_null_in_non_utc_time_zone(spark, type_name):
    valid, invalid = TEXT_CASES_BY_TYPE.get(type_name, VERBATIM_CASES)
    spark_type = field_of(type_name).spark_type
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        parsed_df = table(
            spark, [(text,) for text in valid + invalid], "text string"
        ).selectExpr(f"{parse_text('text', spark_type)} as v")
        assert [
            row[0]
            for row in parsed_df.selectExpr(render_text("v", spark_type)).collect()
        ] == valid + [None] * len(invalid)


def test_all_types_round_trip_through_staging_payload(spark):
    table_schema = Table("everything", (KEY_FIELD, *map(field_of, TYPE_OIDS)))
    non_null_cells = cells(
        1, *(TEXT_CASES_BY_TYPE.get(name, VERBATIM_CASES)[0][0] for name in TYPE_OIDS)
    )
    images = table(
        spark,
        [(non_null_cells,), (cells(2, *[None] * len(TYPE_OIDS)),)],
        "image array<struct<tag: string, text: string>>",
    )
    df = (
        from_cells(images, "image", table_schema)
        .filter("bad_columns = ''")
        .select("row.*")
    )
    restored_df = from_payloads(
        to_canonical(df, table_schema).select("payload"), "payload", table_schema
    )
    assert (
        restored_df.filter("bad_columns = ''").select("row.*").toArrow().to_pylist()
        == df.toArrow().to_pylist()
    )
    assert df.count() == 2


def test_reports_columns_that_fail_conversion(spark):
    payloads = table(spark, [('[{"id": "1x", "owner": null}]',)], "payload string")
    assert (
        from_payloads(payloads, "payload", ACCOUNTS).first().bad_columns
        == "id,balance_cents"
    )


def test_fingerprints_stay_compatible_with_persisted_jobs_and_logs():
    assert (ACCOUNTS.fingerprint, WIDGETS.fingerprint) == (
        "6612914aad29f41f",
        "47f178003db37674",
    )


@pytest.mark.parametrize(
    "fields",
    [
        (Field("id", "int8"),),
        (Field("id", "int4", False),),
        (KEY_FIELD, Field("cost", "money")),
        (KEY_FIELD, Field("a b", "text")),
    ],
)
def test_rejects_unsupported_table_schema(fields):
    with pytest.raises(UnsupportedTable):
        Table("things", fields)
