"""Conversion between typed values and the source database's canonical text.

Spark's casts are lenient: they trim whitespace, drop digits and ignore era suffixes. Text is
therefore validated against the source's output format first, so it either converts exactly or yields null.
Conversions are independent of the session time zone. Arguments and results are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lockstep.functions.rules import matches_fully

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)
_TIMESTAMPTZ_PATTERN = _TIMESTAMP_PATTERN + r"\+00"
_FINITE_FLOAT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:e[+-][0-9]+)?"
_ZERO_PATTERN = r"-?[0.]+(?:e.*)?"


def parse_text(text: str, data_type: DataType) -> str:
    """Parse ``text`` as ``data_type``, yielding null if it is not in canonical form."""
    cast_expr = f"try_cast({text} as {data_type.simpleString()})"
    match data_type:
        case StringType():
            return text
        case BinaryType():
            decoded = f"unhex(substr({text}, 3))"
            return f"if({render_text(decoded, data_type)} = {text}, {decoded}, null)"
        case FloatType() | DoubleType():
            in_range = f"abs({cast_expr}) < double('inf') and ({cast_expr} != 0 or {matches_fully(text, _ZERO_PATTERN)})"
            is_non_finite = f"{text} in ('NaN', 'Infinity', '-Infinity')"
            return f"if({is_non_finite} or {matches_fully(text, _FINITE_FLOAT_PATTERN)} and {in_range}, {cast_expr}, null)"
        case _:
            return f"if({matches_fully(text, _get_canonical_pattern(data_type))}, {cast_expr}, null)"


def _get_canonical_pattern(data_type: DataType) -> str:
    match data_type:
        case BooleanType():
            return "t|f|true|false"
        case IntegralType():
            return _INTEGER_PATTERN
        case DecimalType(precision=precision, scale=scale):
            integer_part = (
                f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
            )
            return (
                rf"-?{integer_part}\.[0-9]{{{scale}}}" if scale else f"-?{integer_part}"
            )
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return _TIMESTAMP_PATTERN
        case TimestampType():
            return _TIMESTAMPTZ_PATTERN
    raise ValueError(f"{data_type.simpleString()} has no canonical text")


def render_text(value: str, data_type: DataType) -> str:
    """Format ``value`` as canonical text, preserving nulls."""
    match data_type:
        case BinaryType():
            return rf"r'\x' || lower(hex({value}))"
        case TimestampType():
            utc_timestamp = f"timestampadd(microsecond, unix_micros({value}), timestamp_ntz'1970-01-01 00:00:00')"
            return f"string({utc_timestamp}) || '+00'"
        case FloatType():
            return _render_float(value, plain_below=1e6)
        case DoubleType():
            return _render_float(value, plain_below=1e15)
        case _:
            return f"string({value})"


def _render_float(value: str, plain_below: float) -> str:
    """Convert Java's float format to canonical text, e.g. ``1.0E20`` to ``1e+20`` and ``1.0E7`` to ``10000000``."""
    text = f"string({value})"
    fixed_point = (
        rf"regexp_replace(string(cast({text} as decimal(38, 22))), r'\.?0+$', '')"
    )
    # Java switches to scientific notation at 1e7, but float4 requires it from 1e6.
    scientific = (
        rf"regexp_replace({text}, r'^(-?[0-9])([0-9]{{6}})\.([0-9]+)$', '$1.$2$3E6')"
    )
    with_exponent_sign = (
        rf"replace(regexp_replace({scientific}, r'\.?0*E', 'e+'), '+-', '-')"
    )
    return rf"""case
        when {value} = 0 then replace({text}, '.0', '')
        when abs(double({text})) >= 1e-4 and abs({value}) < {plain_below} then {fixed_point}
        else regexp_replace({with_exponent_sign}, r'(?<=e[+-])(?=[0-9]$)', '0')
    end"""
