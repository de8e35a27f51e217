"""Lax type coercion of JSON values to declared column types.

The rules follow the lax mode of common Python validation libraries, which is what the
services that land these APIs use:

==============  ==========================================================
target          accepted
==============  ==========================================================
bigint          integers; integral decimals (``40.0``); integral numeric text
                (``"12"``, ``"40.0"``); ``true``/``false`` as 1/0
double          any number; numeric text; booleans as 1.0/0.0
string          text only (a number or object is a type error)
boolean         ``true``/``false``; 0/1; the texts t, f, true, false, y, n, yes, no,
                on, off, 1, 0 in any case
timestamp       ISO 8601 text with ``Z``, an offset or none (read as UTC);
                numbers as Unix seconds (milliseconds beyond 2e10)
==============  ==========================================================

A missing value and a JSON ``null`` both read as NULL without error. A present value
that does not convert gives NULL and sets the error flag; it never silently becomes a
wrong value.

The rules are written once, as SQL text over a variant expression, and parsed into a
Column per output value: a wide table becomes a few dozen parsed expressions rather than
thousands of small Column calls, and the result runs in generated code with no Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts accepted as booleans (compared after trimming and lower-casing).
TRUE_TEXTS = ("t", "true", "y", "yes", "on", "1")
FALSE_TEXTS = ("f", "false", "n", "no", "off", "0")

_INT_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"
_FLOAT_TYPES = "('DOUBLE', 'FLOAT')"


def sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _texts(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(sql_literal(v) for v in values) + ")"


#: Text that reads as a number, and text that starts with a full date.
NUMBER_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def coerce_sql(v: str, data_type: str) -> tuple[str, str]:
    """SQL for ``(value, conversion_error)`` of the variant expression ``v``."""
    t = f"schema_of_variant({v})"
    is_num = f"({t} IN {_INT_TYPES} OR {t} IN {_FLOAT_TYPES} OR {t} LIKE 'DECIMAL%')"
    text = f"try_variant_get({v}, '$', 'string')"
    if data_type == "string":
        value = f"CASE WHEN {t} = 'STRING' THEN {text} END"
    elif data_type == "bigint":
        dec = f"try_variant_get({v}, '$', 'decimal(38,9)')"
        tdec = f"try_cast(trim({text}) AS decimal(38,9))"
        # a fraction beyond nine digits is lost in the decimal, but not in the double
        whole = f"try_variant_get({v}, '$', 'double') % 1 = 0"
        twhole = f"trim({text}) RLIKE '{NUMBER_TEXT}' AND try_cast(trim({text}) AS double) % 1 = 0"
        value = (
            f"CASE WHEN {t} IN {_INT_TYPES} THEN try_variant_get({v}, '$', 'bigint') "
            f"WHEN {t} LIKE 'DECIMAL%' OR {t} IN {_FLOAT_TYPES} THEN "
            f"(CASE WHEN {whole} AND {dec} = floor({dec}) THEN try_cast({dec} AS bigint) END) "
            f"WHEN {t} = 'STRING' THEN (CASE WHEN {twhole} AND {tdec} = floor({tdec}) THEN try_cast({tdec} AS bigint) END) "
            f"WHEN {t} = 'BOOLEAN' THEN CAST(try_variant_get({v}, '$', 'boolean') AS bigint) END"
        )
    elif data_type == "double":
        value = (
            f"CASE WHEN {is_num} THEN try_variant_get({v}, '$', 'double') "
            f"WHEN {t} = 'STRING' AND trim({text}) RLIKE '{NUMBER_TEXT}' THEN try_cast(trim({text}) AS double) "
            f"WHEN {t} = 'BOOLEAN' THEN CAST(try_variant_get({v}, '$', 'boolean') AS double) END"
        )
    elif data_type == "boolean":
        low = f"lower(trim({text}))"
        dec = f"try_variant_get({v}, '$', 'decimal(38,9)')"
        value = (
            f"CASE WHEN {t} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
            f"WHEN {is_num} THEN (CASE WHEN {dec} = 1 THEN true WHEN {dec} = 0 THEN false END) "
            f"WHEN {t} = 'STRING' THEN (CASE WHEN {low} IN {_texts(TRUE_TEXTS)} THEN true "
            f"WHEN {low} IN {_texts(FALSE_TEXTS)} THEN false END) END"
        )
    elif data_type == "timestamp":
        dec = f"try_variant_get({v}, '$', 'decimal(38,6)')"
        secs = f"(CASE WHEN abs({dec}) > 2e10 THEN {dec} / 1000 ELSE {dec} END)"
        value = (
            f"CASE WHEN {t} = 'STRING' AND trim({text}) RLIKE '{DATE_TEXT}' THEN try_to_timestamp(trim({text})) "
            f"WHEN {t} = 'STRING' THEN NULL "
            f"WHEN {is_num} THEN timestamp_micros(try_cast({secs} * 1000000 AS bigint)) END"
        )
    else:
        raise ValueError(f"unknown type {data_type!r}")
    error = f"({t} IS NOT NULL AND {t} <> 'VOID' AND ({value}) IS NULL)"
    return value, error


def at_path(base: str, jsonpath: str) -> str:
    """SQL for the variant at ``jsonpath`` under the variant expression ``base``."""
    if jsonpath == "$":
        return base
    return f"try_variant_get({base}, {sql_literal(jsonpath)}, 'variant')"


def coerce_at(base: str, jsonpath: str, data_type: str) -> tuple[Column, Column]:
    """``(value, conversion_error)`` Columns of the value at a path of a variant column."""
    value, error = coerce_sql(at_path(base, jsonpath), data_type)
    return F.expr(value), F.expr(error)


def value_at(base: str, jsonpath: str, data_type: str) -> Column:
    return coerce_at(base, jsonpath, data_type)[0]


def was_text_sql(v: str) -> str:
    return f"coalesce(schema_of_variant({v}) = 'STRING', false)"


def was_text_at(base: str, jsonpath: str) -> Column:
    """True when the JSON value at the path arrived as a string."""
    return F.expr(was_text_sql(at_path(base, jsonpath)))
