"""Strict JSON parsing on top of Spark's permissive parser.

``from_json`` stops reading after the first value, so it accepts trailing content. To detect this, the
input is wrapped in an array and followed by a sentinel, which is the second element only if the input
is exactly one JSON value. The sentinel is generated randomly per process, so the input cannot forge it.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ballotry.schemas import BOOLEAN, TEXT, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEAL, _WRAPPER = (
    f"{prefix}_{secrets.token_hex(12)}" for prefix in ("sealed", "wrapped")
)

# The SQL types a variant uses for JSON integers (including those over 64 bits) and for all JSON numbers.
_INTEGER_TYPES = r"BIGINT|DECIMAL\((19|[23]\d),0\)"
_NUMBER_TYPES = "BIGINT|DECIMAL|DOUBLE"

# Numeric field values that the parser would reformat when reading them as strings.
_REFORMATTABLE_NUMBER_PATTERN = (
    r"(?:-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?+\d++)?+|-0)(?=[\s,}])"
)
_PARSER_NUMBER_PATTERN = (
    r'\n(?=[-"\dI])(?:-?\d++\.[-+\dE]++|\d++E[-+\d]++|0|"?-?Infinity"?)(?:\n|\z)'
)
_STRING_OR_DIGITS_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"?+)|([1-9])\d*+'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_SEAL}":true}}]'))


def is_well_formed(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value. Never null."""
    items = from_json(_wrap_with_sentinel(text), ArrayType(TEXT), _STRICT_JSON_OPTIONS)
    return F.slice(items, 2, 2).eqNullSafe(array(lit(f'{{"{_SEAL}":true}}')))


def parse_strict(
    text: Column, schema: StructType, should_reject: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` into a struct; null if it is malformed, violates ``schema`` or matches ``should_reject``."""
    wrapper_schema = build_schema(
        **{_WRAPPER: ArrayType(build_schema(schema, **{_SEAL: BOOLEAN}))}, misfit=TEXT
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    parsed = from_json(
        concat(lit(f'{{"{_WRAPPER}":'), _wrap_with_sentinel(text), lit("}")),
        wrapper_schema,
        options,
    )

    def unwrap(result: Column) -> Column:
        items = result[_WRAPPER]
        is_valid = result["misfit"].isNull() & (size(items) == 2) & get(items, 1)[_SEAL]
        return when(
            when(is_valid, ~should_reject(items[0])), items[0].dropFields(_SEAL)
        )

    return _evaluate_once(parsed, unwrap)


def parse_structure(text: Column) -> Column:
    """Parse ``text`` into a variant that preserves its fields and JSON types; null if it is malformed.

    Numbers are truncated to their leading digits, as a variant cannot distinguish a long integer from a long decimal.
    """

    def unwrap(items: Column) -> Column:
        has_sentinel = try_variant_get(items, f"$[1].{_SEAL}", "boolean")
        return when(has_sentinel, try_variant_get(items, "$[0]", "variant"))

    return _evaluate_once(
        try_parse_json(
            _wrap_with_sentinel(regexp_replace(text, _STRING_OR_DIGITS_PATTERN, "$1$2"))
        ),
        unwrap,
    )


def any_spelling(name: str) -> str:
    """Build a regex that matches a JSON field name with each character either literal or Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


def quote_numeric_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Quote the numbers in ``field_names`` that the parser would reformat, so they are read verbatim.

    A quote that follows a name's last character can only close a string, so string contents are never modified,
    and the result is well-formed if and only if ``text`` is.
    """
    name_pattern = "|".join(map(any_spelling, field_names))
    return regexp_replace(
        text,
        rf'("(?:{name_pattern})"\s*+:\s*+)({_REFORMATTABLE_NUMBER_PATTERN})',
        '$1"$2"',
    )


def may_have_reformatted_number(values: Sequence[Column], text: Column) -> Column:
    """Return whether any of the string ``values`` parsed from ``text`` may be a number the parser reformatted."""
    # Check the values first: they are much shorter than the text and nearly always short-circuit the condition.
    return concat_ws("\n", lit(""), *values).rlike(_PARSER_NUMBER_PATTERN) & text.rlike(
        rf":\s*+{_REFORMATTABLE_NUMBER_PATTERN}"
    )


def json_type(value: Column) -> Column:
    """Return a :func:`parse_structure` value's JSON type: object, array, string, integer, number, boolean or null."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "BIGINT", "integer")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.isNotNull(), "number")
    )


def as_integer(value: Column) -> Column:
    """Cast a variant to int; null unless it is a 32-bit JSON integer, so ``"33"`` and ``33.0`` are null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Cast a variant to double; null unless it is a JSON number."""
    return when(_has_type(value, _NUMBER_TYPES), value.try_cast("double"))


def as_label(value: Column) -> Column:
    """Cast a variant to string; null unless it is a JSON string or integer (a house number can be either)."""
    return when(_has_type(value, f"STRING|{_INTEGER_TYPES}"), value.cast("string"))


def _has_type(value: Column, sql_types: str) -> Column:
    # A single regex instead of chained comparisons keeps generated methods small enough for the JVM to compile.
    return schema_of_variant(value).rlike(f"^(?:{sql_types})")
