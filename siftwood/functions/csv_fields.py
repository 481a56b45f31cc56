"""Column expressions for CSV parsing: field splitting, missing-value tokens and type inference.

Fields are comma-delimited. A field that starts with a quote extends to its closing quote, may contain
commas and line breaks, and escapes quotes by doubling them. Other quotes and backslashes are literal,
and whitespace is not trimmed. Spark's built-in CSV reader supports only one null token and silently
repairs misquoted records, so these rules are implemented as expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

# Field values treated as missing, whether quoted or not.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_VALID_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_CLOSED_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,]*+'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# One bit flag per inferred type, so that ``bit_or`` aggregates all the types seen in a column.
_LONG = 1
_OVERSIZED_INTEGER = 2
_FRACTION = 4
_BOOLEAN = 8
_TEXT = 16


def _all_fields_match(record: Column, field_pattern: str) -> Column:
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def is_misquoted(record: Column) -> Column:
    """Check whether a record has an unterminated quoted field or text after a closing quote."""
    return record.contains('"') & ~_all_fields_match(record, _VALID_FIELD)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts a record ends inside a quoted field."""
    return text.contains('"') & ~_all_fields_match(text, _CLOSED_FIELD)


def stays_inside_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | ~_all_fields_match(
        concat(lit('"'), line), _CLOSED_FIELD
    )


def has_valid_closing_quote(line: Column) -> Column:
    """Check whether a comma or line end follows a continuation line's closing quote. Null if the field stays open."""
    closing_pattern = rf"\A{_QUOTED_FIELD[1:]}"
    return when(
        line.contains('"') & line.rlike(closing_pattern),
        line.rlike(rf"{closing_pattern}(?:,|\r?\z)"),
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their enclosing quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_VALID_FIELD})")
    )
    return when(record.contains('"'), quote_aware_split).otherwise(
        split(record, ",", -1)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def infer_type_flag(text: Column) -> Column:
    """Return the bit flag of the narrowest type that can represent ``text``, or 0 if it is null."""
    integer_flag = when(text.try_cast("bigint").isNotNull(), _LONG).when(
        _is_finite(text), _OVERSIZED_INTEGER
    )
    # Every numeric string sorts before ":", so this cheap comparison skips the regexes for most text.
    return (
        when(text.isNull(), 0)
        .when(text >= ":", when(_is_boolean(text), _BOOLEAN).otherwise(_TEXT))
        .when(
            ~text.contains(".") & text.rlike(_INTEGER_PATTERN),
            integer_flag.otherwise(_TEXT),
        )
        .when(text.rlike(_DECIMAL_PATTERN) & _is_finite(text), _FRACTION)
        .otherwise(_TEXT)
    )


def resolve_type_name(type_flags: Column) -> Column:
    """Return a column's inferred type name, given the ``bit_or`` of its ``infer_type_flag`` values.

    An all-null column is double. An integer-only column stays string if any value exceeds 64 bits,
    because such values are identifiers and would lose precision as doubles.
    """
    is_fractional = type_flags.between(
        _FRACTION, _FRACTION | _OVERSIZED_INTEGER | _LONG
    )
    return (
        when(type_flags == _LONG, "bigint")
        .when(type_flags.isNull() | (type_flags == 0) | is_fractional, "double")
        .when(type_flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is not a valid value of that type."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_DECIMAL_PATTERN) & _is_finite(text), value)
    if isinstance(data_type, BooleanType):
        return when(_is_boolean(text), value)
    return value


def normalize_header_names(fields: Sequence[str]) -> list[str]:
    """Name empty header fields ``Unnamed: <position>`` and suffix duplicates with ``.1``, ``.2`` and so on."""
    base_names = [
        field or f"Unnamed: {position}" for position, field in enumerate(fields)
    ]
    unique_names: list[str] = []
    for name in base_names:
        candidate, suffix = name, 0
        while candidate in unique_names or (suffix and candidate in base_names):
            suffix += 1
            candidate = f"{name}.{suffix}"
        unique_names.append(candidate)
    return unique_names


def _is_finite(text: Column) -> Column:
    cannot_overflow = (
        (octet_length(text) < 300) & ~text.contains("e") & ~text.contains("E")
    )
    return cannot_overflow | (F.abs(text.try_cast("double")) < float("inf"))


def _is_boolean(text: Column) -> Column:
    return (octet_length(text) <= len("false")) & lower(text).isin("true", "false")
