"""Parsing of CSV content stored in a string column.

``from_csv`` requires the same column order for all rows and does not report a line's field count.
Each delivered file has its own header, so files are parsed with string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from stintwise.functions.numbers import finite_or_null

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'

# Ordered from narrowest to widest: each type can represent all the preceding ones.
FIELD_KINDS = ("empty", "integer", "decimal", "text")


def split_lines(text: Column) -> Column:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    text = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(text, r"\r?\n"), "")


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``; empty fields and invalid or overflowing numbers yield null."""
    if data_type == "string":
        return when(field != "", field)
    if data_type == "double":
        return when(
            field.rlike(DECIMAL_PATTERN), finite_or_null(field.try_cast("double"))
        )
    return when(field.rlike(INTEGER_PATTERN), field.try_cast(data_type))


def infer_field_kind(field: Column) -> Column:
    """Return the index of the narrowest type in ``FIELD_KINDS`` that can represent the field."""
    return (
        when(field == "", FIELD_KINDS.index("empty"))
        .when(field.rlike(INTEGER_PATTERN), FIELD_KINDS.index("integer"))
        .when(field.rlike(DECIMAL_PATTERN), FIELD_KINDS.index("decimal"))
        .otherwise(FIELD_KINDS.index("text"))
    )
