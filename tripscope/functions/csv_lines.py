"""Expressions that parse one comma-separated text line into typed fields.

Landed CSV files are kept as rows of text lines, so parsing is plain column
arithmetic that runs inside whole-stage code generation, in parallel over any
number of files, with no Python in the loop.

Rules, for a line and a target layout of N columns:

* one trailing carriage return is dropped; a line that is then empty is blank;
* the line is split on every comma; a field wholly enclosed in double quotes
  loses them; an empty field is NULL;
* field i binds to column i; missing fields are NULL and extra fields ignored;
* text fields are kept exactly as written (case and inner spaces included);
* timestamps must read ``yyyy-MM-dd HH:mm:ss`` exactly and name a real
  wall-clock time; numbers must be plain decimal text, integers whole and
  inside the 32-bit range; anything else is NULL.

A line is *well formed* when it has exactly N fields and every non-empty field
parses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The patterns end in \z because $ also matches before a final line break.
# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Whole numbers: optional sign and digits.
INTEGER_PATTERN = r"^[-+]?[0-9]+\z"
# The one accepted timestamp layout, yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """All comma-separated fields of a line, trailing empty fields included."""
    return F.split(text, ",", -1)


def unquote(field: Column) -> Column:
    """Remove the double quotes around a field that is wholly quoted."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def clean_fields(text: Column) -> Column:
    """All fields of a line, each unquoted and NULL when empty, computed once per line."""
    return F.transform(split_fields(text), lambda f: F.nullif(unquote(f), F.lit("")))


def raw_field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of an array from :func:`clean_fields`; NULL when missing."""
    return F.get(fields, index)


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a wall-clock ``timestamp_ntz``; NULL otherwise."""

    def part(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(TIMESTAMP_PATTERN), made)


def parse_value(text: Column, data_type: T.DataType) -> Column:
    """Convert one field's text to ``data_type`` by the strict rules above."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    raise TypeError(f"no text conversion for {data_type.simpleString()}")


def typed_fields(fields: Column, layout: Sequence[tuple[str, T.DataType]]) -> list[Column]:
    """One typed, named column per entry of ``layout``, bound by position."""
    return [parse_value(raw_field(fields, i), dtype).alias(name) for i, (name, dtype) in enumerate(layout)]
