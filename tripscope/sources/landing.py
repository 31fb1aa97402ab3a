"""Parse landed CSV files kept as text lines into typed trip and fare rows.

The landing area is a table with one row per text line: ``shard`` (file path
relative to the landing folder), ``line_no`` (1-based), ``line`` and
``landed_at``. Line 1 of every file is a header. Parsing is a projection per
line, so it runs in parallel over all files and never depends on how files are
split or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions import csv_lines
from tripscope.schemas import FARE_FIELDS, KIND_FARE, KIND_TRIP, TRIP_FIELDS

Layout = Sequence[tuple[str, T.DataType]]

# Internal working column names.
_TEXT = "_text"
_FIELDS = "_fields"


def with_line_text(lines: DataFrame) -> DataFrame:
    """Add the line without its trailing carriage return."""
    return lines.withColumn(_TEXT, csv_lines.drop_trailing_cr(F.col("line")))


def is_header() -> Column:
    return F.col("line_no") == 1


def is_blank() -> Column:
    return ~is_header() & (F.col(_TEXT) == "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither a file's header nor blank, with their cleaned text."""
    text = with_line_text(lines)
    return text.where(~is_header() & (F.col(_TEXT) != ""))


def parse_lines(lines: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Every data line as one row of ``layout``; bad or missing fields are NULL.

    ``keep`` names landing columns (``shard``, ``line_no``, ``landed_at``) to carry along.
    """
    rows = data_lines(lines).select(*keep, csv_lines.clean_fields(F.col(_TEXT)).alias(_FIELDS))
    return rows.select(*csv_lines.typed_fields(F.col(_FIELDS), layout), *keep)


def validate_lines(lines: DataFrame, layout: Layout, keep: Sequence[str] = ("shard", "line_no", "landed_at")) -> DataFrame:
    """Every data line parsed, with ``is_valid`` and a ``reason`` for invalid lines.

    A line is valid when it has exactly ``len(layout)`` fields and every non-empty
    field parses. ``reason`` names the field count or the unparsable columns.
    Typed fields are computed once; the checks compare them with the raw text.
    """
    n = len(layout)
    names = [name for name, _ in layout]
    rows = data_lines(lines).select(*keep, "line", csv_lines.clean_fields(F.col(_TEXT)).alias(_FIELDS))
    typed = rows.select(*csv_lines.typed_fields(F.col(_FIELDS), layout), *keep, "line", _FIELDS)
    n_fields = F.size(F.col(_FIELDS))
    flags = [
        (name, csv_lines.raw_field(F.col(_FIELDS), i).isNotNull() & F.col(name).isNull())
        for i, (name, dtype) in enumerate(layout)
        if not isinstance(dtype, T.StringType)
    ]
    bad_names = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    reason = F.when(n_fields != n, F.format_string(f"expected {n} fields, found %d", n_fields)).when(
        bad_names != "", F.concat(F.lit("unparsable: "), bad_names)
    )
    return typed.select(*names, *keep, "line", reason.isNull().alias("is_valid"), reason.alias("reason"))


def valid_rows(lines: DataFrame, layout: Layout, keep: Sequence[str] = ("shard", "line_no")) -> DataFrame:
    """Well-formed lines only, as typed rows plus the ``keep`` columns."""
    checked = validate_lines(lines, layout, keep=tuple(keep))
    return checked.where("is_valid").select(*[name for name, _ in layout], *keep)


def quarantine(lines: DataFrame, layout: Layout) -> DataFrame:
    """Malformed lines with where they came from and why they were rejected."""
    checked = validate_lines(lines, layout, keep=("shard", "line_no"))
    return checked.where(~F.col("is_valid")).select("shard", "line_no", "line", "reason")


def parse_fare_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed fare lines as the 11 typed fare columns."""
    return parse_lines(lines, FARE_FIELDS, keep)


def layout_of(kind: str) -> Layout:
    return {KIND_TRIP: TRIP_FIELDS, KIND_FARE: FARE_FIELDS}[kind]


def file_month_start(shard: Column) -> Column:
    """First day of the month named ``yyyy_MM`` in a file's name, as a timestamp."""
    base = F.substring_index(shard, "/", -1)
    year = F.regexp_extract(base, r"([0-9]{4})_([0-9]{2})", 1).try_cast("int")
    month = F.regexp_extract(base, r"([0-9]{4})_([0-9]{2})", 2).try_cast("int")
    return F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
