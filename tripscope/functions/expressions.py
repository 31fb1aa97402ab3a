"""Column expressions shared by the analyses.

All of them are Spark built-ins, so they stay inside whole-stage code
generation. Calendar fields read timestamps as wall-clock values; on
``timestamp_ntz`` columns no session time zone is involved.

Two bucket rules are deliberately different:

* :func:`floor_bucket` gives the lower edge of a 0.1-mile bucket. The product
  ``x * 10`` is taken in 32-bit floating point on the stored float, so a
  stored 0.7 lands in bucket 0.7 and not 0.6 (in double, 0.7f * 10 is
  6.99999988).
* :func:`round_bucket` and :func:`grid_cell` round the stored float's exact
  value half away from zero, so a stored 1.15 (really 1.149999976...) gives 1.1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(ts: ColumnLike) -> Column:
    """Calendar month 1-12."""
    return F.month(_col(ts))


def year_of(ts: ColumnLike) -> Column:
    """Calendar year."""
    return F.year(_col(ts))


def day_of_week(ts: ColumnLike) -> Column:
    """Weekday, 1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_col(ts))


def calendar_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_start(ts: ColumnLike) -> Column:
    """Midnight at the start of the timestamp's day, as a wall-clock time."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def hour_start(ts: ColumnLike) -> Column:
    """The start of the timestamp's hour, as a wall-clock time."""
    into_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(_col(ts)), F.extract(F.lit("SECOND"), _col(ts)))
    return _col(ts) - into_hour


def hour_of_day(ts: ColumnLike) -> Column:
    """Hour 0-23."""
    return F.hour(_col(ts))


def floor_bucket(x: ColumnLike, per_unit: int = 10) -> Column:
    """Lower edge of the ``1/per_unit``-wide bucket of a float, as double.

    The multiplication stays 32-bit (float times float); Spark's ANSI rules would
    otherwise widen ``float * int`` to double and misplace edges like 0.7.
    """
    scaled = _col(x) * F.lit(per_unit).cast("float")
    return F.floor(scaled).cast("double") / F.lit(float(per_unit))


def round_bucket(x: ColumnLike, decimals: int = 1) -> Column:
    """Round a float to ``decimals`` places, halves away from zero, keeping its type."""
    return F.round(_col(x), decimals)


def grid_cell(coordinate: ColumnLike, decimals: int = 3) -> Column:
    """Snap a coordinate to a grid of ``10**-decimals`` degrees (0.001 by default)."""
    return F.round(_col(coordinate), decimals)


def rate(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """True division in double; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pace(secs: ColumnLike, miles: ColumnLike) -> Column:
    """Seconds per mile of one trip; NULL for a zero or NULL distance."""
    return rate(secs, miles)


def nonzero_position(lat: ColumnLike, lon: ColumnLike) -> Column:
    """True when both coordinates are present and non-zero (no range check)."""
    lat_c, lon_c = _col(lat), _col(lon)
    return lat_c.isNotNull() & lon_c.isNotNull() & (lat_c != 0) & (lon_c != 0)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier).

    The difference of wall-clock readings, whatever the session's time zone.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def wall_seconds(ts: ColumnLike) -> Column:
    """Seconds of a wall-clock reading since the start of 1970, with microseconds, as a decimal."""
    return (_col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second").cast("decimal(24, 6)")
