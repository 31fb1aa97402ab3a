"""Wall-clock times mean the same in every session time zone."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripscope.functions import expressions as X
from tripscope.operators import sampling
from tripscope.sources import tables
from tripscope.streaming.landed_streams import event_instant

ZONES = ["UTC", "America/New_York"]


@pytest.fixture
def in_zones(spark):
    """Run a function once per zone and give back its results."""
    before = spark.conf.get("spark.sql.session.timeZone")

    def run(make):
        results = []
        for zone in ZONES:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(make())
        return results

    yield run
    spark.conf.set("spark.sql.session.timeZone", before)


def test_expressions_across_a_clock_change(spark, in_zones):
    def make():
        times = spark.sql("select timestamp_ntz'2013-03-10 02:30:15.5' as a, timestamp_ntz'2013-03-10 04:00:15.5' as b")
        row = times.select(
            X.seconds_between("a", "b"), X.hour_start("a"), X.day_start("a"), F.unix_micros(event_instant(F.col("b"))) - F.unix_micros(event_instant(F.col("a")))
        )
        return tuple(row.first())

    want = (5400, datetime(2013, 3, 10, 2), datetime(2013, 3, 10), 5_400_000_000)
    assert in_zones(make) == [want, want]


@pytest.mark.parametrize("analysis", [ lambda t: sampling.keyed_sample(t, 0.2)])
def test_analyses(spark, small_dir, in_zones, analysis):
    utc, other = in_zones(lambda: sorted(map(str, analysis(tables.trips(spark, small_dir)).collect())))
    assert utc == other and utc
