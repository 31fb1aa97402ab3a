"""Forecasts beat last week's figures, and published demand singles out no driver."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tripscope.plans import outlook
from tripscope.sources import tables


def test_forecast_beats_last_week(spark, sf_dir):
    found = outlook.demand_forecast_job(spark, sf_dir).cache()
    cells = outlook._cells(tables.trips(spark, sf_dir)).select("latitude", "longitude", "pickup_datetime").cache()
    assert found.count() == cells.select("latitude", "longitude").distinct().count() * 336
    assert found.where("predicted_trips is null or isnan(predicted_trips) or predicted_trips < 0").isEmpty()
    last = cells.agg(F.max("pickup_datetime")).first()[0].replace(hour=0, minute=0, second=0)
    week = found.where("trips is not null")
    span = week.agg(F.min("hour_start"), F.max("hour_start"), F.sum("trips")).first()
    assert span[:2] == (last - timedelta(days=6), last + timedelta(hours=23))
    assert span[2] == cells.where(F.col("pickup_datetime") >= F.lit(last - timedelta(days=6)).cast("timestamp_ntz")).count()
    before = cells.groupBy("latitude", "longitude", (F.date_trunc("hour", "pickup_datetime") + F.expr("interval 7 days")).cast("timestamp_ntz").alias("hour_start")).agg(F.count("*").alias("n"))
    both = week.join(before, ["latitude", "longitude", "hour_start"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    error = both.agg(F.avg((F.col("trips") - F.col("predicted_trips")) ** 2).alias("forecast"), F.avg((F.col("trips") - F.col("n")) ** 2).alias("last_week")).first()
    assert error.forecast < 0.7 * error.last_week


def _trip(driver, time, longitude=-73.99):
    return (driver, time, 40.75, longitude, 600, 2.0)


TRIP_TYPES = "hack_license string, pickup_datetime timestamp_ntz, pickup_latitude float, pickup_longitude float, trip_time_in_secs int, trip_distance float"


def test_forecast_by_hand(spark):
    """Two trips a week at one hour, then none, then the last recorded day."""
    first = datetime(2013, 3, 4, 8)
    trips = [_trip("A", first + timedelta(weeks=w, minutes=m)) for w in (0, 1) for m in (5, 55)] + [_trip("A", first + timedelta(weeks=4))]
    found = {r.hour_start: r for r in outlook.demand_forecast(spark.createDataFrame(trips, TRIP_TYPES)).collect()}
    assert len(found) == 336
    last, following = found[first + timedelta(weeks=4)], found[first + timedelta(weeks=5)]
    weights = [0.2 * 0.8**n for n in range(5)]
    assert last.trips == 1 and abs(last.predicted_trips - 2 * (weights[2] + weights[3]) / sum(weights[:4])) < 1e-12
    assert following.trips is None and abs(following.predicted_trips - (weights[0] + 2 * (weights[3] + weights[4])) / sum(weights)) < 1e-12
    assert sum(r.predicted_trips > 0 for r in found.values()) == 2
    assert outlook.demand_forecast(spark.createDataFrame([], TRIP_TYPES)).isEmpty()


def test_published_demand_matches_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(outlook.publish_anonymous_demand_job(spark, data_dir), data_dir, outlook.PUBLISH_ANONYMOUS_DEMAND_SQL)


def test_every_trip_is_published_once_at_most(spark, tmp_path):
    day = datetime(2013, 3, 4)
    trips = [_trip(f"D{i}", day + timedelta(hours=8)) for i in range(5)]
    trips += [_trip(f"D{i}", day + timedelta(hours=9 + i)) for i in range(5)]
    trips += [_trip(f"D{i}", day + timedelta(days=1 + i)) for i in range(5)]
    trips += [_trip("D1", day + timedelta(days=40 + i)) for i in range(9)]
    found = outlook.publish_anonymous_demand(spark.createDataFrame(trips, TRIP_TYPES), str(tmp_path / "published")).collect()
    assert sorted((r.detail, r.period_start, r.trips) for r in found) == [("date", day, 5), ("hour", day + timedelta(hours=8), 5), ("month", datetime(2013, 3, 1), 5)]
