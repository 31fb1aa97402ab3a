"""Demand per area and hour: forecasts of the coming week, and figures fit for publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope import workspace
from tripscope.functions import expressions as X
from tripscope.plans.geo import FLOW_DECIMALS
from tripscope.sources import sinks, tables

HOURS_PER_WEEK = 168
# Weight of the latest week in a forecast; each week before counts for a fifth less.
SMOOTHING = 0.2

MIN_DRIVERS = 5


def _cells(trips: DataFrame) -> DataFrame:
    """Trips with a pickup time and position, with the coordinates of their cell."""
    known = trips.where(F.col("pickup_datetime").isNotNull() & X.nonzero_position("pickup_latitude", "pickup_longitude"))
    return known.withColumns({"latitude": X.grid_cell("pickup_latitude", FLOW_DECIMALS), "longitude": X.grid_cell("pickup_longitude", FLOW_DECIMALS)})


def demand_forecast(trips: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Trips per area and hour of the latest recorded week and the one after it, each forecast from what came before.

    A forecast is the exponentially weighted mean of the same hour in all earlier weeks. Weeks without
    trips count as zero, so one grouping of the recorded hours gives all sums.
    """
    cells = _cells(trips)
    hours = cells.groupBy("latitude", "longitude", X.hour_start("pickup_datetime").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    hours = sinks.write_and_read(hours, workspace.run_dir(trips.sparkSession, "hourly_trips"))
    span = hours.agg(F.min("hour_start").alias("first"), F.max(X.day_start("hour_start")).alias("last")).first()
    last = F.lit(span.last).cast("timestamp_ntz")
    weeks = F.array(last - F.make_dt_interval(F.lit(6)), last + F.make_dt_interval(F.lit(1)))
    since = F.floor(X.seconds_between("week_start", "hour_start") / 3600)
    earlier = hours.withColumn("week_start", F.explode(weeks)).where("hour_start < week_start").withColumns({"hour": F.pmod(since, F.lit(HOURS_PER_WEEK)), "ago": -F.floor(since / HOURS_PER_WEEK)})
    # Weights of the recorded weeks add up to one.
    recorded = F.ceil(X.seconds_between(F.lit(span.first).cast("timestamp_ntz"), F.col("week_start")) / (3600 * HOURS_PER_WEEK))
    weight = smoothing * F.pow(F.lit(1 - smoothing), F.col("ago") - 1) / (1 - F.pow(F.lit(1 - smoothing), recorded))
    forecast = earlier.groupBy("latitude", "longitude", "week_start", "hour").agg(F.sum(F.col("trips") * weight).alias("predicted_trips"))
    grid = hours.select("latitude", "longitude").distinct().withColumn("week_start", F.explode(weeks)).withColumn("hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_PER_WEEK - 1).cast("bigint"))))
    grid = grid.withColumn("hour_start", F.col("week_start") + F.make_dt_interval(F.lit(0), F.col("hour").cast("int")))
    return (
        grid.join(forecast, ["latitude", "longitude", "week_start", "hour"], "left")
        .join(hours, ["latitude", "longitude", "hour_start"], "left")
        .select("latitude", "longitude", "hour_start", F.when(F.col("hour_start") < weeks[1], F.coalesce("trips", F.lit(0))).alias("trips"), F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips"))
    )


def publish_anonymous_demand(trips: DataFrame, target: str, min_drivers: int = MIN_DRIVERS) -> DataFrame:
    """Trips per area in the finest time detail that stands for at least ``min_drivers`` drivers.

    Trips are reduced to sums per area, hour and driver first. Groups by hour with too few drivers
    are grouped by date, and those left over by month; what remains is withheld. Writes the published rows to ``target``.
    """
    miles = F.col("trip_distance").cast("double")
    left = _cells(trips.where(F.col("hack_license").isNotNull())).groupBy("latitude", "longitude", X.hour_start("pickup_datetime").alias("period_start"), "hack_license").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_time_in_secs").alias("secs"), F.count("trip_time_in_secs").alias("n_secs"), F.sum(miles).alias("miles"), F.count(miles).alias("n_miles")
    )
    sums = ["trips", "secs", "n_secs", "miles", "n_miles"]
    group = ["latitude", "longitude", "period_start"]
    starts: dict[str, Column] = {"hour": F.col("period_start"), "date": X.day_start("period_start"), "month": F.trunc("period_start", "month").cast("timestamp_ntz")}
    published = None
    for detail, start in starts.items():
        per_driver = left.withColumn("period_start", start).groupBy(*group, "hack_license").agg(*[F.sum(c).alias(c) for c in sums])
        per_driver = sinks.write_and_read(per_driver, workspace.run_dir(trips.sparkSession, f"drivers_by_{detail}"))
        groups = per_driver.groupBy(*group).agg(F.count(F.lit(1)).alias("drivers"), *[F.sum(c).alias(c) for c in sums]).where(F.col("drivers") >= min_drivers)
        rows = groups.select(F.lit(detail).alias("detail"), "period_start", "latitude", "longitude", "trips", X.rate("secs", "n_secs").alias("avg_secs"), X.rate("miles", "n_miles").alias("avg_miles"))
        published = rows if published is None else published.unionByName(rows)
        left = per_driver.join(groups.select(*group), group, "left_anti")
    return sinks.write_and_read(published, target)


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast(tables.trips(spark, data_dir))


def publish_anonymous_demand_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish to ``target``, replacing it; without one, to a folder of its own."""
    return publish_anonymous_demand(tables.trips(spark, data_dir), target or workspace.run_dir(spark, "anonymous_demand"))


_CELL = "CAST(round(pickup_latitude, 2) AS FLOAT) AS latitude, CAST(round(pickup_longitude, 2) AS FLOAT) AS longitude"
PUBLISH_ANONYMOUS_DEMAND_SQL = f"""
WITH t AS (SELECT *, {_CELL} FROM trip_data WHERE hack_license IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_latitude <> 0 AND pickup_longitude <> 0),
     h AS (SELECT *, (SELECT count(DISTINCT u.hack_license) FROM t u WHERE (u.latitude, u.longitude, date_trunc('hour', u.pickup_datetime))
                      = (t.latitude, t.longitude, date_trunc('hour', t.pickup_datetime))) AS per_hour FROM t),
     l AS (SELECT * FROM h WHERE per_hour < 5),
     d AS (SELECT *, (SELECT count(DISTINCT u.hack_license) FROM l u WHERE (u.latitude, u.longitude, date_trunc('day', u.pickup_datetime))
                      = (l.latitude, l.longitude, date_trunc('day', l.pickup_datetime))) AS per_date FROM l),
     p AS (SELECT 'hour' AS detail, date_trunc('hour', pickup_datetime) AS period_start, * EXCLUDE (per_hour) FROM h WHERE per_hour >= 5
           UNION ALL SELECT 'date', date_trunc('day', pickup_datetime), * EXCLUDE (per_hour, per_date) FROM d WHERE per_date >= 5
           UNION ALL SELECT 'month', date_trunc('month', pickup_datetime), * EXCLUDE (per_hour, per_date) FROM d WHERE per_date < 5)
SELECT detail, CAST(period_start AS TIMESTAMP) AS period_start, latitude, longitude, count(*) AS trips, avg(trip_time_in_secs) AS avg_secs, avg(CAST(trip_distance AS DOUBLE)) AS avg_miles
FROM p GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT hack_license) >= 5
"""
