"""Prediction of trip durations from distance, hour and weekday.

A regression learns from all months but the latest and is judged on that one. A
trip's duration is modelled as a pace that depends on its hour and weekday, times
its distance, plus a part that depends on distance alone and may bend at a few knots. All
trips of one 0.1-mile bucket, hour and weekday share their features, so one grouping
reduces the history to a small weighted table, and the regression gives the same
model as over single trips.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope import workspace
from tripscope.functions import expressions as X
from tripscope.plans import travel
from tripscope.schemas import TRIP_KEY
from tripscope.sources import tables

# Distances in miles at which the duration may bend; beyond the last one it no longer grows.
KNOTS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 200.0)
RIDGE = 1e-4


def split_latest_month(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trips of earlier months, and those of the latest pickup month."""
    latest = trips.agg(F.max(F.trunc("pickup_datetime", "month"))).first()[0]
    month = F.trunc("pickup_datetime", "month")
    start = F.lit(latest).cast("date")
    return trips.where(month < start), trips.where(month == start)


def _features(miles: Column, hour: Column, weekday: Column) -> Column:
    """Distance and its part beyond each knot, then each hour's and weekday's share in the pace."""
    known = F.when(F.isnan(miles), 0.0).otherwise(F.greatest(F.lit(0.0), F.least(miles, F.lit(KNOTS[-1]))))
    bends = [known, *(F.greatest(F.lit(0.0), known - k) for k in KNOTS[:-1])]
    hours = [F.when(hour == h, known).otherwise(0.0) for h in range(24)]
    weekdays = [F.when(weekday == d, known).otherwise(0.0) for d in range(1, 8)]
    return array_to_vector(F.array(*bends, *hours, *weekdays))


def learn_durations(trips: DataFrame, path: str) -> LinearRegressionModel | None:
    """Learn from ``trips`` without their outliers and save the model at ``path``; ``None`` if no trip is left."""
    kept = travel.trim_outliers(trips, travel.iqr_fences(travel.trip_quartiles(trips)))
    cells = kept.groupBy(X.floor_bucket("trip_distance").alias("bucket"), X.hour_of_day("pickup_datetime").alias("hour"), X.day_of_week("pickup_datetime").alias("weekday")).agg(
        F.avg(F.col("trip_distance").cast("double")).alias("miles"), F.avg("trip_time_in_secs").alias("secs"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    rows = cells.select(_features(F.col("miles"), F.col("hour"), F.col("weekday")).alias("features"), "secs", "weight")
    if rows.isEmpty():
        return None
    model = LinearRegression(labelCol="secs", weightCol="weight", regParam=RIDGE, solver="normal").fit(rows)
    model.write().overwrite().save(path)
    return model


def predict_durations(trips: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Each trip with its expected duration, never negative; null without a model."""
    columns = [*TRIP_KEY, "trip_distance", "trip_time_in_secs"]
    if model is None:
        return trips.select(*columns, F.lit(None).cast("double").alias("predicted_secs"))
    features = _features(F.col("trip_distance").cast("double"), X.hour_of_day("pickup_datetime"), X.day_of_week("pickup_datetime"))
    guessed = model.setPredictionCol("_guess").transform(trips.select(*columns, features.alias("features")))
    return guessed.select(*columns, F.greatest(F.lit(0.0), "_guess").alias("predicted_secs"))


def predict_trip_duration(trips: DataFrame, path: str) -> DataFrame:
    """Predict the latest month's trips that have a distance by a model of the earlier months, saved at ``path``."""
    earlier, latest = split_latest_month(trips)
    return predict_durations(latest.where(F.col("trip_distance").isNotNull()), learn_durations(earlier, path))


def predict_trip_duration_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Predict the stored trips of the latest month; without a ``path``, save the model in a folder of its own."""
    return predict_trip_duration(tables.trips(spark, data_dir), path or workspace.run_dir(spark, "trip_duration_model"))
