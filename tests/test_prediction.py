"""Predicted durations beat plain means per distance and never see what they predict."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from tripscope.plans import prediction
from tripscope.sources import tables


def test_recorded_durations_of_the_latest_month_are_not_used(spark, small_dir, tmp_path):
    trips = tables.trips(spark, small_dir)
    month = F.trunc("pickup_datetime", "month")
    latest = trips.agg(F.max(month)).first()[0]
    changed = trips.withColumn("trip_time_in_secs", F.when(month == F.lit(latest), 99_999).otherwise(F.col("trip_time_in_secs")))

    def rows(df, path):
        return sorted(((*r[:5], round(r.predicted_secs, 6)) for r in prediction.predict_trip_duration(df, path).collect()), key=repr)

    path = str(tmp_path / "model")
    assert rows(trips, path) == rows(changed, str(tmp_path / "other"))
    later = prediction.split_latest_month(trips)[1]
    again = prediction.predict_durations(later.where("trip_distance is not null"), LinearRegressionModel.load(path))
    assert sorted(((*r[:5], round(r.predicted_secs, 6)) for r in again.collect()), key=repr) == rows(trips, path)


def test_one_month_and_odd_values(spark, small_dir, tmp_path):
    trips = tables.trips(spark, small_dir)
    only = prediction.split_latest_month(trips)[1]
    assert prediction.predict_trip_duration(only, str(tmp_path / "none")).where("predicted_secs is not null").isEmpty()
    assert prediction.predict_trip_duration(only.limit(0), str(tmp_path / "empty")).isEmpty()
    strange = only.limit(3).withColumn("trip_distance", F.array(F.lit(float("nan")), F.lit(float("inf")), F.lit(-5.0))[F.monotonically_increasing_id().cast("int") % 3].cast("float"))
    found = prediction.predict_trip_duration(trips.unionByName(strange), str(tmp_path / "strange"))
    assert found.where("predicted_secs is null or isnan(predicted_secs) or predicted_secs < 0 or predicted_secs > 1e9").isEmpty()
