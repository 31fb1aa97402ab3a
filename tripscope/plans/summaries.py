"""Incremental upkeep of the per-day trip summary.

The summary is kept as partial sums per date and source, where a source is the
stored history or one arrival of a landed file. New files only add sums of their own;
a day's summary is the total over its sources, so late trips correct earlier days
without reading the history again.

A store holds:

* ``sums/``: partial sums, one partition per source, each replaced as a whole;
* ``counted/``: the sources counted so far, written after everything else;
* ``summary/``: the finished summary, one partition per date.

A run that stops early leaves its files uncounted. The next run counts them again:
their partitions are replaced by equal ones and the same dates are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope import workspace
from tripscope.functions import expressions as X
from tripscope.plans import landing as landed_jobs
from tripscope.schemas import LOAD_LOG_SCHEMA, TRIP_FIELDS
from tripscope.sources import landing, sinks, tables

_SUMS = "date date, trips bigint, miles double, n_miles bigint, secs bigint, n_secs bigint, shard string, landed_at timestamp_ntz"
_SUMMARY = "trips bigint, total_miles double, avg_miles double, total_secs bigint, avg_secs double, date date"
# The history has no file name of its own.
HISTORY = "stored history"


def _sums(trips: DataFrame, *source: str) -> DataFrame:
    miles = F.col("trip_distance").cast("double")
    return trips.groupBy(X.calendar_date("pickup_datetime").alias("date"), *source).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(miles).alias("miles"),
        F.count(miles).alias("n_miles"),
        F.sum("trip_time_in_secs").cast("bigint").alias("secs"),
        F.count("trip_time_in_secs").alias("n_secs"),
    )


def read_daily_summary(spark: SparkSession, store: str) -> DataFrame:
    """The summary kept in ``store``, one row per pickup date."""
    kept = sinks.read_or_empty(spark, f"{store}/summary", T.StructType.fromDDL(_SUMMARY))
    return kept.select("date", "trips", "total_miles", "avg_miles", "total_secs", "avg_secs")


def update_daily_summary(trips: DataFrame, lines: DataFrame, log: DataFrame, store: str) -> DataFrame:
    """Count newly landed files into the summary of ``store``; returns the corrected dates.

    Files are new if neither ``log`` nor an earlier run finished them; the stored
    history is counted once, by the first run. Each date with new trips gives one row, with the
    trips counted before (``trips_before``) and its summary over all trips.
    """
    spark = trips.sparkSession
    counted = sinks.read_or_empty(spark, f"{store}/counted", LOAD_LOG_SCHEMA)
    is_first = counted.where(F.col("shard") == HISTORY).isEmpty()
    known = log.select(*LOAD_LOG_SCHEMA.fieldNames()).unionByName(counted)
    # Written down, so that exactly the files counted here are recorded below.
    new_files = sinks.write_and_read(landed_jobs.files_to_load(lines, known), f"{store}/pending/{uuid.uuid4().hex}")
    source = ["shard", "landed_at"]
    new_trips = landing.valid_rows(lines.join(F.broadcast(new_files), source, "left_semi"), TRIP_FIELDS, keep=source)
    sums = _sums(new_trips, *source)
    if is_first:
        history = _sums(trips).withColumns({"shard": F.lit(HISTORY), "landed_at": F.lit(None).cast("timestamp_ntz")})
        sums = sums.unionByName(history)
    sinks.write_parquet(sums, f"{store}/sums", partition_by=source, dynamic_partitions=True)

    is_new = new_files.select(*source, F.lit(True).alias("is_new"))
    sources = counted.select(*source, F.lit(False).alias("is_new")).unionByName(is_new)
    if is_first:
        sources = sources.unionByName(spark.createDataFrame([(HISTORY, None, False)], sources.schema))
    sources = sources.select(F.col("shard").alias("_shard"), F.col("landed_at").alias("_landed_at"), "is_new")
    same = (F.col("shard") == F.col("_shard")) & F.col("landed_at").eqNullSafe(F.col("_landed_at"))
    stored = sinks.read_or_empty(spark, f"{store}/sums", T.StructType.fromDDL(_SUMS)).join(F.broadcast(sources), same)
    per_date = stored.groupBy("date").agg(
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("trips"))), F.lit(0)).alias("trips_before"),
        F.max("is_new").alias("is_touched"),
        F.sum("trips").alias("trips"),
        F.sum("miles").alias("total_miles"),
        X.rate(F.sum("miles"), F.sum("n_miles")).alias("avg_miles"),
        F.sum("secs").alias("total_secs"),
        X.rate(F.sum("secs"), F.sum("n_secs")).alias("avg_secs"),
    )
    updated = sinks.write_and_read(per_date if is_first else per_date.where("is_touched"), f"{store}/updates/{uuid.uuid4().hex}")
    sinks.write_parquet(updated.drop("trips_before", "is_touched"), f"{store}/summary", partition_by=["date"], dynamic_partitions=True)
    done = new_files.select("shard", "landed_at", F.localtimestamp().alias("loaded_at"))
    if is_first:
        done = done.unionByName(spark.createDataFrame([(HISTORY, None)], "shard string, landed_at timestamp_ntz").withColumn("loaded_at", F.localtimestamp()))
    sinks.write_parquet(done, f"{store}/counted", mode="append")
    return updated.where("is_touched").select("date", "trips_before", "trips", "total_miles", "avg_miles", "total_secs", "avg_secs")


def update_daily_summary_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Update the summary in ``store``; without one, start a summary of its own."""
    return update_daily_summary(
        tables.trips(spark, data_dir), tables.landed_trip_lines(spark, data_dir), tables.load_log(spark, data_dir),
        store or workspace.run_dir(spark, "daily_summary"),
    )


# The corrected dates of a first update, counted anew over all trips.
UPDATE_DAILY_SUMMARY_SQL = f"""
WITH n AS (SELECT pickup_datetime, trip_distance, trip_time_in_secs, 1 AS fresh FROM {landed_jobs.TRIP_LINES_SQL} p
           WHERE is_valid AND NOT EXISTS (SELECT 1 FROM load_log g WHERE g.shard = p.shard AND g.landed_at = p.landed_at AND g.loaded_at IS NOT NULL)
           UNION ALL SELECT pickup_datetime, trip_distance, trip_time_in_secs, 0 FROM trip_data)
SELECT CAST(pickup_datetime AS DATE) AS "date", count(*) FILTER (fresh = 0) AS trips_before, count(*) AS trips,
       sum(CAST(trip_distance AS DOUBLE)) AS total_miles, avg(CAST(trip_distance AS DOUBLE)) AS avg_miles,
       CAST(sum(trip_time_in_secs) AS BIGINT) AS total_secs, avg(trip_time_in_secs) AS avg_secs
FROM n GROUP BY 1 HAVING max(fresh) = 1
"""
