"""A copy of the trip history in which lookups by pickup area and time skip most of the data."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope import workspace
from tripscope.functions import expressions as X
from tripscope.sources import sinks, tables

# Steps per dimension, as a power of two.
STEP_BITS = 10
# Parquet keeps the least and greatest value of each column per row group.
ROW_GROUPS = 500
MIN_GROUP_ROWS, MAX_GROUP_ROWS = 50, 1_000_000


def _interleaved(steps: list[Column]) -> Column:
    """Position on a Z-order curve: the bits of all steps in turn, so that near positions mostly share their first bits."""
    bits = [
        F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(steps) + i)
        for bit in range(STEP_BITS) for i, step in enumerate(steps)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def store_by_place_and_time_to(trips: DataFrame, target: str) -> DataFrame:
    """Write all trips to ``target``, those close in pickup position and time together, and read them back.

    Latitude, longitude and time are cut into equal steps over the range that holds the middle 98 % of
    known values; others go to the first or last step, missing ones to the first. Rows are
    dealt to files by range of their position on a curve through these steps. Where many rows share
    one position, their time and place in the input split them further.
    """
    known = X.nonzero_position("pickup_latitude", "pickup_longitude")
    by = {
        "y": F.when(known, F.col("pickup_latitude").cast("double")),
        "x": F.when(known, F.col("pickup_longitude").cast("double")),
        "t": X.wall_seconds("pickup_datetime").cast("double"),
    }
    ranges = trips.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(v, [0.01, 0.99]).alias(d) for d, v in by.items()]).first()
    last = 2**STEP_BITS - 1

    def step(d: str) -> Column:
        low, high = ranges[d] or (0.0, 0.0)
        return F.coalesce(F.least(F.width_bucket(by[d], F.lit(low), F.lit(high), F.lit(last)), F.lit(last)), F.lit(0)).cast("bigint")

    stepped = trips.select(F.struct(*trips.columns).alias("trip"), *[step(d).alias(d) for d in by], F.monotonically_increasing_id().alias("row"))
    order = ["curve", "trip.pickup_datetime", "row"]
    placed = stepped.select("trip", _interleaved([F.col(d) for d in by]).alias("curve"), "row")
    rows = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("trip.*")
    group_rows = min(max(ranges["n"] // ROW_GROUPS, MIN_GROUP_ROWS), MAX_GROUP_ROWS)
    rows.write.mode("overwrite").option("parquet.block.row.count.limit", group_rows).parquet(target)
    return sinks.read_parquet(trips.sparkSession, target, trips.schema)


def picked_up_within(
    trips: DataFrame, south: float, west: float, north: float, east: float, since: datetime, until: datetime
) -> DataFrame:
    """Trips picked up in an area, edges included, from ``since`` to before ``until``. The filters reach the scan."""
    lat, lon, at = F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("pickup_datetime")
    start, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (since, until))
    return trips.where(lat.between(south, north) & lon.between(west, east) & (at >= start) & (at < end))


def history_by_place_and_time_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the trip history at ``target``, replacing it; without one, in a folder of its own."""
    return store_by_place_and_time_to(tables.trips(spark, data_dir), target or workspace.run_dir(spark, "trips_by_place_and_time"))


HISTORY_BY_PLACE_AND_TIME_SQL = "SELECT * FROM trip_data"
