"""Pooled rides: pairs of trips that could have shared one cab."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope import workspace
from tripscope.functions import expressions as X
from tripscope.plans import landing
from tripscope.sources import sinks

SEATS = 4
CLOSE_SECS = 300
CLOSE_DEGREES = 0.01

_POSITION = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
_KEY = ("pickup_datetime", "medallion", "hack_license", "vendor_id")
# Beyond this no coordinate is a position; such values are only alike if they are equal.
_MAX_DEGREES = 1000


def _riders(trips: DataFrame) -> DataFrame:
    """Trips with a free seat and all four coordinates, each with a number of its own."""
    position = {c: F.col(c).cast("double") for c in _POSITION}
    able = F.col("passenger_count").between(1, SEATS - 1) & F.col("pickup_datetime").isNotNull()
    for x in position.values():
        able = able & (x != 0) & (F.abs(x) < float("inf"))
    return trips.where(able).select(
        F.monotonically_increasing_id().alias("id"), F.struct(*_KEY).alias("trip"), F.col("passenger_count").alias("riders"),
        X.wall_seconds("pickup_datetime").alias("at"), *[x.alias(c) for c, x in position.items()],
    )


def _pairs_within_cells(riders: DataFrame) -> DataFrame:
    """Pair as many trips as possible within cells so small that any two of their trips are close enough.

    Parties of three take a single rider each; the single riders left over, then parties of two, pair up
    in order. Places in that order come from counts per cell and block of trips, so a crowded
    cell never meets in one task. At most one party of one or two stays alone in each cell.
    """

    def cell(c: str) -> Column:
        # A little under the allowed distance, so that rounding cannot exceed it.
        return F.when(F.abs(c) <= _MAX_DEGREES, F.floor(F.col(c) / (0.99 * CLOSE_DEGREES)).cast("double")).otherwise(F.col(c) * _MAX_DEGREES)

    where = ["slot", *[f"{c}_cell" for c in _POSITION]]
    placed = riders.select(
        "id", "riders", F.shiftright("id", 33).alias("block"), F.floor(F.col("at") / CLOSE_SECS).alias("slot"), *[cell(c).alias(f"{c}_cell") for c in _POSITION]
    )
    group = [*where, "riders", "block"]
    whole = Window.partitionBy(*where)
    earlier = Window.partitionBy(*where, "riders").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(
        *group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        *[F.coalesce(F.sum(F.when(F.col("riders") == size, F.col("n"))).over(whole), F.lit(0)).alias(name) for size, name in ((1, "singles"), (3, "threes"))],
    )
    in_block = placed.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("id")) - 1)
    ranked = in_block.join(counts, group).withColumn("place", F.col("place") + F.col("before"))
    with_three = (F.col("riders") == 3) | ((F.col("riders") == 1) & (F.col("place") < F.col("threes")))
    spare_singles = F.greatest(F.col("singles") - F.col("threes"), F.lit(0))
    in_line = F.when(F.col("riders") == 1, F.col("place") - F.col("threes")).otherwise(spare_singles + F.col("place"))
    cab = F.when(with_three, F.col("place")).otherwise(F.col("threes") + F.floor(in_line / 2))
    return ranked.groupBy(*where, cab.alias("cab")).agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("a", "b")


def _possible_pairs(riders: DataFrame) -> DataFrame:
    """All pairs that could share a cab, each once, among trips that found no partner in their own cell.

    One side lies in one large cell per trip, the other in all that its surroundings touch. That other side leaves out
    parties of three, which cannot share with each other; of the rest few are left in any place. A cell is
    known by a hash of its place, since the distances are compared anyway.
    """
    sizes = {"at": (4 * CLOSE_SECS, CLOSE_SECS), **{c: (5 * CLOSE_DEGREES, 1.01 * CLOSE_DEGREES) for c in _POSITION}}
    cell = F.xxhash64(*[f"{c}_cell" for c in sizes]).alias("cell")
    left = riders.withColumns({f"{c}_cell": F.floor(F.col(c) / size) for c, (size, _) in sizes.items()}).select(*riders.columns, cell)
    right = riders.where("riders < 3")
    for c, (size, reach) in sizes.items():
        touched = F.array_distinct(F.array(F.floor((F.col(c) - reach) / size), F.floor((F.col(c) + reach) / size)))
        right = right.withColumn(f"{c}_cell", F.explode(touched))
    right = right.select(*riders.columns, cell)
    close = (F.col("l.riders") + F.col("r.riders") <= SEATS) & ((F.col("l.riders") == 3) | (F.col("l.id") < F.col("r.id")))
    close = close & (F.abs(F.col("l.at") - F.col("r.at")) <= CLOSE_SECS)
    for c in _POSITION:
        close = close & (F.abs(F.col(f"l.{c}") - F.col(f"r.{c}")) <= CLOSE_DEGREES)
    return left.alias("l").join(right.alias("r"), "cell").where(close).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def _without(rows: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
    """Rows whose trip is in none of the pairs."""
    taken = pairs.select(F.explode(F.array("a", "b")).alias(column))
    return rows.join(taken, column, "left_anti")


def pool_rides(trips: DataFrame) -> DataFrame:
    """Pairs of trips that could have shared a cab, each trip in one at most, until no two trips left over could.

    Pickups at most five minutes apart, all coordinates within 0.01 degrees and at most four riders
    together. Most trips pair up within small cells. Among the others, every possible pair draws a number, and
    those that hold the lowest of both their trips are formed, round after round. Each round is written to
    shared storage.
    """
    spark, folder = trips.sparkSession, workspace.run_dir(trips.sparkSession, "pooled_rides")
    riders = sinks.write_and_read(_riders(trips), f"{folder}/riders")
    formed = [sinks.write_and_read(_pairs_within_cells(riders), f"{folder}/pairs/0")]
    possible = sinks.write_and_read(_possible_pairs(_without(riders, "id", formed[0])), f"{folder}/possible/0")
    while not possible.isEmpty():
        drawn = possible.select(F.struct(F.xxhash64("a", "b").alias("number"), "a", "b").alias("pair"))
        lowest = drawn.select("pair", F.explode(F.array("pair.a", "pair.b")).alias("id")).groupBy("id").agg(F.min("pair").alias("pair"))
        agreed = lowest.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n = 2").select("pair.a", "pair.b")
        formed.append(sinks.write_and_read(agreed, f"{folder}/pairs/{len(formed)}"))
        left_over = _without(_without(possible, "a", formed[-1]), "b", formed[-1])
        possible = sinks.write_and_read(left_over, f"{folder}/possible/{len(formed)}")
    pairs = spark.read.parquet(*[f"{folder}/pairs/{n}" for n in range(len(formed))])
    for end, name in (("a", "one"), ("b", "two")):
        pairs = pairs.join(riders.select(F.col("id").alias(end), F.col("trip").alias(name)), end)
    ordered = pairs.select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two"))
    columns = ("medallion", "hack_license", "vendor_id", "pickup_datetime")
    return ordered.select(*[F.col(f"one.{c}").alias(c) for c in columns], *[F.col(f"two.{c}").alias(f"other_{c}") for c in columns])


def pool_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the trips of the history merged with the landed files."""
    return pool_rides(landing.upsert_trips_by_trip_key_job(spark, data_dir))
