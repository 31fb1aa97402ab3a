"""Structured Streaming jobs over a folder of landed files.

The landing folder holds one Parquet file per landed CSV file, with the text
lines as rows (``shard``, ``line_no``, ``line``, ``landed_at``). Spark's file
source picks files up in arrival (modification time) order. A micro-batch takes the
files that have piled up, up to ``BATCH_BYTES`` of them or ``files_per_trigger``
files if given, so its fixed costs are not paid for every file. Progress lives in a checkpoint folder,
so a stopped job resumes where it left off and no file is lost or repeated.

* :func:`stream_shards` appends typed rows to a Parquet table through the
  exactly-once file sink.
* :func:`stream_trips_by_month` and :func:`stream_payment_summary` keep running
  aggregates in Spark's state store and publish a snapshot per micro-batch.
* :func:`stream_pickups_by_hour` counts trips per clock hour with a watermark
  that is the latest pickup of all earlier files minus a delay. Spark's own
  aggregation filters late rows against the watermark of one micro-batch
  earlier, so this job keeps its watermark and hourly counts itself, as small
  per-batch snapshots next to the checkpoint; every write is keyed by batch id,
  so a replayed batch rewrites the same result.
* :func:`stream_match_fares_to_trips` joins the trip and fare streams on the
  trip key, with event-time watermarks bounding the join state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions import expressions as X
from tripscope.schemas import FARE_FIELDS, FARE_PAYMENT_COLUMNS, LANDED_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS, TRIP_KEY
from tripscope.sources import landing, sinks

# How far a landed pickup may lie behind the latest one: files hold a month of
# pickups and rows up to 40 days older, and a file may itself land days late.
MAX_DELAY = "100 days"
# Size of the landed files that one micro-batch takes.
BATCH_BYTES = 256 * 1024**2


def landed_line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed lines, one micro-batch per ``files_per_trigger`` files or else ``BATCH_BYTES``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(LANDED_SCHEMA).option(*limit).parquet(folder)


def event_instant(ntz: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the same reading on a UTC clock (event-time column)."""
    return F.timestamp_micros((X.wall_seconds(ntz) * 1_000_000).cast("bigint"))


def _hour_later(ntz: Column) -> Column:
    return ntz + F.expr("INTERVAL 1 HOUR")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _layout(kind: str):
    return TRIP_FIELDS if kind == "trip" else FARE_FIELDS


def stream_shards(spark: SparkSession, folder: str, kind: str, table: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parse every landed file into typed rows appended to the Parquet ``table``; returns the table."""
    layout = _layout(kind)
    rows = landing.parse_lines(landed_line_stream(spark, folder, files_per_trigger), layout)
    _run(rows.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    schema = T.StructType([T.StructField(n, t, True) for n, t in layout])
    return spark.read.schema(schema).parquet(table)


def _snapshot_writer(target: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(target)

    return write


def stream_trips_by_month(spark: SparkSession, folder: str, result: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per pickup (year, month), every row counted however late."""
    rows = landing.parse_lines(landed_line_stream(spark, folder, files_per_trigger), TRIP_FIELDS)
    counts = rows.groupBy(X.year_of("pickup_datetime").alias("year"), X.month_of("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    _run(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(result)), checkpoint)
    return spark.read.parquet(result).select("year", "month", "trips")


def _with_share(batch: DataFrame) -> DataFrame:
    # Over the few groups, in the same pass: a second use of the batch would compute it again from its files.
    total = F.sum("count").over(Window.partitionBy())
    return batch.select("payment_type", "count", "avg_total", (F.lit(100.0) * F.col("count") / total).alias("share_pct"))


def stream_payment_summary(spark: SparkSession, folder: str, result: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running rows, mean total and share per payment type as fare files land."""
    rows = landing.parse_lines(landed_line_stream(spark, folder, files_per_trigger), FARE_FIELDS)
    grouped = rows.groupBy("payment_type").agg(F.count(F.lit(1)).alias("count"), F.avg("total_amount").alias("avg_total"))
    _run(grouped.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(result, _with_share)), checkpoint)
    return spark.read.parquet(result).select("payment_type", "count", "avg_total", "share_pct")


def _ntz(value) -> Column:
    """A wall-clock literal, passed as text so no time zone touches it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# When a row's file arrived, and which it is: the order in which files count.
_FILE = ("_arrived", "_file")


class _HourlyWatermarkCounter:
    """Per micro-batch: drop each file's late rows, add hourly counts, advance the watermark, emit closed hours."""

    def __init__(self, state_dir: str, delay_secs: int):
        self.state_dir = state_dir
        self.delay_secs = delay_secs

    def _snap(self, name: str, batch_id: int) -> str:
        return f"{self.state_dir}/{name}/batch={batch_id:012d}"

    def _read(self, spark: SparkSession, name: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
        path = self._snap(name, batch_id)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return sinks.read_parquet(spark, path, schema) if fs.exists(jvm_path) else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock_schema = T.StructType([T.StructField("max_pickup", T.TimestampNTZType())])
        window_schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()), T.StructField("trips", T.LongType())])
        prev_clock = self._read(spark, "clock", batch_id - 1, clock_schema) if batch_id > 0 else None
        prev_max = prev_clock.first()["max_pickup"] if prev_clock is not None else None
        prev_windows = self._read(spark, "windows", batch_id - 1, window_schema) if batch_id > 0 else None

        rows = landing.valid_rows(batch, TRIP_FIELDS, keep=_FILE).where(F.col("pickup_datetime").isNotNull())
        hourly = rows.groupBy(*_FILE, X.hour_start("pickup_datetime").alias("window_start")).agg(
            F.count(F.lit(1)).alias("trips"), F.max("pickup_datetime").alias("latest")
        )
        # Written once: everything else comes from these few rows per file.
        hourly = sinks.write_and_read(hourly, self._snap("hourly", batch_id))
        # One row per file of the batch, each with the latest pickup of all files before it.
        earlier = Window.orderBy(*_FILE).rowsBetween(Window.unboundedPreceding, -1)
        files = hourly.groupBy(*_FILE).agg(F.max("latest").alias("latest"))
        before = F.max("latest").over(earlier)
        if prev_max is not None:
            before = F.greatest(before, _ntz(prev_max))
        watermarks = files.select(*_FILE, (before - F.expr(f"INTERVAL {self.delay_secs} SECONDS")).alias("watermark"))
        in_time = F.col("watermark").isNull() | (_hour_later(F.col("window_start")) > F.col("watermark"))
        fresh = hourly.join(watermarks, list(_FILE)).where(in_time).select("window_start", "trips")
        merged = fresh if prev_windows is None else prev_windows.unionByName(fresh)
        windows = merged.groupBy("window_start").agg(F.sum("trips").cast("bigint").alias("trips"))
        windows.write.mode("overwrite").parquet(self._snap("windows", batch_id))

        seen = hourly.agg(F.max("latest").alias("m")).first()["m"]
        new_max = max([v for v in (prev_max, seen) if v is not None], default=None)
        spark.createDataFrame([(new_max,)], clock_schema).write.mode("overwrite").parquet(self._snap("clock", batch_id))

        if new_max is not None:
            closed_before = _ntz(prev_max) if prev_max is not None else None
            new_wm = _ntz(new_max) - F.expr(f"INTERVAL {self.delay_secs} SECONDS")
            end = _hour_later(F.col("window_start"))
            closing = end <= new_wm
            if closed_before is not None:
                closing = closing & (end > closed_before - F.expr(f"INTERVAL {self.delay_secs} SECONDS"))
            emitted = sinks.read_parquet(spark, self._snap("windows", batch_id), window_schema).where(closing)
            emitted.write.mode("overwrite").parquet(self._snap("emitted", batch_id))


def stream_pickups_by_hour(
    spark: SparkSession, folder: str, state_dir: str, checkpoint: str, delay_secs: int = 3600, files_per_trigger: int | None = None
) -> DataFrame:
    """Trips per clock hour of pickup, dropping rows whose hour ended before the watermark.

    Before each file, the watermark is the latest valid pickup of all earlier
    files (counted or dropped) minus ``delay_secs``; a row counts only if its
    hour ends after it. ``emitted/`` receives each hour once, when the watermark
    passes its end; the returned table has every hour with a counted row.
    """
    file = (F.col("_metadata.file_modification_time").alias("_arrived"), F.col("_metadata.file_path").alias("_file"))
    stream = landed_line_stream(spark, folder, files_per_trigger).select("*", *file)
    _run(stream.writeStream.foreachBatch(_HourlyWatermarkCounter(state_dir, delay_secs)), checkpoint)
    window_schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()), T.StructField("trips", T.LongType())])
    latest = spark.read.schema(window_schema.add("batch", T.LongType())).parquet(f"{state_dir}/windows")
    last = latest.agg(F.max("batch")).scalar()
    final = latest.where(F.col("batch") == last)
    return final.select(
        "window_start", _hour_later(F.col("window_start")).alias("window_end"), "trips"
    )


def stream_match_fares_to_trips(
    spark: SparkSession,
    trip_folder: str,
    fare_folder: str,
    table: str,
    checkpoint: str,
    max_delay: str = MAX_DELAY,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Pair landed fares with landed trips of the same trip key, each pair emitted once.

    Both sides carry an event-time watermark of ``max_delay`` on the pickup time,
    and the join requires equal pickups, so Spark drops join state once the
    watermark has passed it. A pair further apart than ``max_delay`` in the
    streams' event time is lost, so the delay must cover the latest rows.
    """

    def side(folder: str, layout, prefix: str) -> DataFrame:
        rows = landing.valid_rows(landed_line_stream(spark, folder, files_per_trigger), layout, keep=())
        present = F.lit(True)
        for k in TRIP_KEY:
            present = present & F.col(k).isNotNull()
        rows = rows.where(present).withColumn("_et", event_instant(F.col("pickup_datetime")))
        renamed = rows.select(*[F.col(c).alias(f"{prefix}{c}") for c in rows.columns])
        return renamed.withWatermark(f"{prefix}_et", max_delay)

    trips = side(trip_folder, TRIP_FIELDS, "t_")
    fares = side(fare_folder, FARE_FIELDS, "f_")
    cond = F.col("t__et") == F.col("f__et")
    for k in TRIP_KEY:
        cond = cond & (F.col(f"t_{k}") == F.col(f"f_{k}"))
    pairs = trips.join(fares, cond, "inner").select(
        *[F.col(f"t_{c}").alias(c) for c in TRIP_COLUMNS], *[F.col(f"f_{c}").alias(c) for c in FARE_PAYMENT_COLUMNS]
    )
    _run(pairs.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    schema = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS] + [f for f in T.StructType([T.StructField(n, t, True) for n, t in FARE_FIELDS]).fields if f.name in FARE_PAYMENT_COLUMNS])
    return spark.read.schema(schema).parquet(table)
