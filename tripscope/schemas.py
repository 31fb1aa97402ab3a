"""Fixed layouts of the trip, fare, landing and load-log tables.

Column order matters: CSV fields bind to columns by position. Money, rate code,
distance and coordinates stay 32-bit floats, because widening them moves the
edges of the 0.1-mile and 0.001-degree buckets. Times are wall-clock
``timestamp_ntz`` values with no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns in file order, with their Spark types.
TRIP_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("medallion", T.StringType()),
    ("hack_license", T.StringType()),
    ("vendor_id", T.StringType()),
    ("rate_code", T.FloatType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_time_in_secs", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("pickup_longitude", T.FloatType()),
    ("pickup_latitude", T.FloatType()),
    ("dropoff_longitude", T.FloatType()),
    ("dropoff_latitude", T.FloatType()),
)

# Fare columns in file order, with their Spark types.
FARE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("medallion", T.StringType()),
    ("hack_license", T.StringType()),
    ("vendor_id", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.FloatType()),
    ("surcharge", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("total_amount", T.FloatType()),
)

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
FARE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FARE_FIELDS])

TRIP_COLUMNS: tuple[str, ...] = tuple(n for n, _ in TRIP_FIELDS)
FARE_COLUMNS: tuple[str, ...] = tuple(n for n, _ in FARE_FIELDS)

# The columns that identify one trip, and link a fare to its trip.
TRIP_KEY: tuple[str, ...] = ("medallion", "hack_license", "vendor_id", "pickup_datetime")

# The fare's own columns, i.e. everything but the trip key.
FARE_PAYMENT_COLUMNS: tuple[str, ...] = tuple(c for c in FARE_COLUMNS if c not in TRIP_KEY)

# One row per text line of a landed CSV file.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# One row per file whose load into the history was started.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

# Table kinds of the landing area and the layout each parses into.
KIND_TRIP = "trip"
KIND_FARE = "fare"
KIND_FIELDS = {KIND_TRIP: TRIP_FIELDS, KIND_FARE: FARE_FIELDS}
