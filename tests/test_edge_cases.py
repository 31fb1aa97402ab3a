"""Hand-built inputs with known answers: float buckets, NULL groups, division by zero, small curves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions import expressions as X
from tripscope.schemas import FARE_SCHEMA, TRIP_SCHEMA


def trips_of(spark, rows):
    """Trip rows from partial dicts; unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in TRIP_SCHEMA.fields) for r in rows], TRIP_SCHEMA)


def fares_of(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in FARE_SCHEMA.fields) for r in rows], FARE_SCHEMA)


def test_floor_bucket_uses_32_bit_product(spark):
    df = spark.createDataFrame([(0.7,), (-0.05,), (1.15,)], "x float")
    got = [r[0] for r in df.select(X.floor_bucket("x")).collect()]
    assert got == [0.7, -0.1, 1.1]


def test_round_bucket_rounds_stored_float_half_away(spark):
    df = spark.createDataFrame([(1.15,), (1.25,), (-1.25,)], "x float")
    got = [round(r[0], 6) for r in df.select(X.round_bucket("x")).collect()]
    assert got == [1.1, 1.3, -1.3]
