"""The strict landed-line parser on hand-written lines, odd ones included (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions import csv_lines
from tripscope.schemas import LANDED_SCHEMA
from tripscope.sources import landing

HEADER = "medallion, hack_license, vendor_id, pickup_datetime, payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount"
LINES = [
    HEADER + "\r",
    'M1,H1,"KTX",2013-12-01 10:00:00,CSH ,12.5,0.5,0.5,0,0,13.5\r',
    "M2,H2,MRV,12/01/2013 10:00,CRD,N/A,0,0.5,2.,0,3\r",
    "\r",
    "",
    "M3,H3,KTX,2013-02-30 10:00:00,CRD,1e3,0,0,0,0,9999999999",
    "M4,H4",
    "M5,H5,KTX,2013-12-02 11:00:00,Cash,10,0,0.5,0,0,10.5,extra,xxxxxxxx",
]


def lines_of(spark):
    at = dt.datetime(2014, 1, 3, 2, 7, 14)
    return spark.createDataFrame([("f/trip_fare_2013_12_00.csv", i + 1, line, at) for i, line in enumerate(LINES)], LANDED_SCHEMA)


def test_parse_keeps_every_data_line(spark):
    rows = {r.medallion: r for r in landing.parse_fare_lines(lines_of(spark)).collect()}
    assert sorted(rows) == ["M1", "M2", "M3", "M4", "M5"]
    m1 = rows["M1"]
    assert (m1.vendor_id, m1.payment_type, m1.pickup_datetime, m1.fare_amount) == ("KTX", "CSH ", dt.datetime(2013, 12, 1, 10), 12.5)
    m2 = rows["M2"]
    assert m2.pickup_datetime is None and m2.fare_amount is None and m2.tip_amount == 2.0
    m3 = rows["M3"]
    assert m3.pickup_datetime is None and m3.fare_amount is None and m3.total_amount == float(np.float32(9999999999))
    assert rows["M4"].hack_license == "H4" and rows["M4"].vendor_id is None
    assert rows["M5"].total_amount == 10.5


def test_validation_splits_lines_exactly(spark):
    lines = lines_of(spark)
    checked = {r.line_no: r for r in landing.validate_lines(lines, landing.layout_of("fare")).collect()}
    valid = sorted(n for n, r in checked.items() if r.is_valid)
    assert valid == [2]
    assert checked[7].reason.startswith("expected 11 fields")
    assert "pickup_datetime" in checked[3].reason and "fare_amount" in checked[3].reason
    data_lines = landing.data_lines(lines).count()
    assert landing.valid_rows(lines, landing.layout_of("fare")).count() + landing.quarantine(lines, landing.layout_of("fare")).count() == data_lines


def test_impossible_seconds_and_line_breaks_do_not_parse(spark):
    texts = spark.createDataFrame([("2013-12-01 10:15:60", "5\r"), ("2013-12-01 10:15:59", "5"), ("2013-12-01 10:15:59\n", "5\n")], "t string, n string")
    rows = texts.select(csv_lines.parse_timestamp(F.col("t")), csv_lines.parse_value(F.col("n"), T.FloatType()), csv_lines.parse_value(F.col("n"), T.IntegerType())).collect()
    assert [[v is None for v in r] for r in rows] == [[True] * 3, [False] * 3, [True] * 3]
