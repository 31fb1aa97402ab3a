"""Quarantined lines are repaired by rule; all lines here are made up or deliberately damaged."""

from __future__ import annotations

from datetime import datetime

from tests.oracle import assert_same_rows
from tripscope.plans import repair
from tripscope.schemas import FARE_FIELDS, TRIP_FIELDS
from tripscope.sources import landing, tables

GOOD = "CAB,LIC,KTX,1,N,2013-12-01 08:00:00,2013-12-01 08:10:00,1,600,2.0,-73.9,40.7,-73.8,40.6"


def _landed(spark, lines):
    rows = [("batch/trip_data_2013_12_00.csv", i, line, datetime(2014, 1, 1)) for i, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "shard string, line_no long, line string, landed_at timestamp_ntz")


def test_every_rule(spark, tmp_path):
    cases = {
        GOOD.replace("600", "N/A"): GOOD.replace("600", ""),
        GOOD.replace("600", "NULL"): GOOD.replace("600", ""),
        GOOD.replace("600", '"-"') + "\r": GOOD.replace("600", ""),
        GOOD.replace("2013-12-01 08:00:00", "12/01/2013 08:00"): GOOD,
        GOOD.replace("2013-12-01 08:00:00", '"12/01/2013 08:00"').replace("KTX", '"KTX"'): GOOD.replace("KTX", '"KTX"'),
        GOOD.replace("KTX", "N/A").replace("600", "N/A"): GOOD.replace("KTX", "N/A").replace("600", ""),
        GOOD.replace("600", "n/a"): None,
        GOOD.replace("600", " NULL"): None,
        GOOD.replace("2013-12-01 08:00:00", "13/01/2013 08:00"): None,
        GOOD.replace("2013-12-01 08:00:00", "1/1/2013 08:00"): None,
        GOOD.replace("600", "N/A") + ",extra": None,
        "N/A": None,
        GOOD.replace("600", "N/A").replace("2.0", "far"): None,
    }
    lines = [GOOD, "", *cases, *cases]
    no_fares = _landed(spark, [])
    found = repair.repair_quarantined_lines(_landed(spark, lines), no_fares, str(tmp_path / "out")).collect()
    expected = [(i, fixed) for i, fixed in enumerate([None, None, *cases.values(), *cases.values()], 2) if fixed is not None]
    assert sorted((r.line_no, r.line) for r in found) == expected
    left = repair.still_quarantined(spark, str(tmp_path / "out")).collect()
    assert sorted((r.line_no, r.line) for r in left) == [(i, line) for i, line in enumerate(lines, 2) if line in cases and cases[line] is None]


def test_repaired_and_remaining_lines_are_the_quarantined_ones(spark, odd_dir, tmp_path):
    target = str(tmp_path / "out")
    repaired = repair.repair_quarantined_lines_job(spark, odd_dir, target)
    left = repair.still_quarantined(spark, target)
    trips, fares = tables.landed_trip_lines(spark, odd_dir), tables.landed_fare_lines(spark, odd_dir)
    before = landing.quarantine(trips, TRIP_FIELDS).unionByName(landing.quarantine(fares, FARE_FIELDS))
    places = [sorted((r.shard, r.line_no) for r in df.select("shard", "line_no").collect()) for df in (repaired, left, before)]
    assert places[0] and sorted(places[0] + places[1]) == places[2]
    assert_same_rows(repaired, odd_dir, repair.REPAIR_QUARANTINED_LINES_SQL)
