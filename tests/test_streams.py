"""Streams take landed files that have piled up together, with the results of one after the other."""

from __future__ import annotations

import os
from datetime import datetime

from tripscope.streaming import landed_streams

# Made-up lines of a trip and of its fare.
TRIP = "CAB{n},LIC,KTX,1,N,{t},{t},1,600,2.0,-73.9,40.7,-73.8,40.6"
FARE = "CAB{n},LIC,KTX,{t},{pay},10.0,0.5,0.5,1.0,0.0,12.0"


def _land(spark, folder, lines_of_files: list[list[str]]) -> str:
    """Landed files of made-up lines behind a header, a minute between one and the next."""
    for n, lines in enumerate(lines_of_files):
        rows = [(f"file_{n}", i, line, datetime(2014, 1, 1, 0, n)) for i, line in enumerate(["header", *lines], 1)]
        part = folder / f"part={n}"
        spark.createDataFrame(rows, "shard string, line_no long, line string, landed_at timestamp_ntz").coalesce(1).write.parquet(str(part))
        for file in part.glob("*.parquet"):
            os.utime(file, (1_600_000_000 + 60 * n,) * 2)
    return str(folder)


def _batches(progress) -> int:
    return len([f for f in os.listdir(progress / "offsets") if f.isdigit()])


def test_fares_meet_trips_in_few_batches(spark, tmp_path):
    times = [f"2013-12-0{n} 08:00:00" for n in range(1, 6)]
    trips = _land(spark, tmp_path / "trips", [[TRIP.format(n=n, t=t)] for n, t in enumerate(times)])
    fares = _land(spark, tmp_path / "fares", [[FARE.format(n=n, t=t, pay="CRD")] for n, t in enumerate(times)])
    pairs = landed_streams.stream_match_fares_to_trips(spark, trips, fares, str(tmp_path / "table"), str(tmp_path / "progress"))
    assert sorted(r.medallion for r in pairs.collect()) == [f"CAB{n}" for n in range(5)]
    assert _batches(tmp_path / "progress") <= 2


def test_payment_summary_reads_each_file_once(spark, tmp_path):
    pays = [["CRD", "CSH"], ["CRD"], ["CRD"], []]
    fares = _land(spark, tmp_path / "fares", [[FARE.format(n=n, t="2013-12-01 08:00:00", pay=p) for n, p in enumerate(of_file)] for of_file in pays])
    shares = landed_streams.stream_payment_summary(spark, fares, str(tmp_path / "result"), str(tmp_path / "progress"))
    assert sorted(map(tuple, shares.collect())) == [("CRD", 3, 12.0, 75.0), ("CSH", 1, 12.0, 25.0)]
    assert _batches(tmp_path / "progress") == 1


def test_months_are_counted_in_one_batch(spark, tmp_path):
    times = ["2013-12-01 08:00:00", "2014-01-01 08:00:00", "2013-12-02 08:00:00"]
    trips = _land(spark, tmp_path / "trips", [[TRIP.format(n=n, t=t)] for n, t in enumerate(times)])
    months = landed_streams.stream_trips_by_month(spark, trips, str(tmp_path / "result"), str(tmp_path / "progress"))
    assert sorted(map(tuple, months.collect())) == [(2013, 12, 2), (2014, 1, 1)]
    assert _batches(tmp_path / "progress") == 1


def test_late_rows_go_by_the_files_before_them(spark, tmp_path):
    hours = [["08:10", "05:00"], ["07:30", "06:59", "10:20"], ["08:59", "09:00", "10:00"], [], ["08:30", "12:00"]]
    trips = _land(spark, tmp_path / "trips", [[TRIP.format(n=n, t=f"2013-12-01 {h}:00") for n, h in enumerate(of_file)] for of_file in hours])
    expected = {5: 1, 7: 1, 8: 1, 9: 1, 10: 2, 12: 1}
    for files, batches in ((None, 1), (2, 3), (1, 5)):
        run = tmp_path / f"run_{files}"
        counted = landed_streams.stream_pickups_by_hour(spark, trips, str(run / "state"), str(run / "progress"), files_per_trigger=files)
        assert {r.window_start.hour: r.trips for r in counted.collect()} == expected
        assert _batches(run / "progress") == batches
        emitted = [(r.window_start.hour, r.trips) for r in spark.read.parquet(str(run / "state" / "emitted")).collect()]
        assert sorted(emitted) == [(h, n) for h, n in expected.items() if h < 11]
