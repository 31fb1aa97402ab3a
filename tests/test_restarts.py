"""Jobs that stop and run again load every file once, and streams lose no pair."""

from __future__ import annotations

from datetime import datetime

import pytest

from tripscope.plans import landing
from tripscope.schemas import KIND_TRIP, LOAD_LOG_SCHEMA, TRIP_KEY
from tripscope.sources import sinks, tables
from tripscope.streaming import landed_streams

# Made-up lines of a trip and of its fare.
TRIP = "CAB{n},LIC,KTX,1,N,{t},{t},1,600,2.0,-73.9,40.7,-73.8,40.6"
FARE = "CAB{n},LIC,KTX,{t},CRD,10.0,0.5,0.5,1.0,0.0,12.0"


def test_resumed_load_adds_nothing_twice(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = landing.resume_trip_load_job(spark, small_dir, store).count()
    assert landing.resume_trip_load_job(spark, small_dir, store).count() == first
    assert spark.read.parquet(f"{store}/log").groupBy("shard").count().where("count > 1").isEmpty()


def test_load_stopped_before_its_log_entry_is_repaired(spark, small_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    write = sinks.write_parquet

    def stop_at_log(df, target, *args, **kwargs):
        if target.endswith("/log"):
            raise RuntimeError("stopped")
        return write(df, target, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_parquet", stop_at_log)
    with pytest.raises(RuntimeError, match="stopped"):
        landing.resume_trip_load_job(spark, small_dir, store)
    monkeypatch.undo()
    history, lines = tables.trips(spark, small_dir), tables.landed_trip_lines(spark, small_dir)
    log = tables.load_log(spark, small_dir)
    todo = landing.files_to_load(lines, log.select(*LOAD_LOG_SCHEMA.fieldNames()))
    expected = history.count() + landing.ingest_shards(lines.join(todo, ["shard", "landed_at"], "left_semi"), KIND_TRIP).count()
    assert landing.resume_trip_load_job(spark, small_dir, store).count() == expected


def _land(spark, folder: str, name: str, lines: list[str]) -> None:
    """One landed file of made-up lines behind a header."""
    rows = [(name, i, line, datetime(2014, 1, 1)) for i, line in enumerate(["header", *lines], 1)]
    spark.createDataFrame(rows, "shard string, line_no long, line string, landed_at timestamp_ntz").coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_and_keeps_late_pairs(spark, tmp_path):
    trips, fares, table, progress = (str(tmp_path / n) for n in ("trips", "fares", "table", "progress"))
    times = ["2013-12-01 08:00:00", "2013-12-31 23:00:00", "2014-01-31 22:00:00"]
    for n, t in enumerate(times):
        _land(spark, trips, f"trip_{n}", [TRIP.format(n=n, t=t)])
        _land(spark, fares, f"fare_{n}", [FARE.format(n=n, t=t)])
    assert landed_streams.stream_match_fares_to_trips(spark, trips, fares, table, progress).count() == 3
    late = "2013-11-25 08:00:00"
    _land(spark, trips, "trip_late", [TRIP.format(n=7, t=late)])
    _land(spark, fares, "fare_late", [FARE.format(n=7, t=late)])
    pairs = landed_streams.stream_match_fares_to_trips(spark, trips, fares, table, progress)
    assert sorted(r.medallion for r in pairs.collect()) == ["CAB0", "CAB1", "CAB2", "CAB7"]


def test_enriched_history_places_every_fare_once_and_repeats_alike(spark, small_dir, tmp_path):
    target = str(tmp_path / "enriched")
    first = sorted(map(str, landing.build_enriched_history_job(spark, small_dir, target).collect()))
    assert sorted(map(str, landing.build_enriched_history_job(spark, small_dir, target).collect())) == first
    merged = spark.read.parquet(f"{target}/merged/fare")
    placed = spark.read.parquet(f"{target}/history").join(merged.select(*TRIP_KEY), list(TRIP_KEY), "left_semi")
    assert placed.count() + spark.read.parquet(f"{target}/fares_without_trips").count() == merged.count()
