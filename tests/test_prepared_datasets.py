"""The entry job writes four datasets, and its samples have the size that chance allows."""

from __future__ import annotations

import math

from tripscope.plans import landing
from tripscope.schemas import FARE_COLUMNS, KIND_FARE, KIND_TRIP, TRIP_COLUMNS
from tripscope.sources import tables


def test_full_datasets_and_samples(spark, sf_dir, tmp_path):
    lines = {KIND_TRIP: tables.landed_trip_lines(spark, sf_dir), KIND_FARE: tables.landed_fare_lines(spark, sf_dir)}
    share = 0.1
    sample = landing.prepare_datasets_to(lines[KIND_TRIP], lines[KIND_FARE], str(tmp_path), share, seed=7)
    read = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("trips", "fares", "trips_sample", "fares_sample")}
    for kind, name, columns in ((KIND_TRIP, "trips", TRIP_COLUMNS), (KIND_FARE, "fares", FARE_COLUMNS)):
        full, expected, drawn = read[name].select(*columns), landing.ingest_shards(lines[kind], kind), read[f"{name}_sample"].select(*columns)
        assert full.exceptAll(expected).isEmpty() and expected.exceptAll(full).isEmpty()
        assert drawn.exceptAll(full).isEmpty()
        n = full.count()
        assert abs(drawn.count() - share * n) <= 4 * math.sqrt(n * share * (1 - share)) + 1
    assert sample.exceptAll(read["trips_sample"]).isEmpty() and sample.count() == read["trips_sample"].count()
