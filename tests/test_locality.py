"""The history stored by place and time holds the same rows, and lookups read few of them."""

from __future__ import annotations

import glob
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows
from tripscope.plans import landing, locality
from tripscope.sources import tables

# Midtown, a wider area, and one with no trips.
AREAS = [(40.745, -73.995, 40.765, -73.97), (40.70, -74.02, 40.74, -73.98), (10.0, 10.0, 11.0, 11.0)]
WEEKS = [datetime(2013, 1, 7), datetime(2013, 6, 3), datetime(2013, 11, 18)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_keeps_every_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(locality.history_by_place_and_time_job(spark, data_dir), data_dir, locality.HISTORY_BY_PLACE_AND_TIME_SQL)


def _rows_read(folder, area, since, until):
    """Rows in the row groups that a lookup cannot pass over."""
    south, west, north, east = area
    wanted = {"pickup_latitude": (south, north), "pickup_longitude": (west, east), "pickup_datetime": (since, until)}
    read = 0
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            if all(stats[c].has_min_max and stats[c].min <= high and stats[c].max >= low for c, (low, high) in wanted.items()):
                read += group.num_rows
    return read


def test_lookups_find_the_same_rows_and_read_less(spark, sf_dir, tmp_path):
    trips = tables.trips(spark, sf_dir)
    near = locality.history_by_place_and_time_job(spark, sf_dir, str(tmp_path / "near"))
    landing.partition_by_month_to(trips, str(tmp_path / "monthly"))
    read = {"near": 0, "monthly": 0}
    for area in AREAS:
        for since in WEEKS:
            until = since + timedelta(days=7)
            found = [locality.picked_up_within(t, *area, since, until) for t in (near, trips)]
            assert sorted(map(str, found[0].collect())) == sorted(map(str, found[1].collect()))
            for layout in read:
                read[layout] += _rows_read(tmp_path / layout, area, since, until)
    assert 0 < read["near"] < read["monthly"] / 2, read
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    found = locality.picked_up_within(near, *AREAS[0], WEEKS[0], WEEKS[1])
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert all(re.search(rf"GreaterThan(OrEqual)?\(pickup_{c},", pushed) for c in ("latitude", "longitude", "datetime"))


def test_replaces_its_target_and_takes_any_table(spark, small_dir, tmp_path):
    target = str(tmp_path / "out")
    trips = tables.trips(spark, small_dir)
    assert locality.store_by_place_and_time_to(trips, target).count() == trips.count()
    repeated = trips.limit(1).crossJoin(spark.range(3000).select("id")).drop("id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert locality.store_by_place_and_time_to(repeated, target).count() == 3000
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(pq.ParquetFile(p).metadata.num_rows for p in glob.glob(f"{target}/*.parquet")) < 1000
    assert locality.store_by_place_and_time_to(trips.limit(0), target).isEmpty()
