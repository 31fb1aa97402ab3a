"""Pooled rides: every pair can share a cab, and no two trips left over can. All trips are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tripscope.plans import landing, pooling

SCHEMA = (
    "medallion string, hack_license string, vendor_id string, pickup_datetime timestamp_ntz, passenger_count int, "
    "pickup_latitude float, pickup_longitude float, dropoff_latitude float, dropoff_longitude float"
)
START = datetime(2013, 5, 1, 8)


def _can_share(one, two):
    close = all(abs(float(np.float32(a)) - float(np.float32(b))) <= 0.01 for a, b in zip(one[5:], two[5:]))
    return close and one[4] + two[4] <= 4 and abs((one[3] - two[3]).total_seconds()) <= 300


def _check(spark, rows):
    """The laws of the result against all pairs; returns the number of pairs."""
    found = [tuple(r) for r in pooling.pool_rides(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    usable = {r[:4]: r for r in rows if r[4] is not None and r[4] >= 1 and all(r[5:])}
    in_pairs = [key for pair in found for key in (pair[:4], pair[4:])]
    assert len(in_pairs) == len(set(in_pairs))
    assert all(_can_share(usable[p[:4]], usable[p[4:]]) and p[3] <= p[7] for p in found)
    alone = [r for key, r in usable.items() if key not in set(in_pairs)]
    assert not any(_can_share(a, b) for a, b in combinations(alone, 2))
    return len(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_trips_spread_over_neighbouring_cells(spark, seed):
    rnd = random.Random(seed)

    def near(x):
        return x + rnd.randrange(60) / 1000

    rows = [
        (f"cab{i}", "d", "V", START + timedelta(seconds=rnd.randrange(1500)), rnd.choice([0, 1, 1, 2, 3, 3, 4, None]), near(40.7), near(-74.0), near(40.75), near(-73.95))
        for i in range(500)
    ]
    rows += [("none", "d", "V", START, 1, None, -74.0, 40.7, -74.0), ("zero", "d", "V", START, 1, 40.7, 0.0, 40.7, -74.0)]
    assert _check(spark, rows) > 20


@pytest.mark.parametrize("sizes, pairs", [([3] * 300 + [1] * 40, 40), ([1] * 201 + [3] * 100 + [2] * 30, 165), ([3] * 50 + [2] * 3, 1), ([1, 2], 1)])
def test_many_trips_in_one_place(spark, sizes, pairs):
    rows = [(f"cab{i}", "d", "V", START, n, 40.7, -74.0, 40.75, -73.95) for i, n in enumerate(sizes)]
    assert _check(spark, rows) == pairs


def test_far_off_positions(spark):
    rows = [(f"cab{i}", "d", "V", START + timedelta(seconds=i * 300), 1, x, -74.0, 40.75, -73.95) for i, x in enumerate([1e30, 1e30, 2e30, float("inf"), float("inf"), float("nan")])]
    found = pooling.pool_rides(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.medallion, r.other_medallion) for r in found] == [("cab0", "cab1")]
    assert pooling.pool_rides(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_stored_trips(spark, small_dir, odd_dir):
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    for data_dir in (small_dir, odd_dir):
        found = pooling.pool_rides_job(spark, data_dir).collect()
        trips = {tuple(r)[:4]: tuple(r) for r in landing.upsert_trips_by_trip_key_job(spark, data_dir).select(*columns).collect()}
        in_pairs = [key for p in found for key in (tuple(p)[:4], tuple(p)[4:])]
        assert len(in_pairs) == len(set(in_pairs)) and all(_can_share(trips[tuple(p)[:4]], trips[tuple(p)[4:]]) for p in found)
        alone = sorted((r for r in trips.values() if r[4] and r[4] >= 1 and all(r[5:]) and r[:4] not in set(in_pairs)), key=lambda r: r[3])
        for i, one in enumerate(alone):
            for two in alone[i + 1 :]:
                if two[3] - one[3] > timedelta(minutes=5):
                    break
                assert not _can_share(one, two)


def test_copies_of_a_trip_carry_one_cell_number(spark):
    riders = pooling._riders(spark.createDataFrame([], SCHEMA))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = pooling._possible_pairs(riders)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "cell" in join and "_cell" not in join
