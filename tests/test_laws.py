"""Laws of the jobs: restartable loads, idempotent merges, sample sizes, CSV file handling, plan shape."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions import expressions as X
from tripscope.operators import sampling
from tripscope.plans import landing
from tripscope.schemas import FARE_SCHEMA, LOAD_LOG_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS, TRIP_SCHEMA
from tripscope.sources import csv_files, sinks, tables
from tripscope.sources import landing as lines_parser


def _multiset(df):
    return sorted(map(lambda r: tuple("" if v is None else str(v) for v in r), df.collect()))


def test_resume_load_is_idempotent_and_repairs_a_stopped_run(spark, small_dir):
    trips, lines, log = tables.trips(spark, small_dir), tables.landed_trip_lines(spark, small_dir), tables.load_log(spark, small_dir)
    store = tempfile.mkdtemp(prefix="resume-")
    first = landing.resume_load(trips, lines, log, "trip", store)
    n_first = first.count()
    again = landing.resume_load(trips, lines, log, "trip", store)
    assert again.count() == n_first

    # A run stopped after committing one file's rows but before logging it.
    stopped = tempfile.mkdtemp(prefix="resume-stopped-")
    todo = landing.files_to_load(lines, log).orderBy("shard").limit(1)
    rows = lines_parser.parse_lines(lines.join(todo, ["shard", "landed_at"], "left_semi"), TRIP_FIELDS, keep=("shard",))
    sinks.write_parquet(rows, f"{stopped}/loads", partition_by=["shard"], dynamic_partitions=True)
    partial = landing.resume_load(trips.limit(0), lines.limit(0), log, "trip", stopped)
    assert partial.count() == 0  # rows of an unlogged file are invisible
    repaired = landing.resume_load(trips, lines, log, "trip", stopped)
    assert _multiset(repaired) == _multiset(first)
    pending = lines.join(landing.files_to_load(lines, log), ["shard", "landed_at"], "left_semi")
    assert n_first == trips.count() + lines_parser.parse_lines(pending, TRIP_FIELDS).count()


def test_upsert_twice_changes_nothing(spark, small_dir):
    trips, lines = tables.trips(spark, small_dir), tables.landed_trip_lines(spark, small_dir)
    landed = lines_parser.valid_rows(lines, TRIP_FIELDS, keep=("shard", "line_no", "landed_at"))
    once = landing.upsert_by_trip_key(trips, landed, list(TRIP_COLUMNS))
    twice = landing.upsert_by_trip_key(once, landed, list(TRIP_COLUMNS))
    assert _multiset(once) == _multiset(twice)
    keys = once.groupBy("medallion", "hack_license", "vendor_id", "pickup_datetime").count()
    assert keys.where("count > 1").count() == 0


def test_bernoulli_sample_size_within_bounds(spark, sf_dir):
    trips = tables.trips(spark, sf_dir)
    n, p = trips.count(), 0.05
    k = sampling.bernoulli(trips, p, seed=3).count()
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sampling.bernoulli(trips, p, seed=3).count() == k


def test_keyed_sample_keeps_pairs_together(spark, sf_dir):
    trips, fare_rows = tables.trips(spark, sf_dir), tables.fares(spark, sf_dir)
    kt = sampling.keyed_sample(trips, 0.05).select("medallion", "hack_license", "vendor_id", "pickup_datetime").distinct()
    kf = sampling.keyed_sample(fare_rows, 0.05).select("medallion", "hack_license", "vendor_id", "pickup_datetime").distinct()
    key = ["medallion", "hack_license", "vendor_id", "pickup_datetime"]
    all_fare_keys = fare_rows.select(*key).distinct()
    # A fare key that also has trips is sampled on both sides or on neither.
    both = all_fare_keys.join(trips.select(*key).distinct(), key)
    assert both.join(kt, key, "left_semi").count() == both.join(kf, key, "left_semi").count()
    assert kt.count() > 0


def test_stratified_sample_sizes_are_exact(spark, sf_dir):
    trips = tables.trips(spark, sf_dir)
    strata = [X.year_of("pickup_datetime"), X.month_of("pickup_datetime")]
    k = 300
    drawn = sampling.stratified_sample(trips, strata, ["year", "month"], k, seed=5)
    got = {(r.year, r.month): r["count"] for r in drawn.groupBy("year", "month").count().collect()}
    sizes = {(r.year, r.month): r["count"] for r in trips.groupBy(*[s.alias(n) for s, n in zip(strata, ["year", "month"])]).count().collect()}
    assert got == {key: min(k, n) for key, n in sizes.items()}


def test_validated_ingest_accounts_for_every_line(spark, odd_dir):
    lines = tables.landed_trip_lines(spark, odd_dir)
    layout = lines_parser.layout_of("trip")
    assert lines_parser.valid_rows(lines, layout).count() + lines_parser.quarantine(lines, layout).count() == lines_parser.data_lines(lines).count()


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_csv_readers_follow_spark_defaults(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    schema = "a int, b string, t timestamp_ntz"
    _write(folder, "b.csv", "a,b,t\nzz,y,bad\n3\n")
    _write(folder, "a.csv", "b, a, t\n1,x,2013-01-01 00:00:00\n")
    _write(folder, "n.txt", "not csv\n")
    typed = csv_files.read_csv(spark, os.path.join(folder, "b.csv"), T._parse_datatype_string(schema))
    assert [tuple(r) for r in typed.collect()] == [(None, "y", None), (3, None, None)]
    untyped = csv_files.read_csv(spark, os.path.join(folder, "a.csv"))
    assert untyped.columns == ["b", " a", " t"]
    data, files = csv_files.read_csv_dir(spark, folder, T._parse_datatype_string(schema), max_files=1, merge=True)
    assert [os.path.basename(f) for f in files] == ["a.csv"]
    with pytest.raises(ValueError):
        csv_files.list_csv_files(spark, folder, 0)
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv(spark, os.path.join(folder, "missing.csv"))
    with pytest.raises(TypeError):
        csv_files.read_csv_many(spark, 42)
    frames = csv_files.read_csv_many(spark, [os.path.join(folder, "a.csv")] * 2, T._parse_datatype_string(schema))
    assert csv_files.union_all(frames).count() == 2


def test_per_file_conversion_keeps_dotted_names_and_rejects_clashes(spark):
    folder = tempfile.mkdtemp(prefix="csv-dots-")
    _write(folder, "a.1.csv", "x\n1\n")
    _write(folder, "a.2.csv", "x\n2\n")
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    out = tempfile.mkdtemp(prefix="csv-out-")
    paths = csv_files.convert_files(spark, [os.path.join(folder, "a.1.csv"), os.path.join(folder, "a.2.csv")], schema, out)
    assert sorted(os.path.basename(p) for p in paths) == ["dataset=a.1", "dataset=a.2"]
    assert [[r.x for r in spark.read.parquet(p).collect()] for p in paths] == [[1], [2]]
    with pytest.raises(ValueError):
        csv_files.convert_files(spark, [os.path.join(folder, "a.1.csv"), os.path.join(folder, "a.1.csv")], schema, out)


def test_many_files_are_converted_in_one_job(spark):
    folder, out = tempfile.mkdtemp(prefix="csv-many-"), tempfile.mkdtemp(prefix="csv-out-")
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    names = ["2013", "a b", "50%", "k=v", "a+b", "größe", *(f"f{i}" for i in range(20))]
    for i, name in enumerate(names):
        _write(folder, f"{name}.csv", f"x\n{i}\n{i}\n")

    def jobs_and_paths(group, paths):
        spark.sparkContext.setJobGroup(group, group)
        found = csv_files.convert_files(spark, paths, schema, out)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return jobs, found

    paths = [os.path.join(folder, f"{name}.csv") for name in names]
    one, _ = jobs_and_paths("one file", paths[:1])
    every, targets = jobs_and_paths("all files", paths)
    assert every == one
    assert [[r.x for r in spark.read.parquet(p).collect()] for p in targets] == [[i, i] for i in range(len(names))]
    # Other datasets stay; a file that lost its rows leaves an empty one.
    _write(folder, "f0.csv", "x\n")
    (emptied,) = csv_files.convert_files(spark, [os.path.join(folder, "f0.csv")], schema, out)
    assert spark.read.parquet(emptied).isEmpty() and spark.read.parquet(out).count() == 2 * len(names) - 2


def test_overwrite_refuses_to_delete_its_input(spark, small_dir):
    out = tempfile.mkdtemp(prefix="self-")
    sinks.write_parquet(tables.trips(spark, small_dir), out)
    df = sinks.read_parquet(spark, out, TRIP_SCHEMA)
    with pytest.raises(ValueError):
        sinks.write_parquet(df, out)
