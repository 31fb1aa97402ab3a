"""Readers for the stored tables of a data directory.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``:
``trip_data`` and ``trip_fare`` (the typed history), ``trip_data_landed`` and
``trip_fare_landed`` (raw CSV files that landed since, one row per text line)
and ``load_log`` (which files were loaded into the history). Paths may be any
Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "trip_data"
FARES = "trip_fare"
LANDED_TRIPS = "trip_data_landed"
LANDED_FARES = "trip_fare_landed"
LOAD_LOG = "load_log"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trip history."""
    return read_table(spark, data_dir, TRIPS)


def fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fare history."""
    return read_table(spark, data_dir, FARES)


def landed_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the trip CSV files that landed after the history."""
    return read_table(spark, data_dir, LANDED_TRIPS)


def landed_fare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the fare CSV files that landed after the history."""
    return read_table(spark, data_dir, LANDED_FARES)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of file loads into the history."""
    return read_table(spark, data_dir, LOAD_LOG)
