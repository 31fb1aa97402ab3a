"""Scheduled end-to-end run: load landed files, then recompute and write every analysis.

Step one resumes the trip and fare loads (files already finished are skipped,
so rerunning the schedule is safe). Step two writes each analysis over the
updated history as its own Parquet dataset. Spark drops the shuffle files of each
analysis as soon as it is written, so disk use follows the largest analysis and
not their sum. The job returns one row per written analysis with its location
and row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripscope import workspace
from tripscope.plans import activity, areas, demand, fares, features, geo, overlaps, payments, quality, travel
from tripscope.plans.landing import resume_load
from tripscope.schemas import KIND_FARE, KIND_TRIP
from tripscope.sources import sinks, tables

Analysis = Callable[[DataFrame, DataFrame], DataFrame]


def _trim(t: DataFrame) -> DataFrame:
    return travel.trim_outliers(t, travel.iqr_fences(travel.trip_quartiles(t)))


# Every analysis recomputed by the schedule, as a function of (trips, fares). The join of
# each cab's trips with all its fares is left out: fare_by_distance holds what it is for. So
# are the histories without duplicates, which are copies of the tables and no analyses.
ANALYSES: dict[str, Analysis] = {
    "table_profile": lambda t, f: quality.table_profile(t),
    "column_null_profile": lambda t, f: quality.column_null_profile(t),
    "duplicate_row_report": lambda t, f: quality.duplicate_row_report({"trip_data": t, "trip_fare": f}),
    "payment_avg_total": lambda t, f: payments.payment_avg_total(f),
    "payment_counts": lambda t, f: payments.payment_counts(f),
    "payment_share": lambda t, f: payments.payment_share(f),
    "fare_amount_consistency": lambda t, f: payments.fare_amount_consistency(f),
    "payment_summary": lambda t, f: payments.payment_summary(f),
    "payment_mix_by_month": lambda t, f: payments.payment_mix_by_month(f),
    "payment_mix_by_hour": lambda t, f: payments.payment_mix_by_hour(f),
    "tip_rate_by_hour": lambda t, f: payments.tip_rate_by_hour(f),
    "daily_revenue": lambda t, f: payments.daily_revenue(f),
    "trips_by_month": lambda t, f: demand.trips_by_month(t),
    "trips_by_year_month": lambda t, f: demand.trips_by_year_month(t),
    "trips_by_weekday": lambda t, f: demand.trips_by_weekday(t),
    "demand_by_weekday_hour": lambda t, f: demand.demand_by_weekday_hour(t),
    "daily_trip_summary": lambda t, f: demand.daily_trip_summary(t),
    "cab_daily_activity": lambda t, f: demand.cab_daily_activity(t),
    "distinct_cabs_per_day_approx": lambda t, f: demand.distinct_cabs_per_day_approx(t),
    "distinct_drivers_per_month": lambda t, f: demand.distinct_drivers_per_month(t),
    "vendor_summary": lambda t, f: demand.vendor_summary(t),
    "passenger_count_distribution": lambda t, f: demand.passenger_count_distribution(t),
    "top_cabs_by_trips_per_month": lambda t, f: demand.top_cabs_by_trips_per_month(t),
    "trip_quartiles": lambda t, f: travel.trip_quartiles(t),
    "trip_quartiles_approx": lambda t, f: travel.trip_quartiles_approx(t),
    "iqr_fences": lambda t, f: travel.iqr_fences(travel.trip_quartiles(t)),
    "trim_outlier_trips": lambda t, f: _trim(t),
    "travel_time_by_distance_approx": lambda t, f: travel.travel_time_by_distance(
        travel.trim_outliers(t, travel.iqr_fences(travel.trip_quartiles_approx(t)))
    ),
    "trip_time_quantiles_by_hour_approx": lambda t, f: travel.trip_time_quantiles_by_hour_approx(t),
    "trip_time_consistency": lambda t, f: travel.trip_time_consistency(t),
    "travel_time_by_distance": lambda t, f: travel.travel_time_by_distance(_trim(t)),
    "pace_by_hour": lambda t, f: travel.pace_by_hour(t),
    "pace_by_hour_pooled": lambda t, f: travel.pace_by_hour_pooled(t),
    "pace_by_weekday_hour": lambda t, f: travel.pace_by_weekday_hour(t),
    "pickup_density": lambda t, f: geo.pickup_density(t),
    "pickup_density_validated": lambda t, f: geo.pickup_density_validated(t),
    "pickup_hotspot_clusters": lambda t, f: geo.pickup_hotspot_clusters(t),
    "dropoff_density": lambda t, f: geo.dropoff_density(t),
    "top_pickup_cells_by_hour": lambda t, f: geo.top_pickup_cells_by_hour(t),
    "od_flows": lambda t, f: geo.od_flows(t),
    "fare_by_distance": fares.fare_by_distance,
    "fare_by_distance_per_trip": fares.fare_by_distance_per_trip,
    "fare_moving_average": lambda t, f: fares.fare_moving_average(fares.fare_by_distance(t, f)),
    "fare_by_distance_smoothed_per_trip": fares.fare_by_distance_smoothed_per_trip,
    "fare_outliers_by_distance": fares.fare_outliers_by_distance,
    "median_fare_by_distance": fares.median_fare_by_distance,
    "fare_by_rate_code": fares.fare_by_rate_code,
    "fare_linear_fit": fares.fare_linear_fit,
    "trips_with_fares": fares.trip_fare_pairs,
    "trips_without_fares": fares.trips_without_fares,
    "fares_without_trips": fares.fares_without_trips,
    "pair_stray_fares": fares.pair_stray_fares,
    "trip_fare_reconciliation_by_month": fares.trip_fare_reconciliation_by_month,
    "trip_key_conflicts": lambda t, f: quality.trip_key_conflicts(t),
    "cab_idle_gaps": lambda t, f: activity.cab_idle_gaps(t),
    "driver_shifts": lambda t, f: activity.driver_shifts(t),
    "driver_shift_summary": lambda t, f: activity.driver_shift_summary(activity.driver_shifts(t)),
    "driver_shift_earnings": activity.driver_shift_earnings,
    "fleet_occupancy": lambda t, f: activity.fleet_occupancy(t),
    "overlapping_trips": lambda t, f: overlaps.overlapping_trips(t),
    "match_misspelt_keys": overlaps.match_misspelt_keys,
    "pickup_zones": lambda t, f: areas.pickup_zones(t),
    "adaptive_density": lambda t, f: areas.adaptive_density(t),
    "derive_trip_features": lambda t, f: features.derive_trip_features(t),
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


# Without it, shuffle files stay until the driver happens to collect its garbage.
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query as soon as it ends."""
    before = spark.conf.get(_DROP_SHUFFLE_FILES, None)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, before) if before is not None else spark.conf.unset(_DROP_SHUFFLE_FILES)


def refresh_all_analyses(
    spark: SparkSession, trips: DataFrame, fares_df: DataFrame, trip_lines: DataFrame, fare_lines: DataFrame,
    log: DataFrame, root: str,
) -> DataFrame:
    """Load pending files into both histories, then write every analysis under ``root``."""
    report = []
    with _shuffle_files_dropped(spark):
        trip_history = resume_load(trips, trip_lines, log, KIND_TRIP, f"{root}/state/trips")
        fare_history = resume_load(fares_df, fare_lines, log, KIND_FARE, f"{root}/state/fares")
        for name, analysis in ANALYSES.items():
            target = f"{root}/analyses/{name}"
            written = sinks.write_and_read(analysis(trip_history, fare_history), target)
            report.append((name, target, written.count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_all_analyses_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Refresh everything under ``store``, resuming the loads kept there; without one, start afresh."""
    return refresh_all_analyses(
        spark,
        tables.trips(spark, data_dir),
        tables.fares(spark, data_dir),
        tables.landed_trip_lines(spark, data_dir),
        tables.landed_fare_lines(spark, data_dir),
        tables.load_log(spark, data_dir),
        store or workspace.run_dir(spark, "refresh"),
    )
