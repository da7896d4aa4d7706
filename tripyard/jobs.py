"""Runnable jobs: one function per report or table, each taking a Spark
session and the folder holding the source tables and returning a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each builds a
``Warehouse`` over ``data_dir`` and selects the published columns of one
model; no job collects data to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import profiling, sampling
from tripyard.plans import data_tests, dims, fleet, fleet_reports, nightly, poi, quality, reports, trips
from tripyard.plans.warehouse import Warehouse
from tripyard.session import apply_job_conf, new_run_dir
from tripyard.sources import landing
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.sinks import write_table
from tripyard.sources.tables import table_path

log = logging.getLogger(__name__)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The session's warehouse over ``data_dir``, reused until a source file is added, replaced or removed.

    Jobs share lazy plans and the small cached zone tables; trips and fleet data are read in full by every job.
    """
    apply_job_conf(spark)
    return Warehouse.for_session(spark, data_dir)


# -- trips -------------------------------------------------------------------

def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds on one trip grain, keyed by the natural key, one row per key."""
    return warehouse(spark, data_dir).conformed_trips


def trip_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The natural key of every raw feed row (repeats included)."""
    return warehouse(spark, data_dir).raw_trips.select(
        "service_type", "pickup_datetime", "total_amount", "_source_file", "trip_key"
    )


def trip_feed_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_feed_extras(warehouse(spark, data_dir).deduped_trips)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).staged_trips.select(
        "trip_key", "service_type", "pickup_date", "pickup_hour", "trip_seconds", "avg_mph"
    )


def billable_trips_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return trips.billable_in_window(w.conformed_trips, w.rules).select(
        "trip_key", "service_type", "pickup_datetime", "payment_type", "total_amount"
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).enriched_trips.select(
        "trip_key", "service_type", "airport_fee", "ehail_fee", "trip_type", "airport_fee_status"
    )


def fare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).trip_fares.select(
        "trip_key", "total_surcharges", F.col("airport_fee_filled").alias("airport_fee"), "fare_residual",
        "has_unexplained_residual", "tip_rate_on_fare", "measurable_tip_rate", "counts_as_revenue",
    )


def trip_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).trip_flags.select("trip_key", *trips.QUALITY_FLAG_COLUMNS)


def zone_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).trips_wide.select(
        "trip_key", "pickup_date", "pickup_location_id", "pickup_zone_key", "dropoff_location_id", "dropoff_zone_key"
    )


def trip_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_bands(warehouse(spark, data_dir).staged_trips).select(
        "trip_key", "distance_band_order", "duration_band_order", "fare_band_order"
    )


def _zones_reported(w: Warehouse) -> Warehouse:
    """Warns of zone versions that overlap, before anything is joined to them; the join takes the one that starts last."""
    for r in quality.check_scd2_overlap(w).collect():
        log.warning("zone %s: the version from %s ends on %s, after the next one starts on %s", *r)
    return w


def fct_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [F.col("airport_fee_filled").alias("airport_fee") if c == "airport_fee" else F.col(c)
            for c in trips.FCT_TRIP_COLUMNS]
    return _zones_reported(warehouse(spark, data_dir)).fct_trip.select(*cols)


# -- dimensions ---------------------------------------------------------------

def stage_zone_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _zones_reported(warehouse(spark, data_dir))
    return dims.stage_zone_versions(w.source("zone_versions"), w.rules)


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_zone


def zone_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).zone_attributes


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_date


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_driver


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_vehicle


def dim_garage(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return dims.dim_garage(w.source("vehicles"), w.source("drivers"))


def dim_trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_trip_quality


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_payment_method(warehouse(spark, data_dir).source("payment_methods"))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every vendor that a row of either trip feed names."""
    w = warehouse(spark, data_dir)
    ids = [w.source(feed).select(F.col("vendorid").cast("int").alias("vendor_id")) for feed in ("yellow_trips", "green_trips")]
    return dims.dim_vendor(ids[0].unionAll(ids[1]), w.source("vendor_master"), w.rules)


def dim_fare_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return dims.dim_fare_regime(w.enriched_trips, w.source("fare_regime_master"), w.rules)


def surcharge_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surcharges that trips were charged at another rate than the fare regime in force, or without any regime."""
    w = warehouse(spark, data_dir)
    return dims.surcharge_exceptions(w.enriched_trips, w.source("fare_regime_master"))


def bridge_zone_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point of interest with its share of its zone's demand weight."""
    return poi.bridge_zone_poi(warehouse(spark, data_dir).source("zone_poi"))


def zone_poi_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return poi.zone_poi_attributes(w.zone_attributes, w.source("zone_poi"))


def dim_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate plan, daypart and service type dimensions to a fresh run folder; return the trips per code."""
    w = warehouse(spark, data_dir)
    out = new_run_dir(spark, "lookups")
    written = []
    for name, df in (("dim_rate_plan", dims.dim_rate_plan(spark)), ("dim_daypart", dims.dim_daypart(spark)),
                     ("dim_service_type", dims.dim_service_type(spark))):
        write_table(df, f"{out}/{name}")
        written.append(spark.read.parquet(f"{out}/{name}"))
    return dims.lookup_usage(w.conformed_trips, *written)


def driver_lease_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shift's cost and margin under the lease its driver held on the shift date."""
    w = warehouse(spark, data_dir)
    return fleet.driver_lease_history(w.source("shifts"), w.shift_economics, w.source("leases"))


def empty_car_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where fleet cars go empty between two trips of a shift, and how long that takes."""
    w = warehouse(spark, data_dir)
    return fleet.empty_car_moves(w.source("trip_assignments"), w.conformed_trips)


# -- trip reports -------------------------------------------------------------

def poi_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billable trips and revenue by kind of point of interest in the pickup zone."""
    w = warehouse(spark, data_dir).in_window
    return poi.poi_category_demand(trips.billable_in_window(w.conformed_trips, w.rules), poi.bridge_zone_poi(w.source("zone_poi")))


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holidays against ordinary days of the same weekday, per pickup borough."""
    w = warehouse(spark, data_dir).in_window
    return reports.holiday_demand(w.trips_wide, w.source("calendar_master"), w.rules).select(
        "holiday_date", "borough_name", "holiday_name", "trip_count", "total_revenue", "ordinary_trips", "ordinary_revenue",
        "trip_ratio")


def mart_daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.mart_daily_zone_revenue(w.fct_trip_with_zones(), w.rules)


def zone_daypart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.zone_daypart_revenue(w.fct_trip_with_zones(), w.rules)


def agg_trip_zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.agg_trip_zone_daily(w.fct_trip_with_zones(), w.rules)


def agg_trip_zone_daypart_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.agg_trip_zone_daypart_dow(w.fct_trip_with_zones(), w.rules)


def approx_median_total_zone_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.approx_median_total_zone_daypart(w.fct_trip_with_zones(), w.rules)


def agg_od_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.agg_od_flow_matrix(w.fct_trip_with_zones(), w.rules)


def borough_od_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.borough_od_flow_monthly(w.fct_trip_with_zones(), w.rules)


def agg_trip_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.agg_trip_band_profile(w.fct_trip_with_zones(), w.rules)


def borough_dow_daypart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.borough_dow_daypart_demand(w.fct_trip_with_zones(), w.rules)


def mart_monthly_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.mart_monthly_service_summary(w.fct_trip_with_zones(), w.rules)


def monthly_service_rate_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.monthly_service_rate_plan_summary(w.fct_trip_with_zones(), w.rules)


def mart_revenue_component_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.mart_revenue_component_bridge(w.fct_trip_with_zones(), w.rules)


def mart_trip_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.mart_trip_quality_scorecard(w.fct_trip_with_zones(), w.rules)


def gold_daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.gold_daily_zone_revenue(w.conformed_trips, w.zone_attributes, w.rules)


def gold_monthly_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.gold_monthly_service_summary(w.conformed_trips, w.source("payment_methods"), w.rules)


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_weather(warehouse(spark, data_dir).source("weather_daily"))


def agg_weather_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return reports.agg_weather_demand_daily(
        reports.stage_weather(w.source("weather_daily")), w.current_zones, w.fct_trip
    )


def trip_weather_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir).in_window
    return reports.trip_weather_slice(w.fct_trip_with_zones(), w.source("weather_daily"), w.rules)


def airport_pickup_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return reports.airport_pickup_fact(w.trips_wide, w.source("zone_versions"))


# -- fleet --------------------------------------------------------------------

def stage_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).staged_shifts.select(
        "shift_id", "vehicle_id", "driver_id", "shift_date", "shift_start_ts", "effective_end_ts",
        "is_unclosed_shift", "shift_seconds", "odometer_miles",
    )


def stage_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).staged_status_events


def stage_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).staged_maintenance


def stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.stage_vehicles(warehouse(spark, data_dir).source("vehicles"))


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).status_intervals


def shift_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).shift_occupancy.select(*fleet.OCCUPANCY_COLUMNS)


def shift_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).shift_economics.select(*fleet.ECONOMICS_COLUMNS)


def fct_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_shift.drop("shift_date", "available_seconds")


def fct_status_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_status_interval.drop("interval_date")


def fct_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fct_maintenance


def assign_trips_to_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet.assign_trips_to_shifts(w.unique_assignments, w.conformed_trips, w.staged_shifts)


def drop_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.drop_overlapping_trips(warehouse(spark, data_dir).vehicle_trips)


def vehicle_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet.vehicle_trip_sessions(w.vehicle_trips, w.rules).select("vehicle_id", "trip_key", "session_seq")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet.session_summary(fleet.vehicle_trip_sessions(w.vehicle_trips, w.rules), w.rules)


def derive_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet.derive_status_events(w.staged_shifts, w.unique_assignments, w.conformed_trips, w.rules)


# -- fleet reports ----------------------------------------------------------

def _driver_daily(w: Warehouse) -> DataFrame:
    return fleet_reports.agg_driver_daily(w.fct_shift, w.source("drivers"))


def _vehicle_daily(w: Warehouse) -> DataFrame:
    return fleet_reports.agg_vehicle_daily(w.fct_shift, w.source("vehicles"))


def _vehicle_monthly(w: Warehouse) -> DataFrame:
    return fleet_reports.agg_vehicle_monthly(_vehicle_daily(w), w.source("maintenance_events"))


def _zone_hourly(w: Warehouse) -> DataFrame:
    return fleet_reports.agg_zone_occupancy_hourly(w.fct_status_interval, w.current_zones)


def agg_driver_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driver_daily(warehouse(spark, data_dir))


def agg_driver_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.agg_driver_monthly(_driver_daily(warehouse(spark, data_dir)))


def driver_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.driver_weekly(_driver_daily(warehouse(spark, data_dir)))


def mart_driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet_reports.mart_driver_scorecard(fleet_reports.agg_driver_monthly(_driver_daily(w)), w.rules)


def agg_vehicle_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vehicle_daily(warehouse(spark, data_dir))


def garage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.garage_daily(_vehicle_daily(warehouse(spark, data_dir)))


def agg_vehicle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vehicle_monthly(warehouse(spark, data_dir))


def agg_garage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.agg_garage_monthly(_vehicle_monthly(warehouse(spark, data_dir)))


def mart_vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet_reports.mart_vehicle_utilisation(_vehicle_monthly(w), w.source("vehicles"))


def vehicle_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.vehicle_monthly_scorecard(_vehicle_monthly(warehouse(spark, data_dir)))


def agg_zone_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zone_hourly(warehouse(spark, data_dir))


def zone_hour_split_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone occupancy by clock hour, each status interval split across the hours it spans."""
    w = warehouse(spark, data_dir)
    return fleet_reports.zone_hour_split_occupancy(w.status_intervals, w.current_zones)


def agg_zone_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet_reports.agg_zone_monthly(_zone_hourly(w), w.fct_status_interval, w.current_zones, w.rules)


def approx_zone_month_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return fleet_reports.approx_zone_month_distinct_drivers(w.fct_status_interval, w.current_zones, w.rules)


# -- data tests and profiling -------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(warehouse(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(warehouse(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(warehouse(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationships(warehouse(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_combination(warehouse(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(warehouse(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_row_count(warehouse(spark, data_dir))


def check_scd2_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_scd2_overlap(warehouse(spark, data_dir))


def check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rollup(warehouse(spark, data_dir))


def check_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ratio(warehouse(spark, data_dir))


def check_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_time_budget(warehouse(spark, data_dir))


def check_violation_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_violation_limit(warehouse(spark, data_dir))


def check_forbidden_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_forbidden_rows(warehouse(spark, data_dir))


def _stored_tables(spark: SparkSession, data_dir: str) -> nightly.StoredTables:
    """Tables that are written to a fresh run folder when they are first asked for."""
    apply_job_conf(spark)
    return nightly.StoredTables(Warehouse(spark, data_dir), new_run_dir(spark, "warehouse"))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables that have tests, then run every declared column test and assertion on what was written."""
    return nightly.run_tests(_stored_tables(spark, data_dir))


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts, aggregates and marts, then run their declared tests on what was written."""
    tables = _stored_tables(spark, data_dir)
    tables.build(data_tests.tables_of(data_tests.MART_TESTS))
    return data_tests.run_column_tests(tables, data_tests.MART_TESTS)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(warehouse(spark, data_dir).source("yellow_trips"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(warehouse(spark, data_dir).source("yellow_trips"))


def join_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return profiling.join_evidence(w.conformed_trips, "pickup_location_id", w.source("zone_versions"), "location_id")


# -- storage ------------------------------------------------------------------

_TRIP_FEEDS = ("yellow_trips", "green_trips")


def land_trip_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both trip feeds unchanged as bronze tables in a fresh run folder
    under the shared folder, and return the per-file manifest."""
    apply_job_conf(spark)
    bronze = new_run_dir(spark, "bronze")
    return landing.land_trip_feeds(spark, {n: table_path(data_dir, n) for n in _TRIP_FEEDS}, bronze)


def land_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every master and fleet source unchanged in a fresh run folder; return one manifest row per source."""
    apply_job_conf(spark)
    bronze = new_run_dir(spark, "bronze-masters")
    sources = {n: table_path(data_dir, n) for n in SOURCE_SCHEMAS if n not in _TRIP_FEEDS}
    return landing.land_masters(spark, sources, bronze, load_id=bronze.rsplit("/", 1)[-1])


def sample_landing(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 20240817) -> DataFrame:
    """Land a seeded Bernoulli sample of the yellow feed and return the landed rows."""
    apply_job_conf(spark)
    bronze = new_run_dir(spark, "bronze-sample")
    landing.land_trip_feeds(spark, {"yellow_trips": table_path(data_dir, "yellow_trips")}, bronze, fraction, seed)
    return spark.read.parquet(f"{bronze}/yellow_trips").select(
        "vendorid", "tpep_pickup_datetime", "pulocationid", "total_amount", "_source_file"
    )


def nightly_warehouse_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole nightly build; returns table sizes with their locations, and test verdicts.

    ``out_dir`` is the warehouse that every night brings up to date; without one, a fresh one is built in the shared folder."""
    apply_job_conf(spark)
    return nightly.build_nightly(spark, data_dir, out_dir or new_run_dir(spark, "warehouse"))


def fleet_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable hash-chosen share of in-window yellow trips lasting 0 to 6 hours, with a bucket each."""
    w = warehouse(spark, data_dir).in_window
    r = w.rules
    eligible = w.staged_trips.where(
        (F.col("service_type") == "yellow") & (F.col("trip_seconds") > 0) & (F.col("trip_seconds") < 6 * 3600)
    )
    return sampling.hash_sample(
        eligible, "trip_key", r.fleet_sample_salt, r.fleet_sample_pct, r.fleet_sample_buckets
    ).select("trip_key", "hash_value", "bucket")


def vehicle_downtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-days under maintenance, overlapping ranges counted once."""
    w = warehouse(spark, data_dir)
    return fleet.vehicle_downtime_daily(w.source("maintenance_events"), w.source("vehicles"))
