"""Plan shape checks and runs over the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tripyard import jobs

TRIP_AND_FLEET_QUERIES = [
    "conform_trips", "fct_trip", "mart_daily_zone_revenue", "agg_trip_zone_daily", "agg_trip_zone_daypart_dow",
    "agg_od_flow_matrix", "mart_revenue_component_bridge", "mart_trip_quality_scorecard", "status_intervals",
    "shift_economics", "fct_shift", "agg_zone_occupancy_hourly", "agg_zone_monthly", "assign_trips_to_shifts",
    "drop_overlapping_trips", "vehicle_trip_sessions", "derive_status_events", "top_values",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TRIP_AND_FLEET_QUERIES)
def test_plans_stay_in_the_jvm_and_partitioned(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # No operator here funnels its rows into a single task.
    assert "SinglePartition" not in plan


def test_window_filter_reaches_both_feed_scans(spark, sf001):
    plan = _plan(jobs.mart_daily_zone_revenue(spark, sf001))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_dimension_joins_are_broadcast(spark, sf001):
    plan = _plan(jobs.fct_trip(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 4


ALL_BATCH_JOBS = [
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    and n not in ("warehouse", "land_trip_feeds", "sample_landing", "nightly_warehouse_build")
]


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_every_job_runs_on_odd_tables(spark, odd_dir, name):
    getattr(jobs, name)(spark, odd_dir).count()


def test_row_count_laws_on_odd_tables(spark, odd_dir):
    conformed = jobs.conform_trips(spark, odd_dir).count()
    assert jobs.fct_trip(spark, odd_dir).count() == conformed
    assert jobs.enrich_trips(spark, odd_dir).count() == conformed
    assert jobs.zone_as_of_join(spark, odd_dir).count() == conformed
    assert jobs.trip_quality_flags(spark, odd_dir).count() == conformed
    assert jobs.check_row_count(spark, odd_dir).first().passes
    keys = jobs.conform_trips(spark, odd_dir).select("trip_key")
    assert keys.distinct().count() == conformed
    assert jobs.trip_feed_extras(spark, odd_dir).select("trip_key").distinct().count() == conformed


def test_landing_manifest_counts_every_raw_row(spark, sf0001):
    manifest = jobs.land_trip_feeds(spark, sf0001)
    total = sum(r.row_count for r in manifest.collect())
    raw = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").count() + spark.read.parquet(f"{sf0001}/green_trips.parquet").count()
    assert total == raw


def test_sample_landing_is_seeded_and_within_bounds(spark, sf001):
    import math

    a = sorted(tuple(r) for r in jobs.sample_landing(spark, sf001).collect())
    b = sorted(tuple(r) for r in jobs.sample_landing(spark, sf001).collect())
    assert a == b
    n = spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1
