"""Trip reports against independent reference SQL at sf0.01."""

import pytest

from tests.oracle import compare
from tripyard import jobs
from tripyard.plans import reports_sql as sql

CASES = {
    "mart_daily_zone_revenue": (jobs.mart_daily_zone_revenue, sql.MART_DAILY_ZONE_REVENUE_SQL),
    "zone_daypart_revenue": (jobs.zone_daypart_revenue, sql.ZONE_DAYPART_REVENUE_SQL),
    "agg_trip_zone_daily": (jobs.agg_trip_zone_daily, sql.AGG_TRIP_ZONE_DAILY_SQL),
    "agg_trip_zone_daypart_dow": (jobs.agg_trip_zone_daypart_dow, sql.AGG_TRIP_ZONE_DAYPART_DOW_SQL),
    "agg_od_flow_matrix": (jobs.agg_od_flow_matrix, sql.AGG_OD_FLOW_MATRIX_SQL),
    "borough_od_flow_monthly": (jobs.borough_od_flow_monthly, sql.BOROUGH_OD_FLOW_MONTHLY_SQL),
    "agg_trip_band_profile": (jobs.agg_trip_band_profile, sql.AGG_TRIP_BAND_PROFILE_SQL),
    "borough_dow_daypart_demand": (jobs.borough_dow_daypart_demand, sql.BOROUGH_DOW_DAYPART_DEMAND_SQL),
    "mart_monthly_service_summary": (jobs.mart_monthly_service_summary, sql.MART_MONTHLY_SERVICE_SUMMARY_SQL),
    "monthly_service_rate_plan_summary": (jobs.monthly_service_rate_plan_summary, sql.MONTHLY_SERVICE_RATE_PLAN_SUMMARY_SQL),
    "mart_revenue_component_bridge": (jobs.mart_revenue_component_bridge, sql.MART_REVENUE_COMPONENT_BRIDGE_SQL),
    "mart_trip_quality_scorecard": (jobs.mart_trip_quality_scorecard, sql.MART_TRIP_QUALITY_SCORECARD_SQL),
    "gold_daily_zone_revenue": (jobs.gold_daily_zone_revenue, sql.GOLD_DAILY_ZONE_REVENUE_SQL),
    "gold_monthly_service_summary": (jobs.gold_monthly_service_summary, sql.GOLD_MONTHLY_SERVICE_SUMMARY_SQL),
    "stage_weather": (jobs.stage_weather, sql.STAGE_WEATHER_SQL),
    "agg_weather_demand_daily": (jobs.agg_weather_demand_daily, sql.AGG_WEATHER_DEMAND_DAILY_SQL),
    "trip_weather_slice": (jobs.trip_weather_slice, sql.TRIP_WEATHER_SLICE_SQL),
    "airport_pickup_fact": (jobs.airport_pickup_fact, sql.AIRPORT_PICKUP_FACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    compare(job(spark, sf001), statement, sf001)
