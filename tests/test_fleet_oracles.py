"""Fleet models and reports against independent reference SQL at sf0.01."""

import pytest

from tests.oracle import compare
from tripyard import jobs
from tripyard.plans import fleet_sql as sql

CASES = {
    "stage_shifts": (jobs.stage_shifts, sql.STAGE_SHIFTS_SQL),
    "stage_status_events": (jobs.stage_status_events, sql.STAGE_STATUS_EVENTS_SQL),
    "stage_maintenance": (jobs.stage_maintenance, sql.STAGE_MAINTENANCE_SQL),
    "stage_vehicles": (jobs.stage_vehicles, sql.STAGE_VEHICLES_SQL),
    "status_intervals": (jobs.status_intervals, sql.STATUS_INTERVALS_SQL),
    "shift_occupancy": (jobs.shift_occupancy, sql.SHIFT_OCCUPANCY_SQL),
    "shift_economics": (jobs.shift_economics, sql.SHIFT_ECONOMICS_SQL),
    "fct_shift": (jobs.fct_shift, sql.FCT_SHIFT_SQL),
    "fct_status_interval": (jobs.fct_status_interval, sql.FCT_STATUS_INTERVAL_SQL),
    "fct_maintenance": (jobs.fct_maintenance, sql.FCT_MAINTENANCE_SQL),
    "assign_trips_to_shifts": (jobs.assign_trips_to_shifts, sql.ASSIGN_TRIPS_TO_SHIFTS_SQL),
    "drop_overlapping_trips": (jobs.drop_overlapping_trips, sql.DROP_OVERLAPPING_TRIPS_SQL),
    "vehicle_trip_sessions": (jobs.vehicle_trip_sessions, sql.VEHICLE_TRIP_SESSIONS_SQL),
    "session_summary": (jobs.session_summary, sql.SESSION_SUMMARY_SQL),
    "derive_status_events": (jobs.derive_status_events, sql.DERIVE_STATUS_EVENTS_SQL),
    "agg_driver_daily": (jobs.agg_driver_daily, sql.AGG_DRIVER_DAILY_SQL),
    "agg_driver_monthly": (jobs.agg_driver_monthly, sql.AGG_DRIVER_MONTHLY_SQL),
    "driver_weekly": (jobs.driver_weekly, sql.DRIVER_WEEKLY_SQL),
    "mart_driver_scorecard": (jobs.mart_driver_scorecard, sql.MART_DRIVER_SCORECARD_SQL),
    "agg_vehicle_daily": (jobs.agg_vehicle_daily, sql.AGG_VEHICLE_DAILY_SQL),
    "garage_daily": (jobs.garage_daily, sql.GARAGE_DAILY_SQL),
    "agg_vehicle_monthly": (jobs.agg_vehicle_monthly, sql.AGG_VEHICLE_MONTHLY_SQL),
    "agg_garage_monthly": (jobs.agg_garage_monthly, sql.AGG_GARAGE_MONTHLY_SQL),
    "mart_vehicle_utilisation": (jobs.mart_vehicle_utilisation, sql.MART_VEHICLE_UTILISATION_SQL),
    "vehicle_monthly_scorecard": (jobs.vehicle_monthly_scorecard, sql.VEHICLE_MONTHLY_SCORECARD_SQL),
    "agg_zone_occupancy_hourly": (jobs.agg_zone_occupancy_hourly, sql.AGG_ZONE_OCCUPANCY_HOURLY_SQL),
    "zone_hour_split_occupancy": (jobs.zone_hour_split_occupancy, sql.ZONE_HOUR_SPLIT_OCCUPANCY_SQL),
    "agg_zone_monthly": (jobs.agg_zone_monthly, sql.AGG_ZONE_MONTHLY_SQL),
    "vehicle_downtime_daily": (jobs.vehicle_downtime_daily, sql.VEHICLE_DOWNTIME_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_fleet_model_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    compare(job(spark, sf001), statement, sf001)
