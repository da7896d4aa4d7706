"""Trip models against independent reference SQL at sf0.01."""

import pytest

from tests.oracle import compare
from tripyard import jobs
from tripyard.plans import trips_sql

CASES = {
    "conform_trips": (jobs.conform_trips, trips_sql.CONFORM_TRIPS_SQL),
    "trip_natural_key": (jobs.trip_natural_key, trips_sql.TRIP_NATURAL_KEY_SQL),
    "trip_feed_extras": (jobs.trip_feed_extras, trips_sql.TRIP_FEED_EXTRAS_SQL),
    "stage_trips": (jobs.stage_trips, trips_sql.STAGE_TRIPS_SQL),
    "billable_trips_in_window": (jobs.billable_trips_in_window, trips_sql.BILLABLE_TRIPS_IN_WINDOW_SQL),
    "enrich_trips": (jobs.enrich_trips, trips_sql.ENRICH_TRIPS_SQL),
    "fare_components": (jobs.fare_components, trips_sql.FARE_COMPONENTS_SQL),
    "trip_quality_flags": (jobs.trip_quality_flags, trips_sql.TRIP_QUALITY_FLAGS_SQL),
    "zone_as_of_join": (jobs.zone_as_of_join, trips_sql.ZONE_AS_OF_JOIN_SQL),
    "trip_band_join": (jobs.trip_band_join, trips_sql.TRIP_BAND_JOIN_SQL),
    "fct_trip": (jobs.fct_trip, trips_sql.FCT_TRIP_SQL),
    "fleet_trip_sample": (jobs.fleet_trip_sample, trips_sql.FLEET_TRIP_SAMPLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_trip_model_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), sql, sf001)
