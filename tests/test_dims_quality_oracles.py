"""Dimensions, data tests and profiles against independent reference SQL at sf0.01."""

import pytest

from tests.oracle import compare
from tripyard import jobs
from tripyard.plans import dims_sql, quality_sql

CASES = {
    "stage_zone_versions": (jobs.stage_zone_versions, dims_sql.STAGE_ZONE_VERSIONS_SQL),
    "dim_zone": (jobs.dim_zone, dims_sql.DIM_ZONE_SQL),
    "zone_attributes": (jobs.zone_attributes, dims_sql.ZONE_ATTRIBUTES_SQL),
    "dim_date": (jobs.dim_date, dims_sql.DIM_DATE_SQL),
    "dim_driver": (jobs.dim_driver, dims_sql.DIM_DRIVER_SQL),
    "dim_vehicle": (jobs.dim_vehicle, dims_sql.DIM_VEHICLE_SQL),
    "dim_garage": (jobs.dim_garage, dims_sql.DIM_GARAGE_SQL),
    "dim_trip_quality": (jobs.dim_trip_quality, dims_sql.DIM_TRIP_QUALITY_SQL),
    "dim_payment_method": (jobs.dim_payment_method, dims_sql.DIM_PAYMENT_METHOD_SQL),
    "check_unique": (jobs.check_unique, quality_sql.CHECK_UNIQUE_SQL),
    "check_not_null": (jobs.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (jobs.check_relationships, quality_sql.CHECK_RELATIONSHIPS_SQL),
    "check_unique_combination": (jobs.check_unique_combination, quality_sql.CHECK_UNIQUE_COMBINATION_SQL),
    "check_freshness": (jobs.check_freshness, quality_sql.CHECK_FRESHNESS_SQL),
    "check_row_count": (jobs.check_row_count, quality_sql.CHECK_ROW_COUNT_SQL),
    "check_scd2_overlap": (jobs.check_scd2_overlap, quality_sql.CHECK_SCD2_OVERLAP_SQL),
    "check_time_budget": (jobs.check_time_budget, quality_sql.CHECK_TIME_BUDGET_SQL),
    "check_violation_limit": (jobs.check_violation_limit, quality_sql.CHECK_VIOLATION_LIMIT_SQL),
    "check_forbidden_rows": (jobs.check_forbidden_rows, quality_sql.CHECK_FORBIDDEN_ROWS_SQL),
    "join_evidence": (jobs.join_evidence, quality_sql.JOIN_EVIDENCE_SQL),
    "profile_columns": (jobs.profile_columns, quality_sql.PROFILE_COLUMNS_SQL),
    "top_values": (jobs.top_values, quality_sql.TOP_VALUES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    compare(job(spark, sf001), statement, sf001)
