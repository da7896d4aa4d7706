"""Reference SQL (DuckDB dialect) stating what the dimensions return."""

from tripyard.plans.trips_sql import RAW_TRIPS_CTE, TRIP_QUALITY_KEY_SQL, TRIP_WIDE_CTE

STAGE_ZONE_VERSIONS_SQL = """SELECT md5(CAST(location_id AS VARCHAR) || '|' || strftime(valid_from_date, '%Y-%m-%d')) AS zone_key,
    location_id, zone_label AS zone_name, borough_name, service_zone, is_airport_zone, valid_from_date, valid_to_date,
    valid_to_date = DATE '2099-12-31' AS is_current, borough_name IN ('Unknown', 'N/A') AS is_unknown_borough
FROM zone_versions"""

DIM_ZONE_SQL = f"WITH {TRIP_WIDE_CTE} SELECT * FROM zone_dim"

ZONE_ATTRIBUTES_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT location_id, zone_label AS zone_name, borough_name, service_zone, zone_class, demand_tier, is_airport_zone,
    is_congestion_zone, borough_name IN ('Unknown', 'N/A') AS is_unresolved_zone
FROM zone_current"""

DIM_DATE_SQL = f"""WITH {RAW_TRIPS_CTE}, span AS (
    SELECT min(CAST(pickup_datetime AS DATE)) AS lo, max(CAST(pickup_datetime AS DATE)) AS hi FROM raw_union
    WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-07-03'
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, CAST(year(d) AS INTEGER) AS calendar_year,
    CAST(quarter(d) AS INTEGER) AS calendar_quarter, CAST(month(d) AS INTEGER) AS calendar_month,
    monthname(d) AS month_name, CAST(weekofyear(d) AS INTEGER) AS iso_week,
    CAST(date_trunc('month', d) AS DATE) AS month_start_date,
    CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start_date,
    CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
    dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday, dayofweek(d) IN (0, 6) AS is_non_working_day,
    month(d) NOT IN (7, 8) AS is_school_term
FROM days"""

DIM_DRIVER_SQL = """WITH lease_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY lease_start_date DESC, lease_id DESC) AS rn FROM leases
    ) WHERE rn = 1
)
SELECT d.driver_id, d.driver_ref, d.engagement_type, d.driver_status, d.hire_date, d.termination_date,
    CAST(date_diff('day', d.hire_date, DATE '2024-07-01') AS INTEGER) AS tenure_days, d.home_garage_id AS garage_id,
    l.lease_id, l.lease_type, l.lease_rate, l.revenue_share_pct, l.primary_vehicle_id
FROM drivers d LEFT JOIN lease_latest l ON d.driver_id = l.driver_id"""

DIM_VEHICLE_SQL = """SELECT v.vehicle_id, v.medallion_number, v.make || ' ' || v.model AS make_model, v.model_year,
    2024 - v.model_year AS vehicle_age_years, v.fuel_type, v.fuel_type IN ('hybrid', 'electric') AS is_low_emission,
    v.garage_id, v.retired_date IS NULL AS is_in_service, coalesce(m.n, 0) AS maintenance_events,
    coalesce(m.days, 0) AS maintenance_down_days, coalesce(m.cost, 0) AS maintenance_cost_usd
FROM vehicles v LEFT JOIN (
    SELECT vehicle_id, count(*) AS n, sum(down_days) AS days, sum(cost_usd) AS cost FROM maintenance_events GROUP BY 1
) m ON v.vehicle_id = m.vehicle_id"""

DIM_GARAGE_SQL = """SELECT garage_id, (SELECT count(*) FROM vehicles v WHERE v.garage_id = g.garage_id) AS vehicle_count,
    (SELECT count(*) FROM drivers d WHERE d.home_garage_id = g.garage_id) AS driver_count
FROM (SELECT garage_id FROM vehicles WHERE garage_id IS NOT NULL
      UNION SELECT home_garage_id FROM drivers WHERE home_garage_id IS NOT NULL) g"""

DIM_TRIP_QUALITY_SQL = f"""WITH {TRIP_WIDE_CTE}, combos AS (
    SELECT DISTINCT is_billable, is_refund, is_zero_distance, is_implausibly_short, is_implausibly_fast,
        is_negative_duration, is_zero_passenger, is_missing_passenger_count, is_sparse_vendor_feed,
        is_unresolved_pickup_zone, is_undocumented_rate_code, is_missing_airport_fee
    FROM flags
)
SELECT {TRIP_QUALITY_KEY_SQL} AS trip_quality_key, *,
    (is_billable AND NOT is_zero_distance AND NOT is_implausibly_short AND NOT is_implausibly_fast
        AND NOT is_negative_duration AND NOT is_unresolved_pickup_zone) AS is_clean_trip
FROM combos"""

DIM_PAYMENT_METHOD_SQL = """SELECT payment_type_code AS payment_type, payment_method_name, settlement_class, tip_is_captured,
    settlement_days, processor_fee_pct, counts_as_revenue FROM payment_methods"""
