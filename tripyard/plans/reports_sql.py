"""Reference SQL (DuckDB dialect) stating what the trip reports return.

Built on the trip CTE chain of ``trips_sql``; money is summed as DECIMAL so
the statements are exact, like the reports.
"""

from tripyard.plans.trips_sql import TRIP_WIDE_CTE

_WINDOW = "pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01'"
_BILLABLE = f"{_WINDOW} AND total_amount > 0"


def _money(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18, 2))) AS DOUBLE)"


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18, 2))) AS DOUBLE) / count({c})"


_REVENUE = f"""count(*) AS trip_count, {_money('fare_amount')} AS fare_revenue, {_money('tip_amount')} AS tip_revenue,
    {_money('total_surcharges')} AS surcharge_revenue, {_money('tolls_amount')} AS toll_revenue,
    {_money('airport_fee_filled')} AS airport_fee_revenue, {_money('total_amount')} AS total_revenue"""

MART_DAILY_ZONE_REVENUE_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT pickup_date, pickup_zone_location_id AS pickup_location_id, {_REVENUE}
FROM wide WHERE {_BILLABLE} AND pickup_zone_key IS NOT NULL
GROUP BY ALL"""

ZONE_DAYPART_REVENUE_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT pickup_date, pickup_zone_location_id AS pickup_location_id, daypart_code, {_REVENUE}
FROM wide WHERE {_BILLABLE} AND pickup_zone_key IS NOT NULL
GROUP BY ALL"""

AGG_TRIP_ZONE_DAILY_SQL = f"""WITH {TRIP_WIDE_CTE}, daily AS (
    SELECT pickup_date, pickup_zone_location_id AS pickup_location_id, count(*) AS trip_count,
        sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev, {_money('trip_distance')} AS total_miles,
        count(DISTINCT driver_id) AS attributed_driver_count
    FROM wide WHERE {_WINDOW} AND pickup_zone_key IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_date, pickup_location_id, trip_count, CAST(rev AS DOUBLE) AS total_revenue, total_miles,
    attributed_driver_count,
    lag(trip_count, 1) OVER z AS prev_day_trip_count,
    lag(trip_count, 7) OVER z AS same_day_last_week_trip_count,
    avg(trip_count) OVER (z ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trip_count_7d_avg,
    CAST(sum(rev) OVER (z ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_28d_rolling,
    CAST(rank() OVER (PARTITION BY pickup_date ORDER BY rev DESC) AS INTEGER) AS revenue_rank_that_day
FROM daily
WINDOW z AS (PARTITION BY pickup_location_id ORDER BY pickup_date)"""

_CUBE_FROM = f"""(
    SELECT *, CAST(dayofweek(pickup_date) AS INTEGER) AS day_of_week,
        dayofweek(pickup_date) IN (0, 6) AS is_non_working_day,
        pickup_hour IN (6, 7, 8, 9, 16, 17, 18, 19) AS is_peak
    FROM wide WHERE {_WINDOW} AND pickup_zone_key IS NOT NULL
) cube_in"""

AGG_TRIP_ZONE_DAYPART_DOW_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT pickup_zone_key, pickup_zone_location_id AS pickup_location_id, day_of_week, is_non_working_day,
    daypart_code, is_peak, service_type,
    count(*) AS trip_count, count(*) FILTER (WHERE is_billable) AS billable_trip_count,
    {_money('total_amount')} AS total_revenue, {_money('fare_amount')} AS fare_revenue,
    {_money('tip_amount')} AS tip_revenue, {_money('total_surcharges')} AS surcharge_revenue,
    {_money('trip_distance')} AS total_miles, sum(trip_seconds) / 3600.0 AS total_paid_hours,
    {_mean('total_amount')} AS avg_total_amount, {_mean('trip_distance')} AS avg_trip_distance,
    avg(trip_seconds) / 60.0 AS avg_trip_minutes, median(total_amount) AS median_total_amount,
    avg(measurable_tip_rate) AS avg_measurable_tip_rate, count(measurable_tip_rate) AS measurable_tip_trip_count,
    count(measurable_tip_rate) / count(*) AS tip_measurable_share
FROM {_CUBE_FROM}
GROUP BY pickup_zone_key, pickup_zone_location_id, day_of_week, is_non_working_day, daypart_code, is_peak, service_type"""

AGG_OD_FLOW_MATRIX_SQL = f"""WITH {TRIP_WIDE_CTE}, od AS (
    SELECT pickup_zone_key AS origin_zone_key, dropoff_zone_key AS dest_zone_key,
        pickup_zone_location_id AS origin_location_id, pickup_borough AS origin_borough,
        dz.location_id AS dest_location_id, dropoff_borough AS dest_borough,
        count(*) AS trip_count, {_money('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_fare,
        {_mean('trip_distance')} AS avg_distance, avg(trip_seconds) / 60.0 AS avg_minutes
    FROM wide JOIN zone_dim dz ON dz.zone_key = wide.dropoff_zone_key
    WHERE {_BILLABLE} AND pickup_zone_key IS NOT NULL AND dropoff_zone_key IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 25
)
SELECT origin_zone_key, dest_zone_key, origin_location_id, origin_borough, dest_location_id, dest_borough,
    origin_borough = dest_borough AS is_intra_borough, trip_count, total_revenue, avg_fare, avg_distance, avg_minutes,
    avg_distance / nullif(avg_minutes / 60.0, 0) AS avg_corridor_mph
FROM od"""

BOROUGH_OD_FLOW_MONTHLY_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS trip_month, pickup_borough AS origin_borough,
    dropoff_borough AS dest_borough, count(*) AS trip_count, {_money('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare, {_mean('trip_distance')} AS avg_distance, avg(trip_seconds) / 60.0 AS avg_minutes
FROM wide WHERE {_BILLABLE} AND pickup_zone_key IS NOT NULL AND dropoff_zone_key IS NOT NULL
GROUP BY ALL"""

AGG_TRIP_BAND_PROFILE_SQL = f"""WITH {TRIP_WIDE_CTE}, banded AS (
    SELECT *,
        CASE WHEN trip_distance >= 0 AND trip_distance < 1 THEN 1 WHEN trip_distance >= 1 AND trip_distance < 3 THEN 2
             WHEN trip_distance >= 3 AND trip_distance < 6 THEN 3 WHEN trip_distance >= 6 AND trip_distance < 12 THEN 4
             WHEN trip_distance >= 12 AND trip_distance < 20 THEN 5 WHEN trip_distance >= 20 AND trip_distance < 9999 THEN 6
        END AS distance_band_order,
        CASE WHEN trip_seconds >= 0 AND trip_seconds < 300 THEN 1 WHEN trip_seconds >= 300 AND trip_seconds < 900 THEN 2
             WHEN trip_seconds >= 900 AND trip_seconds < 1800 THEN 3 WHEN trip_seconds >= 1800 AND trip_seconds < 3600 THEN 4
             WHEN trip_seconds >= 3600 AND trip_seconds < 5999940 THEN 5
        END AS duration_band_order,
        CASE WHEN total_amount >= 0 AND total_amount < 10 THEN 1 WHEN total_amount >= 10 AND total_amount < 25 THEN 2
             WHEN total_amount >= 25 AND total_amount < 50 THEN 3 WHEN total_amount >= 50 AND total_amount < 80 THEN 4
             WHEN total_amount >= 80 AND total_amount < 999999 THEN 5
        END AS fare_band_order
    FROM wide WHERE {_WINDOW} AND pickup_zone_key IS NOT NULL
)
SELECT distance_band_order, duration_band_order, fare_band_order, service_type, pickup_borough AS borough_name,
    daypart_code, count(*) AS trip_count, {_money('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_total_amount, avg(tip_rate_on_fare) AS avg_tip_rate,
    count(*) FILTER (WHERE NOT total_amount > 0) AS non_billable_count
FROM banded
WHERE distance_band_order IS NOT NULL AND duration_band_order IS NOT NULL AND fare_band_order IS NOT NULL
GROUP BY ALL"""

BOROUGH_DOW_DAYPART_DEMAND_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT pickup_borough AS borough_name, CAST(dayofweek(pickup_date) AS INTEGER) AS day_of_week, daypart_code,
    count(*) AS trip_count, {_money('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_fare
FROM wide WHERE {_WINDOW} AND pickup_zone_key IS NOT NULL
GROUP BY ALL"""

_FEES = "CAST(sum(CAST(total_amount AS DECIMAL(18, 2)) * processor_fee_pct) AS DOUBLE)"

MART_MONTHLY_SERVICE_SUMMARY_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS trip_month, service_type, payment_method_name,
    settlement_class, counts_as_revenue, count(*) AS trip_count, {_money('trip_distance')} AS total_miles,
    {_money('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_fare, {_FEES} AS est_processor_fees
FROM wide WHERE {_BILLABLE} AND payment_method_name IS NOT NULL
GROUP BY ALL"""

MONTHLY_SERVICE_RATE_PLAN_SUMMARY_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS trip_month, service_type, payment_method_name, rate_code_id,
    count(*) AS trip_count, {_money('trip_distance')} AS total_miles, {_money('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare, {_FEES} AS est_processor_fees
FROM wide WHERE {_BILLABLE} AND payment_method_name IS NOT NULL
GROUP BY ALL"""

_COMPONENTS = [
    (1, "fare", "fare_amount"), (2, "tip", "tip_amount"), (3, "tolls", "tolls_amount"), (4, "extra", "extra"),
    (5, "mta_tax", "mta_tax"), (6, "improvement_surcharge", "improvement_surcharge"),
    (7, "congestion_surcharge", "congestion_surcharge"), (8, "airport_fee", "airport_fee_filled"),
    (9, "residual", "fare_residual - airport_fee_filled"),
]
_BRIDGE_UNION = "\nUNION ALL\n".join(
    f"SELECT trip_month, service_type, borough_name, {o} AS component_order, '{n}' AS component_name, "
    f"CAST(c{o} AS DOUBLE) AS amount, CAST(c{o} AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS share_of_total "
    f"FROM sums WHERE c{o} IS NOT NULL"
    for o, n, _c in _COMPONENTS
)
MART_REVENUE_COMPONENT_BRIDGE_SQL = f"""WITH {TRIP_WIDE_CTE}, sums AS (
    SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS trip_month, service_type, pickup_borough AS borough_name,
        sum(CAST(total_amount AS DECIMAL(18, 2))) AS total,
        {", ".join(f"sum(CAST({c} AS DECIMAL(18, 2))) AS c{o}" for o, _n, c in _COMPONENTS)}
    FROM wide WHERE {_BILLABLE} AND pickup_zone_key IS NOT NULL
    GROUP BY ALL
)
{_BRIDGE_UNION}"""

MART_TRIP_QUALITY_SCORECARD_SQL = f"""WITH {TRIP_WIDE_CTE}, q AS (
    SELECT *, (is_billable AND NOT is_zero_distance AND NOT is_implausibly_short AND NOT is_implausibly_fast
        AND NOT is_negative_duration AND NOT is_unresolved_pickup_zone) AS is_clean_trip
    FROM wide WHERE {_WINDOW}
)
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS trip_month, vendor_id, service_type, count(*) AS trip_count,
    count(*) FILTER (WHERE is_clean_trip) AS clean_trip_count,
    count(*) FILTER (WHERE NOT is_billable) AS non_billable_count,
    count(*) FILTER (WHERE is_refund) AS refund_count,
    count(*) FILTER (WHERE is_zero_distance) AS zero_distance_count,
    count(*) FILTER (WHERE is_implausibly_fast) AS implausible_speed_count,
    count(*) FILTER (WHERE is_sparse_vendor_feed) AS sparse_feed_count,
    count(*) FILTER (WHERE is_unresolved_pickup_zone) AS unresolved_zone_count,
    count(*) FILTER (WHERE is_undocumented_rate_code) AS undocumented_rate_count,
    count(*) FILTER (WHERE has_unexplained_residual) AS unbalanced_total_count,
    count(*) FILTER (WHERE is_clean_trip) / count(*) AS clean_rate,
    count(*) FILTER (WHERE is_sparse_vendor_feed) / count(*) AS sparse_feed_rate
FROM q GROUP BY ALL"""

GOLD_DAILY_ZONE_REVENUE_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT CAST(k.pickup_datetime AS DATE) AS trip_date, k.pickup_location_id, z.borough_name, z.zone_label AS zone_name,
    z.borough_name IN ('Unknown', 'N/A') AS is_unknown_borough, count(*) AS trip_count,
    {_money('fare_amount')} AS fare_revenue, {_money('tip_amount')} AS tip_revenue, {_money('total_amount')} AS total_revenue
FROM kept k LEFT JOIN zone_current z ON k.pickup_location_id = z.location_id
WHERE {_BILLABLE}
GROUP BY ALL"""

GOLD_MONTHLY_SERVICE_SUMMARY_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT CAST(date_trunc('month', k.pickup_datetime) AS DATE) AS trip_month, service_type, pm.payment_method_name,
    count(*) AS trip_count, {_money('trip_distance')} AS total_miles, {_money('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare
FROM kept k LEFT JOIN payment_methods pm ON k.payment_type = pm.payment_type_code
WHERE {_BILLABLE}
GROUP BY ALL"""

STAGE_WEATHER_SQL = """SELECT observation_id, obs_date, borough_name, temp_avg_f, precip_inches, snow_inches,
    precip_inches > 0.10 AS is_wet_day, snow_inches > 0.50 AS is_snow_day
FROM weather_daily"""

_WEATHER_CLASS = """CASE WHEN snow_inches > 0.5 THEN 'snow' WHEN precip_inches > 0.10 THEN 'wet'
    WHEN temp_avg_f > 80 THEN 'hot' WHEN temp_avg_f < 32 THEN 'freezing' ELSE 'fair' END"""

AGG_WEATHER_DEMAND_DAILY_SQL = f"""WITH {TRIP_WIDE_CTE}, cur AS (
    SELECT * FROM (
        SELECT zone_key, borough_name, row_number() OVER (PARTITION BY location_id ORDER BY valid_from_date DESC) AS rn
        FROM zone_dim WHERE is_current_version
    ) WHERE rn = 1
), per_day AS (
    SELECT pickup_date, c.borough_name, count(*) AS n, sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev,
        sum(CAST(trip_distance AS DECIMAL(18, 2))) AS dist, sum(trip_seconds) AS secs
    FROM wide JOIN cur c ON wide.pickup_zone_key = c.zone_key
    GROUP BY ALL
)
SELECT w.observation_id, w.obs_date, w.borough_name, {_WEATHER_CLASS} AS weather_class,
    coalesce(p.n, 0) AS trip_count, CAST(p.rev AS DOUBLE) AS total_revenue,
    CAST(p.dist AS DOUBLE) / p.n AS avg_trip_distance, CAST(p.rev AS DOUBLE) / p.n AS avg_fare,
    p.secs / 3600.0 / p.n AS avg_paid_hours_per_trip
FROM weather_daily w LEFT JOIN per_day p ON w.obs_date = p.pickup_date AND w.borough_name = p.borough_name"""

TRIP_WEATHER_SLICE_SQL = f"""WITH {TRIP_WIDE_CTE}, obs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, {_WEATHER_CLASS} AS weather_class,
            row_number() OVER (PARTITION BY obs_date, borough_name ORDER BY observation_id DESC) AS rn
        FROM weather_daily
    ) WHERE rn = 1
)
SELECT trip_key, pickup_date, pickup_borough AS borough_name, o.observation_id, o.weather_class, o.temp_avg_f
FROM wide LEFT JOIN obs o ON o.obs_date = wide.pickup_date AND o.borough_name = wide.pickup_borough
WHERE {_WINDOW}"""

AIRPORT_PICKUP_FACT_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, service_type, pickup_datetime, pickup_location_id, fare_amount, extra, mta_tax,
    improvement_surcharge, congestion_surcharge, airport_fee_filled AS airport_fee, tolls_amount, tip_amount,
    total_amount, total_surcharges, fare_residual
FROM wide WHERE pickup_location_id IN (SELECT location_id FROM zone_versions WHERE is_airport_zone)"""
