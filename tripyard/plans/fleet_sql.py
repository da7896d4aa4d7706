"""Reference SQL (DuckDB dialect) stating what the fleet models and reports return.

Where the Spark plans split work for scale (vehicle-day buckets for trip
sequences, day buckets for the shift containment join), these statements use
the plain form - one window over a vehicle's whole history, a join on the
vehicle alone - so they check the split gives the same answer.
"""

from tripyard.plans.trips_sql import TRIP_WIDE_CTE


def _money(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18, 2))) AS DOUBLE)"


_DAYPART = """CASE WHEN {h} IN (23, 0, 1, 2, 3, 4) THEN 'LATE' WHEN {h} IN (5, 6) THEN 'EARLY'
    WHEN {h} IN (7, 8, 9) THEN 'AMPEAK' WHEN {h} BETWEEN 10 AND 15 THEN 'MID'
    WHEN {h} BETWEEN 16 AND 19 THEN 'PMPEAK' ELSE 'EVE' END"""


def _date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


FLEET_CTE = TRIP_WIDE_CTE + f""",
shifts_s AS (
    SELECT shift_id, vehicle_id, driver_id, CAST(shift_start_ts AS DATE) AS shift_date, shift_start_ts,
        coalesce(shift_end_ts, derived_end_ts) AS effective_end_ts, shift_end_ts IS NULL AS is_unclosed_shift,
        date_diff('second', shift_start_ts, coalesce(shift_end_ts, derived_end_ts)) AS shift_seconds,
        odometer_end - odometer_start AS odometer_miles, shift_end_ts
    FROM shifts
),
events_s AS (
    SELECT DISTINCT event_id, shift_id, driver_id, vehicle_id, event_ts, status_code, zone_id, received_ts,
        date_diff('second', event_ts, received_ts) AS skew_seconds,
        status_code = 'ON_TRIP' AS is_occupied, status_code IN ('AVAILABLE', 'DISPATCHED') AS is_available
    FROM status_events
),
iv_raw AS (
    SELECT e.event_id, e.shift_id, e.driver_id, e.vehicle_id, e.status_code, e.zone_id, e.event_ts, e.skew_seconds,
        lead(e.event_ts) OVER w AS next_ts, s.effective_end_ts
    FROM events_s e JOIN shifts_s s ON e.shift_id = s.shift_id
    WINDOW w AS (PARTITION BY e.shift_id ORDER BY e.event_ts, e.event_id)
),
intervals AS (
    SELECT event_id AS interval_id, shift_id, driver_id, vehicle_id, status_code, zone_id, event_ts AS interval_start_ts,
        coalesce(next_ts, effective_end_ts) AS interval_end_ts, next_ts IS NULL AS is_terminal_interval,
        greatest(date_diff('second', event_ts, coalesce(next_ts, effective_end_ts)), 0) AS interval_seconds,
        date_diff('second', event_ts, coalesce(next_ts, effective_end_ts)) < 0 AS is_negative_interval,
        skew_seconds, CAST(event_ts AS DATE) AS interval_date, CAST(hour(event_ts) AS INTEGER) AS interval_hour
    FROM iv_raw
),
occ AS (
    SELECT s.shift_id, s.driver_id, s.vehicle_id, s.shift_date, s.shift_seconds AS online_seconds,
        coalesce(sum(i.interval_seconds) FILTER (WHERE i.status_code = 'ON_TRIP'), 0) AS on_trip_seconds,
        coalesce(sum(i.interval_seconds) FILTER (WHERE i.status_code IN ('AVAILABLE', 'DISPATCHED')), 0) AS available_seconds,
        coalesce(sum(i.interval_seconds) FILTER (WHERE i.status_code = 'BREAK'), 0) AS break_seconds,
        coalesce(sum(i.interval_seconds) FILTER (WHERE i.status_code = 'DISPATCHED'), 0) AS dispatch_seconds,
        CASE WHEN count(i.interval_id) = 0 THEN NULL ELSE count(i.interval_id) END AS event_count,
        count(*) FILTER (WHERE i.is_negative_interval) AS negative_interval_count
    FROM shifts_s s LEFT JOIN intervals i ON s.shift_id = i.shift_id
    GROUP BY s.shift_id, s.driver_id, s.vehicle_id, s.shift_date, s.shift_seconds
),
occupancy AS (
    SELECT shift_id, driver_id, vehicle_id, shift_date, online_seconds, on_trip_seconds, available_seconds,
        break_seconds, dispatch_seconds, online_seconds - on_trip_seconds - available_seconds - break_seconds AS unaccounted_seconds,
        on_trip_seconds / nullif(online_seconds, 0) AS occupancy_rate,
        available_seconds / nullif(online_seconds, 0) AS idle_rate, event_count, negative_interval_count
    FROM occ
),
asg AS (SELECT DISTINCT * FROM trip_assignments),
lease_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY lease_start_date DESC, lease_id DESC) AS rn FROM leases
    ) WHERE rn = 1
),
driver_dim AS (
    SELECT d.*, l.lease_id, l.lease_type, l.lease_rate, l.revenue_share_pct, l.primary_vehicle_id
    FROM drivers d LEFT JOIN lease_latest l ON d.driver_id = l.driver_id
),
shift_money AS (
    SELECT a.shift_id, count(*) AS n,
        sum(CAST(total_amount AS DECIMAL(18, 2))) AS gross, sum(CAST(fare_amount AS DECIMAL(18, 2))) AS fare,
        sum(CAST(tip_amount AS DECIMAL(18, 2))) AS tip, sum(CAST(airport_fee_filled AS DECIMAL(18, 2))) AS apt,
        sum(CAST(total_surcharges AS DECIMAL(18, 2))) AS sur,
        sum(CASE WHEN counts_as_revenue THEN CAST(total_amount AS DECIMAL(18, 2)) ELSE 0 END) AS rec,
        sum(CAST(trip_distance AS DECIMAL(18, 2))) AS miles, sum(trip_seconds) AS secs
    FROM asg a JOIN flags f ON a.trip_key = f.trip_key
    GROUP BY a.shift_id
),
econ_base AS (
    SELECT o.shift_id, o.online_seconds, coalesce(m.n, 0) AS trip_count,
        CAST(coalesce(m.gross, 0) AS DOUBLE) AS gross_revenue, CAST(coalesce(m.fare, 0) AS DOUBLE) AS fare_revenue,
        CAST(coalesce(m.tip, 0) AS DOUBLE) AS tip_revenue, CAST(coalesce(m.apt, 0) AS DOUBLE) AS airport_fee_collected,
        CAST(coalesce(m.sur, 0) AS DOUBLE) AS surcharge_collected, CAST(coalesce(m.rec, 0) AS DOUBLE) AS recognised_revenue,
        CAST(coalesce(m.miles, 0) AS DOUBLE) AS paid_miles, coalesce(m.secs, 0) AS paid_seconds,
        dd.lease_type, dd.lease_rate, dd.revenue_share_pct
    FROM occupancy o LEFT JOIN shift_money m ON o.shift_id = m.shift_id
    LEFT JOIN driver_dim dd ON o.driver_id = dd.driver_id
),
economics AS (
    SELECT shift_id, trip_count, gross_revenue, fare_revenue, tip_revenue, airport_fee_collected, surcharge_collected,
        recognised_revenue, paid_miles, paid_seconds, lease_type, cost AS shift_cost, gross_revenue - cost AS shift_margin,
        gross_revenue / nullif(online_seconds / 3600.0, 0) AS revenue_per_online_hour,
        gross_revenue / nullif(paid_miles, 0) AS revenue_per_paid_mile
    FROM (
        SELECT *, CASE lease_type WHEN 'lease_daily' THEN CAST(lease_rate AS DOUBLE)
            WHEN 'lease_weekly' THEN CAST(lease_rate AS DOUBLE) / 6.0
            WHEN 'owner_operator' THEN gross_revenue * CAST(revenue_share_pct AS DOUBLE) END AS cost
        FROM econ_base
    )
),
fct_shift AS (
    SELECT o.shift_id, {_date_key('o.shift_date')} AS shift_date_key, o.shift_date, o.driver_id, o.vehicle_id,
        d.home_garage_id AS garage_id, s.is_unclosed_shift, o.online_seconds, o.on_trip_seconds, o.break_seconds,
        e.trip_count, e.gross_revenue, e.tip_revenue, e.airport_fee_collected, e.shift_cost, e.shift_margin,
        e.paid_miles, s.odometer_miles, e.paid_miles / nullif(s.odometer_miles, 0) AS paid_mile_ratio,
        o.negative_interval_count
    FROM occupancy o JOIN economics e ON o.shift_id = e.shift_id JOIN shifts_s s ON o.shift_id = s.shift_id
    LEFT JOIN drivers d ON o.driver_id = d.driver_id
),
cur_zone AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY valid_from_date DESC) AS rn
        FROM zone_dim WHERE is_current_version
    ) WHERE rn = 1
),
fsi AS (
    SELECT i.interval_id, i.shift_id, i.driver_id, i.vehicle_id, i.status_code, {_date_key('i.interval_date')} AS date_key,
        i.interval_date, i.interval_hour, {_DAYPART.format(h='i.interval_hour')} AS daypart_code, i.zone_id,
        c.zone_key, i.interval_seconds, i.is_negative_interval
    FROM intervals i LEFT JOIN cur_zone c ON i.zone_id = c.location_id
),
zone_hourly AS (
    SELECT f.interval_date, f.interval_hour, c.location_id, {_DAYPART.format(h='f.interval_hour')} AS daypart_code,
        c.zone_name, c.borough_name, count(*) AS interval_count, count(DISTINCT f.driver_id) AS distinct_drivers,
        count(DISTINCT f.vehicle_id) AS distinct_vehicles, sum(f.interval_seconds) / 3600.0 AS total_hours,
        sum(f.interval_seconds) FILTER (WHERE f.status_code = 'ON_TRIP') / 3600.0 AS on_trip_hours,
        sum(f.interval_seconds) FILTER (WHERE f.status_code = 'AVAILABLE') / 3600.0 AS available_hours,
        sum(f.interval_seconds) FILTER (WHERE f.status_code = 'BREAK') / 3600.0 AS break_hours,
        sum(f.interval_seconds) FILTER (WHERE f.status_code = 'ON_TRIP') / nullif(sum(f.interval_seconds), 0)
            AS zone_occupancy_rate
    FROM fsi f JOIN cur_zone c ON f.zone_key = c.zone_key
    GROUP BY ALL
),
driver_daily AS (
    SELECT f.shift_date, f.driver_id, d.driver_ref, d.engagement_type, d.home_garage_id AS garage_id,
        count(*) AS shift_count, count(DISTINCT f.vehicle_id) AS vehicles_driven, sum(f.trip_count) AS trip_count,
        sum(f.online_seconds) / 3600.0 AS online_hours, sum(f.on_trip_seconds) / 3600.0 AS on_trip_hours,
        sum(f.break_seconds) / 3600.0 AS break_hours, {_money('f.gross_revenue')} AS gross_revenue,
        {_money('f.tip_revenue')} AS tip_revenue, {_money('f.airport_fee_collected')} AS airport_fee_collected,
        sum(f.shift_cost) AS total_cost, sum(f.shift_margin) AS total_margin, {_money('f.paid_miles')} AS paid_miles,
        count(*) FILTER (WHERE f.is_unclosed_shift) AS unclosed_shift_count,
        sum(f.on_trip_seconds) / nullif(sum(f.online_seconds), 0) AS occupancy_rate,
        {_money('f.gross_revenue')} / nullif(sum(f.online_seconds) / 3600.0, 0) AS revenue_per_online_hour,
        {_money('f.gross_revenue')} / nullif(sum(f.trip_count), 0) AS revenue_per_trip
    FROM fct_shift f JOIN drivers d ON f.driver_id = d.driver_id
    GROUP BY ALL
),
driver_monthly AS (
    SELECT CAST(date_trunc('month', shift_date) AS DATE) AS month_start_date, driver_id, driver_ref, engagement_type,
        garage_id, count(*) AS active_days, sum(shift_count) AS shift_count, sum(trip_count) AS trip_count,
        sum(online_hours) AS online_hours, sum(on_trip_hours) AS on_trip_hours, {_money('gross_revenue')} AS gross_revenue,
        {_money('tip_revenue')} AS tip_revenue, sum(total_cost) AS total_cost, sum(total_margin) AS total_margin,
        {_money('paid_miles')} AS paid_miles
    FROM driver_daily GROUP BY ALL
),
vehicle_daily AS (
    SELECT f.shift_date, f.vehicle_id, v.garage_id, count(*) AS shift_count, count(DISTINCT f.driver_id) AS drivers_used,
        sum(f.trip_count) AS trip_count, sum(f.online_seconds) / 3600.0 AS online_hours,
        sum(f.on_trip_seconds) / 3600.0 AS on_trip_hours, {_money('f.gross_revenue')} AS gross_revenue,
        {_money('f.paid_miles')} AS paid_miles, sum(f.odometer_miles) AS odometer_miles,
        sum(f.on_trip_seconds) / nullif(sum(f.online_seconds), 0) AS occupancy_rate,
        sum(f.online_seconds) / 86400.0 AS asset_utilisation,
        {_money('f.paid_miles')} / nullif(sum(f.odometer_miles), 0) AS paid_mile_ratio
    FROM fct_shift f JOIN vehicles v ON f.vehicle_id = v.vehicle_id
    GROUP BY ALL
),
vehicle_monthly AS (
    SELECT a.*, coalesce(m.down, 0) AS down_days, coalesce(CAST(m.cost AS DOUBLE), 0.0) AS maintenance_cost,
        CAST(day(last_day(a.month_start_date)) AS INTEGER) AS calendar_days,
        day(last_day(a.month_start_date)) - coalesce(m.down, 0) AS available_days,
        a.active_days / nullif(day(last_day(a.month_start_date)) - coalesce(m.down, 0), 0) AS availability_rate,
        a.on_trip_hours / nullif(a.online_hours, 0) AS occupancy_rate,
        a.gross_revenue / nullif(a.online_hours, 0) AS revenue_per_online_hour
    FROM (
        SELECT CAST(date_trunc('month', shift_date) AS DATE) AS month_start_date, vehicle_id, garage_id,
            count(*) AS active_days, sum(shift_count) AS shift_count, sum(trip_count) AS trip_count,
            sum(online_hours) AS online_hours, sum(on_trip_hours) AS on_trip_hours,
            {_money('gross_revenue')} AS gross_revenue, {_money('paid_miles')} AS paid_miles
        FROM vehicle_daily GROUP BY ALL
    ) a
    LEFT JOIN (
        SELECT vehicle_id, CAST(date_trunc('month', started_date) AS DATE) AS m, sum(down_days) AS down, sum(cost_usd) AS cost
        FROM maintenance_events GROUP BY ALL
    ) m ON a.vehicle_id = m.vehicle_id AND a.month_start_date = m.m
),
vehicle_trips AS (
    SELECT DISTINCT a.vehicle_id, a.trip_key, k.pickup_datetime, k.dropoff_datetime, k.trip_distance,
        k.pickup_location_id, k.dropoff_location_id
    FROM asg a JOIN kept k ON a.trip_key = k.trip_key
)"""

STAGE_SHIFTS_SQL = f"""WITH {FLEET_CTE}
SELECT shift_id, vehicle_id, driver_id, shift_date, shift_start_ts, effective_end_ts, is_unclosed_shift, shift_seconds,
    odometer_miles FROM shifts_s"""

STAGE_STATUS_EVENTS_SQL = f"""WITH {FLEET_CTE} SELECT * FROM events_s"""

STAGE_MAINTENANCE_SQL = """SELECT maintenance_id, vehicle_id, started_date, down_days,
    CAST(started_date + CAST(down_days AS INTEGER) AS DATE) AS ended_date, maintenance_type, cost_usd
FROM maintenance_events"""

STAGE_VEHICLES_SQL = """SELECT vehicle_id, medallion_number, garage_id, fuel_type, in_service_date, retired_date,
    retired_date IS NULL AS is_in_service FROM vehicles"""

STATUS_INTERVALS_SQL = f"WITH {FLEET_CTE} SELECT * FROM intervals"

SHIFT_OCCUPANCY_SQL = f"WITH {FLEET_CTE} SELECT * FROM occupancy"

SHIFT_ECONOMICS_SQL = f"WITH {FLEET_CTE} SELECT * FROM economics"

FCT_SHIFT_SQL = f"WITH {FLEET_CTE} SELECT * EXCLUDE (shift_date) FROM fct_shift"

FCT_STATUS_INTERVAL_SQL = f"WITH {FLEET_CTE} SELECT * EXCLUDE (interval_date) FROM fsi"

FCT_MAINTENANCE_SQL = f"""SELECT m.maintenance_id, m.vehicle_id, v.garage_id, {_date_key('m.started_date')} AS started_date_key,
    m.started_date, CAST(m.started_date + CAST(m.down_days AS INTEGER) AS DATE) AS ended_date, m.down_days,
    m.maintenance_type, m.cost_usd
FROM maintenance_events m LEFT JOIN vehicles v ON m.vehicle_id = v.vehicle_id"""

ASSIGN_TRIPS_TO_SHIFTS_SQL = f"""WITH {FLEET_CTE}
SELECT a.assignment_id, a.trip_key, a.vehicle_id, s.shift_id AS containing_shift_id, s.shift_id = a.shift_id AS is_assigned_shift
FROM asg a JOIN kept k ON a.trip_key = k.trip_key
JOIN shifts_s s ON s.vehicle_id = a.vehicle_id
    AND s.shift_start_ts <= k.pickup_datetime AND k.dropoff_datetime <= s.effective_end_ts"""

DROP_OVERLAPPING_TRIPS_SQL = f"""WITH {FLEET_CTE}
SELECT vehicle_id, trip_key, pickup_datetime, dropoff_datetime FROM (
    SELECT *, lag(dropoff_datetime) OVER (PARTITION BY vehicle_id ORDER BY pickup_datetime, trip_key) AS prev_end
    FROM vehicle_trips
) WHERE prev_end IS NULL OR NOT (pickup_datetime < prev_end)"""

_SESSIONS = """sessions AS (
    SELECT vehicle_id, trip_key, pickup_datetime, dropoff_datetime, trip_distance,
        CAST(sum(opens) OVER (PARTITION BY vehicle_id ORDER BY pickup_datetime, trip_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_seq
    FROM (
        SELECT *, CASE WHEN prev_end IS NULL OR date_diff('second', prev_end, pickup_datetime) > 18000 THEN 1 ELSE 0 END AS opens
        FROM (
            SELECT *, lag(dropoff_datetime) OVER (PARTITION BY vehicle_id ORDER BY pickup_datetime, trip_key) AS prev_end
            FROM vehicle_trips
        )
    )
)"""

VEHICLE_TRIP_SESSIONS_SQL = f"WITH {FLEET_CTE}, {_SESSIONS} SELECT vehicle_id, trip_key, session_seq FROM sessions"

SESSION_SUMMARY_SQL = f"""WITH {FLEET_CTE}, {_SESSIONS}
SELECT printf('%d-%04d', vehicle_id, session_seq) AS session_id, vehicle_id,
    session_seq, min(pickup_datetime) - INTERVAL 15 MINUTE AS session_start_ts,
    max(dropoff_datetime) + INTERVAL 10 MINUTE AS session_end_ts, count(*) AS trip_count,
    {_money('trip_distance')} AS total_miles
FROM sessions GROUP BY vehicle_id, session_seq"""

DERIVE_STATUS_EVENTS_SQL = f"""WITH {FLEET_CTE}, st AS (
    SELECT a.shift_id, k.trip_key, k.pickup_datetime, k.dropoff_datetime, k.pickup_location_id, k.dropoff_location_id,
        row_number() OVER (PARTITION BY a.shift_id ORDER BY k.pickup_datetime, k.trip_key) AS trip_no,
        lead(k.pickup_datetime) OVER (PARTITION BY a.shift_id ORDER BY k.pickup_datetime, k.trip_key) AS next_pickup
    FROM asg a JOIN kept k ON a.trip_key = k.trip_key JOIN shifts_s s ON a.shift_id = s.shift_id
), ev AS (
    SELECT shift_id, pickup_datetime - INTERVAL 3 MINUTE AS event_ts, 'DISPATCHED' AS status_code, pickup_location_id AS zone_id, 2 AS rk, trip_no FROM st
    UNION ALL SELECT shift_id, pickup_datetime, 'ON_TRIP', pickup_location_id, 3, trip_no FROM st
    UNION ALL SELECT shift_id, dropoff_datetime, 'AVAILABLE', dropoff_location_id, 4, trip_no FROM st
    UNION ALL SELECT shift_id, dropoff_datetime + INTERVAL 1 MINUTE, 'BREAK', dropoff_location_id, 5, trip_no FROM st
        WHERE next_pickup IS NOT NULL AND date_diff('second', dropoff_datetime, next_pickup) > 1500
    UNION ALL SELECT shift_id, shift_start_ts, 'LOGIN', NULL, 0, 0 FROM shifts_s
    UNION ALL SELECT shift_id, shift_start_ts + INTERVAL 1 MINUTE, 'AVAILABLE', NULL, 1, 0 FROM shifts_s
    UNION ALL SELECT shift_id, shift_end_ts, 'LOGOUT', NULL, 6, 0 FROM shifts_s WHERE shift_end_ts IS NOT NULL
)
SELECT shift_id, CAST(row_number() OVER (PARTITION BY shift_id ORDER BY event_ts, rk, trip_no) AS INTEGER) AS event_seq,
    event_ts, status_code, CAST(zone_id AS INTEGER) AS zone_id
FROM ev"""

AGG_DRIVER_DAILY_SQL = f"WITH {FLEET_CTE} SELECT * FROM driver_daily"

AGG_DRIVER_MONTHLY_SQL = f"""WITH {FLEET_CTE}
SELECT *, on_trip_hours / nullif(online_hours, 0) AS occupancy_rate,
    gross_revenue / nullif(online_hours, 0) AS revenue_per_online_hour,
    trip_count / nullif(online_hours, 0) AS trips_per_online_hour, total_margin / nullif(gross_revenue, 0) AS margin_rate
FROM driver_monthly"""

DRIVER_WEEKLY_SQL = f"""WITH {FLEET_CTE}
SELECT week_start_date, driver_id, active_days, shift_count, trip_count, online_hours, on_trip_hours, gross_revenue,
    total_cost, total_margin, on_trip_hours / nullif(online_hours, 0) AS occupancy_rate,
    gross_revenue / nullif(online_hours, 0) AS revenue_per_online_hour
FROM (
    SELECT CAST(shift_date - CAST((dayofweek(shift_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start_date, driver_id,
        count(*) AS active_days, sum(shift_count) AS shift_count, sum(trip_count) AS trip_count,
        sum(online_hours) AS online_hours, sum(on_trip_hours) AS on_trip_hours, {_money('gross_revenue')} AS gross_revenue,
        sum(total_cost) AS total_cost, sum(total_margin) AS total_margin
    FROM driver_daily GROUP BY ALL
)"""

_RANKS = """CAST(rank() OVER ({p} ORDER BY revenue_per_online_hour DESC NULLS LAST) AS INTEGER) AS fleet_rank,
    CAST(rank() OVER ({pg} ORDER BY revenue_per_online_hour DESC NULLS LAST) AS INTEGER) AS garage_rank,
    CAST(ntile(4) OVER ({p} ORDER BY revenue_per_online_hour ASC NULLS LAST, {id}) AS INTEGER) AS revenue_quartile,
    percent_rank() OVER ({p} ORDER BY occupancy_rate ASC NULLS LAST) AS occupancy_percentile"""

MART_DRIVER_SCORECARD_SQL = f"""WITH {FLEET_CTE}, totals AS (
    SELECT driver_id, garage_id, sum(online_hours) AS online_hours, {_money('gross_revenue')} AS gross_revenue,
        sum(trip_count) AS trip_count, sum(on_trip_hours) AS on_trip_hours, {_money('tip_revenue')} AS tip_revenue
    FROM driver_monthly GROUP BY driver_id, driver_ref, engagement_type, garage_id
), ratios AS (
    SELECT *, on_trip_hours / nullif(online_hours, 0) AS occupancy_rate,
        gross_revenue / nullif(online_hours, 0) AS revenue_per_online_hour,
        gross_revenue / nullif(trip_count, 0) AS revenue_per_trip,
        trip_count / nullif(online_hours, 0) AS trips_per_online_hour, tip_revenue / nullif(gross_revenue, 0) AS tip_share,
        online_hours < 40 AS is_below_ranking_floor
    FROM totals
)
SELECT driver_id, garage_id, online_hours, gross_revenue, trip_count, occupancy_rate, revenue_per_online_hour,
    revenue_per_trip, trips_per_online_hour, tip_share, is_below_ranking_floor,
    {_RANKS.format(p="", pg="PARTITION BY garage_id", id="driver_id")}
FROM ratios"""

AGG_VEHICLE_DAILY_SQL = f"WITH {FLEET_CTE} SELECT * FROM vehicle_daily"

GARAGE_DAILY_SQL = f"""WITH {FLEET_CTE}
SELECT shift_date, garage_id, count(DISTINCT vehicle_id) AS active_vehicles, sum(shift_count) AS shift_count,
    sum(trip_count) AS trip_count, sum(online_hours) AS online_hours, sum(on_trip_hours) AS on_trip_hours,
    {_money('gross_revenue')} AS gross_revenue, sum(on_trip_hours) / nullif(sum(online_hours), 0) AS occupancy_rate,
    {_money('gross_revenue')} / nullif(sum(online_hours), 0) AS revenue_per_online_hour
FROM vehicle_daily GROUP BY ALL"""

AGG_VEHICLE_MONTHLY_SQL = f"WITH {FLEET_CTE} SELECT * FROM vehicle_monthly"

AGG_GARAGE_MONTHLY_SQL = f"""WITH {FLEET_CTE}
SELECT month_start_date, garage_id, count(DISTINCT vehicle_id) AS active_vehicles, sum(shift_count) AS shift_count,
    sum(trip_count) AS trip_count, sum(online_hours) AS online_hours, sum(on_trip_hours) AS on_trip_hours,
    {_money('gross_revenue')} AS gross_revenue, sum(down_days) AS down_days, {_money('maintenance_cost')} AS maintenance_cost,
    sum(on_trip_hours) / nullif(sum(online_hours), 0) AS occupancy_rate,
    {_money('gross_revenue')} / nullif(sum(online_hours), 0) AS revenue_per_online_hour
FROM vehicle_monthly GROUP BY ALL"""

MART_VEHICLE_UTILISATION_SQL = f"""WITH {FLEET_CTE}
SELECT m.vehicle_id, v.medallion_number, v.make || ' ' || v.model AS make_model, v.fuel_type, v.garage_id,
    sum(m.active_days) AS active_days, sum(m.trip_count) AS trip_count, sum(m.online_hours) AS online_hours,
    {_money('m.gross_revenue')} AS gross_revenue, sum(m.down_days) AS down_days,
    {_money('m.maintenance_cost')} AS maintenance_cost,
    sum(m.on_trip_hours) / nullif(sum(m.online_hours), 0) AS occupancy_rate,
    sum(m.active_days) / nullif(sum(m.available_days), 0) AS availability_rate,
    {_money('m.gross_revenue')} / nullif(sum(m.online_hours), 0) AS revenue_per_online_hour,
    CAST(sum(CAST(m.gross_revenue AS DECIMAL(18, 2))) - sum(CAST(m.maintenance_cost AS DECIMAL(18, 2))) AS DOUBLE)
        / nullif(sum(m.active_days), 0) AS net_revenue_per_active_day
FROM vehicle_monthly m JOIN vehicles v ON m.vehicle_id = v.vehicle_id
GROUP BY m.vehicle_id, v.medallion_number, v.make, v.model, v.fuel_type, v.garage_id"""

VEHICLE_MONTHLY_SCORECARD_SQL = f"""WITH {FLEET_CTE}
SELECT month_start_date, vehicle_id, garage_id, online_hours, gross_revenue, occupancy_rate, revenue_per_online_hour,
    {_RANKS.format(p="PARTITION BY month_start_date", pg="PARTITION BY month_start_date, garage_id", id="vehicle_id")}
FROM vehicle_monthly"""

AGG_ZONE_OCCUPANCY_HOURLY_SQL = f"WITH {FLEET_CTE} SELECT * FROM zone_hourly"

_IN_WINDOW_DATE = "interval_date >= DATE '2024-01-01' AND interval_date < DATE '2024-07-01'"

AGG_ZONE_MONTHLY_SQL = f"""WITH {FLEET_CTE}, hours AS (
    SELECT CAST(date_trunc('month', interval_date) AS DATE) AS month_start_date, location_id,
        sum(coalesce(total_hours, 0)) AS total_hours, sum(coalesce(on_trip_hours, 0)) AS on_trip_hours,
        sum(coalesce(available_hours, 0)) AS available_hours, sum(coalesce(break_hours, 0)) AS break_hours
    FROM zone_hourly WHERE {_IN_WINDOW_DATE} GROUP BY ALL
), ids AS (
    SELECT CAST(date_trunc('month', f.interval_date) AS DATE) AS month_start_date, c.location_id, c.zone_name,
        c.borough_name, c.is_airport_zone, count(DISTINCT f.driver_id) AS distinct_drivers,
        count(DISTINCT f.vehicle_id) AS distinct_vehicles
    FROM fsi f JOIN cur_zone c ON f.zone_key = c.zone_key
    WHERE f.{_IN_WINDOW_DATE} GROUP BY ALL
)
SELECT h.month_start_date, h.location_id, i.zone_name, i.borough_name, i.is_airport_zone, h.total_hours, h.on_trip_hours,
    h.available_hours, h.break_hours, h.total_hours - h.on_trip_hours - h.available_hours - h.break_hours AS other_hours,
    i.distinct_drivers, i.distinct_vehicles, h.on_trip_hours / nullif(h.total_hours, 0) AS zone_utilization_rate
FROM hours h JOIN ids i ON h.month_start_date = i.month_start_date AND h.location_id = i.location_id"""

# Zone occupancy by clock hour, each status interval split across the hours it spans.
ZONE_HOUR_SPLIT_OCCUPANCY_SQL = f"""WITH {FLEET_CTE}, zi AS (
    SELECT i.driver_id, i.vehicle_id, i.status_code, i.interval_start_ts, i.interval_end_ts, i.interval_seconds,
        c.location_id, c.zone_name, c.borough_name
    FROM intervals i JOIN cur_zone c ON i.zone_id = c.location_id
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', interval_start_ts), date_trunc('hour', interval_end_ts),
        INTERVAL 1 HOUR)) AS hour_ts
    FROM zi WHERE interval_seconds > 0
), split AS (
    SELECT * EXCLUDE (interval_seconds),
        date_diff('second', interval_start_ts, least(interval_end_ts, hour_ts + INTERVAL 1 HOUR))
            - date_diff('second', interval_start_ts, greatest(interval_start_ts, hour_ts)) AS interval_seconds
    FROM hours
), pieces AS (
    SELECT * FROM split WHERE interval_seconds > 0
    UNION ALL BY NAME
    SELECT *, date_trunc('hour', interval_start_ts) AS hour_ts
    FROM zi WHERE NOT coalesce(interval_seconds > 0, false)
), f AS (
    SELECT CAST(hour_ts AS DATE) AS interval_date, CAST(hour(hour_ts) AS INTEGER) AS interval_hour, * FROM pieces
)
SELECT interval_date, interval_hour, location_id, {_DAYPART.format(h='interval_hour')} AS daypart_code,
    zone_name, borough_name, count(*) AS interval_count, count(DISTINCT driver_id) AS distinct_drivers,
    count(DISTINCT vehicle_id) AS distinct_vehicles, sum(interval_seconds) / 3600.0 AS total_hours,
    sum(interval_seconds) FILTER (WHERE status_code = 'ON_TRIP') / 3600.0 AS on_trip_hours,
    sum(interval_seconds) FILTER (WHERE status_code = 'AVAILABLE') / 3600.0 AS available_hours,
    sum(interval_seconds) FILTER (WHERE status_code = 'BREAK') / 3600.0 AS break_hours,
    sum(interval_seconds) FILTER (WHERE status_code = 'ON_TRIP') / nullif(sum(interval_seconds), 0)
        AS zone_occupancy_rate
FROM f GROUP BY ALL"""

VEHICLE_DOWNTIME_DAILY_SQL = """WITH days AS (
    SELECT vehicle_id, CAST(unnest(generate_series(started_date, started_date + CAST(down_days - 1 AS INTEGER),
        INTERVAL 1 DAY)) AS DATE) AS down_date
    FROM maintenance_events WHERE down_days > 0
)
SELECT d.vehicle_id, v.garage_id, d.down_date, CAST(date_trunc('month', d.down_date) AS DATE) AS month_start_date,
    count(*) AS covering_events
FROM days d LEFT JOIN vehicles v ON d.vehicle_id = v.vehicle_id
GROUP BY d.vehicle_id, v.garage_id, d.down_date"""
