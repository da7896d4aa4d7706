"""Reference SQL for the demand reports that meet points of interest, holidays and empty moves."""

from tripyard.plans.trips_sql import KEPT_TRIPS_CTE

_BILLABLE = f"""WITH {KEPT_TRIPS_CTE.strip()},
billable AS (
    SELECT * FROM kept WHERE total_amount > 0
      AND pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01'
)"""

POI_CATEGORY_DEMAND_SQL = f"""{_BILLABLE},
share AS (
    SELECT location_id, poi_category, demand_weight * 1.0 / total AS f
    FROM (SELECT *, sum(demand_weight) OVER (PARTITION BY location_id) AS total FROM zone_poi) WHERE total > 0
)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, poi_category,
       sum(coalesce(f, 1.0)) AS allocated_trips, sum(total_amount * coalesce(f, 1.0)) AS allocated_revenue
FROM billable LEFT JOIN share ON location_id = pickup_location_id GROUP BY 1, 2"""

EMPTY_CAR_MOVES_SQL = f"""WITH {KEPT_TRIPS_CTE.strip()},
legs AS (
    SELECT shift_id, dropoff_datetime AS left_at, dropoff_location_id AS from_location_id,
           lead(pickup_datetime) OVER w AS next_at, lead(pickup_location_id) OVER w AS to_location_id
    FROM (SELECT DISTINCT shift_id, trip_key FROM trip_assignments) JOIN kept USING (trip_key)
    WINDOW w AS (PARTITION BY shift_id ORDER BY pickup_datetime, dropoff_datetime, trip_key)
)
SELECT from_location_id, to_location_id, count(*) AS move_count,
       sum(date_diff('second', left_at, next_at)) / 60.0 AS idle_minutes,
       median(date_diff('second', left_at, next_at)) / 60.0 AS median_idle_minutes
FROM legs WHERE next_at >= left_at GROUP BY 1, 2"""

HOLIDAY_DEMAND_SQL = f"""{_BILLABLE},
zoned AS (
    SELECT CAST(b.pickup_datetime AS DATE) AS day, b.total_amount, arg_max(z.borough_name, z.valid_from_date) AS borough_name
    FROM billable b JOIN zone_versions z ON z.location_id = b.pickup_location_id
      AND CAST(b.pickup_datetime AS DATE) >= z.valid_from_date AND CAST(b.pickup_datetime AS DATE) < z.valid_to_date
    GROUP BY b.trip_key, b.pickup_datetime, b.total_amount
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
holidays AS (SELECT day, holiday_name FROM days JOIN calendar_master ON calendar_date = day WHERE is_holiday),
ordinary AS (
    SELECT h.day AS holiday, d.day FROM holidays h JOIN days d ON dayofweek(d.day) = dayofweek(h.day)
    WHERE d.day NOT IN (SELECT day FROM holidays)
),
grid AS (
    SELECT h.day, h.holiday_name, b.borough_name,
           (SELECT count(*) FROM zoned z WHERE z.day = h.day AND z.borough_name = b.borough_name) AS n,
           (SELECT coalesce(sum(total_amount), 0) FROM zoned z WHERE z.day = h.day AND z.borough_name = b.borough_name) AS r,
           (SELECT count(*) FROM ordinary o WHERE o.holiday = h.day) AS n_days,
           (SELECT count(*) FROM zoned z JOIN ordinary o ON o.day = z.day WHERE o.holiday = h.day AND z.borough_name = b.borough_name) AS on_n,
           (SELECT coalesce(sum(total_amount), 0) FROM zoned z JOIN ordinary o ON o.day = z.day
            WHERE o.holiday = h.day AND z.borough_name = b.borough_name) AS on_r
    FROM holidays h, (SELECT DISTINCT borough_name FROM zoned) b
)
SELECT day AS holiday_date, borough_name, holiday_name, n AS trip_count, r AS total_revenue,
       on_n / nullif(n_days, 0) AS ordinary_trips, on_r / nullif(n_days, 0) AS ordinary_revenue,
       n / nullif(on_n / nullif(n_days, 0), 0) AS trip_ratio
FROM grid"""
