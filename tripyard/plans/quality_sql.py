"""Reference SQL (DuckDB dialect) stating what the data tests and profiles return."""

from tripyard.plans.fleet_sql import FLEET_CTE
from tripyard.plans.trips_sql import KEPT_TRIPS_CTE, TRIP_WIDE_CTE
from tripyard.sources.schemas import YELLOW_TRIPS

CHECK_UNIQUE_SQL = """
SELECT 'trip_assignments' AS table_name, 'assignment_id' AS column_name, assignment_id AS value, count(*) AS occurrences
FROM trip_assignments WHERE assignment_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'status_events', 'event_id', event_id, count(*) FROM status_events WHERE event_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'leases', 'driver_id', CAST(driver_id AS VARCHAR), count(*) FROM leases WHERE driver_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = """
SELECT 'shifts' AS table_name, 'shift_end_ts' AS column_name, shift_id AS row_key FROM shifts WHERE shift_end_ts IS NULL
UNION ALL
SELECT 'shifts', 'odometer_end', shift_id FROM shifts WHERE odometer_end IS NULL
UNION ALL
SELECT 'status_events', 'zone_id', event_id FROM status_events WHERE status_code IN ('ON_TRIP', 'DISPATCHED') AND zone_id IS NULL"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'yellow_trips' AS table_name, 'ratecodeid' AS column_name, CAST(ratecodeid AS VARCHAR) AS value, count(*) AS occurrences
FROM yellow_trips WHERE ratecodeid IS NOT NULL AND ratecodeid NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 3
UNION ALL
SELECT 'green_trips', 'ratecodeid', CAST(ratecodeid AS VARCHAR), count(*)
FROM green_trips WHERE ratecodeid IS NOT NULL AND ratecodeid NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 3
UNION ALL
SELECT 'status_events', 'status_code', status_code, count(*) FROM status_events
WHERE status_code IS NOT NULL AND status_code NOT IN ('LOGIN', 'AVAILABLE', 'DISPATCHED', 'ON_TRIP', 'BREAK', 'LOGOUT') GROUP BY 3
UNION ALL
SELECT 'drivers', 'engagement_type', engagement_type, count(*) FROM drivers
WHERE engagement_type IS NOT NULL AND engagement_type NOT IN ('owner_operator', 'lease_daily', 'lease_weekly') GROUP BY 3"""

CHECK_RELATIONSHIPS_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT 'status_events' AS child_table, 'shift_id' AS child_column, shift_id AS value, count(*) AS child_rows
FROM status_events WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts WHERE shift_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'trip_assignments', 'trip_key', trip_key, count(*) FROM trip_assignments
WHERE trip_key IS NOT NULL AND trip_key NOT IN (SELECT trip_key FROM kept) GROUP BY 3
UNION ALL
SELECT 'trip_assignments', 'shift_id', shift_id, count(*) FROM trip_assignments
WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts WHERE shift_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'shifts', 'vehicle_id', CAST(vehicle_id AS VARCHAR), count(*) FROM shifts
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'shifts', 'driver_id', CAST(driver_id AS VARCHAR), count(*) FROM shifts
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'leases', 'driver_id', CAST(driver_id AS VARCHAR), count(*) FROM leases
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) GROUP BY 3"""

CHECK_UNIQUE_COMBINATION_SQL = """SELECT obs_date, borough_name, count(*) AS occurrences FROM weather_daily
GROUP BY obs_date, borough_name HAVING count(*) > 1"""

CHECK_FRESHNESS_SQL = """SELECT table_name, max_loaded_at, age_hours,
    CASE WHEN age_hours > 72 THEN 'error' WHEN age_hours > 36 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'yellow_trips' AS table_name, max(_loaded_at) AS max_loaded_at,
        date_diff('second', max(_loaded_at), TIMESTAMP '2024-08-06 00:00:00') / 3600.0 AS age_hours FROM yellow_trips
    UNION ALL
    SELECT 'green_trips', max(_loaded_at), date_diff('second', max(_loaded_at), TIMESTAMP '2024-08-06 00:00:00') / 3600.0
    FROM green_trips
)"""

CHECK_ROW_COUNT_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT (SELECT count(*) FROM kept) AS source_rows, (SELECT count(*) FROM wide) AS target_rows,
    (SELECT count(*) FROM kept) = (SELECT count(*) FROM wide) AS passes"""

CHECK_SCD2_OVERLAP_SQL = """SELECT location_id, valid_from_date, valid_to_date, next_valid_from_date FROM (
    SELECT *, lead(valid_from_date) OVER (PARTITION BY location_id ORDER BY valid_from_date) AS next_valid_from_date
    FROM (SELECT DISTINCT location_id, valid_from_date, valid_to_date FROM zone_versions)
) WHERE valid_to_date > next_valid_from_date"""

CHECK_TIME_BUDGET_SQL = f"""WITH {FLEET_CTE}
SELECT shift_id, on_trip_seconds + available_seconds + break_seconds - online_seconds AS excess_seconds
FROM occupancy WHERE on_trip_seconds + available_seconds + break_seconds - online_seconds > 60"""

CHECK_VIOLATION_LIMIT_SQL = f"""WITH {FLEET_CTE}
SELECT count(*) FILTER (WHERE is_negative_interval) AS violation_count, CAST(5000 AS BIGINT) AS violation_limit,
    count(*) FILTER (WHERE is_negative_interval) <= 5000 AS passes
FROM intervals"""

CHECK_FORBIDDEN_ROWS_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, CASE WHEN service_type = 'green' THEN NULL ELSE airport_fee END AS airport_fee FROM staged
WHERE service_type = 'green' AND (CASE WHEN service_type = 'green' THEN NULL ELSE airport_fee END) IS NOT NULL"""

JOIN_EVIDENCE_SQL = f"""WITH {KEPT_TRIPS_CTE},
l AS (SELECT pickup_location_id AS k, count(*) AS n FROM kept GROUP BY 1),
r AS (SELECT location_id AS k, count(*) AS n FROM zone_versions GROUP BY 1),
lr AS (SELECT l.k, l.n AS ln, r.n AS rn FROM l JOIN r ON l.k = r.k)
SELECT (SELECT sum(n) FROM l) AS left_rows,
    coalesce((SELECT sum(n) FROM l WHERE k IS NULL), 0) AS left_null_keys,
    (SELECT count(k) FROM l) AS left_distinct_keys,
    coalesce((SELECT sum(ln * rn) FROM lr), 0) AS joined_rows,
    coalesce((SELECT sum(ln) FROM lr), 0) AS matched_rows,
    (SELECT sum(n) FROM l) - coalesce((SELECT sum(ln) FROM lr), 0) AS unmatched_rows,
    (SELECT count(*) FROM lr) AS distinct_keys_after_join,
    (SELECT max(n) FROM r) AS max_right_group,
    (SELECT sum(n) FROM r) AS right_rows,
    (SELECT count(k) FROM r) AS right_distinct_keys,
    coalesce((SELECT sum(ln * rn) FROM lr), 0) / (SELECT sum(n) FROM l) AS fan_out,
    ((SELECT sum(n) FROM l) - coalesce((SELECT sum(ln) FROM lr), 0)) / (SELECT sum(n) FROM l) AS unmatched_rate"""


def _duck_text(name: str, dtype: str) -> str:
    if dtype == "double":
        return f"printf('%.2f', {name})"
    if dtype == "timestamp_ntz":
        return f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({name} AS VARCHAR)"


_PROFILE_PARTS = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
    f"count(*) - count({f.name}) AS null_count, 100.0 * (count(*) - count({f.name})) / count(*) AS null_pct, "
    f"count(DISTINCT {f.name}) AS distinct_count, {_duck_text(f'min({f.name})', f.dataType.simpleString())} AS min_value, "
    f"{_duck_text(f'max({f.name})', f.dataType.simpleString())} AS max_value FROM yellow_trips"
    for f in YELLOW_TRIPS.fields
)
PROFILE_COLUMNS_SQL = _PROFILE_PARTS

_TOP_PARTS = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {_duck_text(f.name, f.dataType.simpleString())} AS value_text, count(*) AS value_count "
    f"FROM yellow_trips GROUP BY 2"
    for f in YELLOW_TRIPS.fields if f.dataType.simpleString() not in ("timestamp_ntz", "date")
)
TOP_VALUES_SQL = f"""WITH counts AS ({_TOP_PARTS}),
varied AS (SELECT * FROM counts WHERE column_name IN (SELECT column_name FROM counts GROUP BY 1 HAVING count(*) > 1)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value_text ASC NULLS FIRST) AS r
    FROM varied
)
SELECT column_name, CAST(r AS INTEGER) AS value_rank, value_text, value_count,
    value_count / (SELECT count(*) FROM yellow_trips) AS share
FROM ranked WHERE r <= 10"""
