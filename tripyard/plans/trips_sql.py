"""Reference SQL (DuckDB dialect) stating what the trip models return.

Each constant is a complete statement over the raw tables registered as views
under their own names.  They are written independently of the Spark plans
(window functions where the plans aggregate, direct range joins where the
plans use precomputed segments) so that agreement is evidence of correctness.
"""

_N = "'\\N'"


def _txt(expr: str) -> str:
    return f"coalesce({expr}, {_N})"


_KEY = "md5(concat_ws('|', " + ", ".join([
    "service_type",
    _txt("CAST(vendor_id AS VARCHAR)"),
    _txt("strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')"),
    _txt("strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')"),
    _txt("CAST(pickup_location_id AS VARCHAR)"),
    _txt("CAST(dropoff_location_id AS VARCHAR)"),
    _txt("printf('%.2f', trip_distance)"),
    _txt("printf('%.2f', total_amount)"),
]) + "))"

_FEED_COLUMNS = """
    passenger_count, trip_distance, ratecodeid AS rate_code_id, store_and_fwd_flag,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount, _load_id,
    _source_file"""

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "_source_file", "_load_id", "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
    "dropoff_location_id", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "total_amount", "airport_fee", "ehail_fee", "trip_type",
])

CONFORMED_COLUMNS_SQL = """trip_key, service_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
    total_amount, _load_id, _source_file"""

# Raw rows of both feeds under shared names with their natural key.
RAW_TRIPS_CTE = f"""
raw_union AS (
    SELECT 'yellow' AS service_type, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, {_FEED_COLUMNS},
        airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type
    FROM yellow_trips
    UNION ALL
    SELECT 'green', vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, {_FEED_COLUMNS},
        CAST(NULL AS DOUBLE), ehail_fee, trip_type
    FROM green_trips
),
raw_keyed AS (SELECT {_KEY} AS trip_key, * FROM raw_union)"""

# One kept raw row per key (with the feed-only columns).
KEPT_TRIPS_CTE = RAW_TRIPS_CTE + f""",
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_key ORDER BY {_ORDER}) AS rn FROM raw_keyed
    ) WHERE rn = 1
)"""


def _C(e: str) -> str:
    return f"CAST(coalesce({e}, 0) AS DECIMAL(18, 2))"


# Conformed, staged, enriched trips with fares, flags and as-of zones.
TRIP_WIDE_CTE = KEPT_TRIPS_CTE + f""",
staged AS (
    SELECT *,
        CAST(pickup_datetime AS DATE) AS pickup_date,
        CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS trip_seconds,
        CASE WHEN service_type = 'green' THEN 'not_applicable'
             WHEN airport_fee IS NULL THEN 'missing' ELSE 'present' END AS airport_fee_status
    FROM kept
),
staged2 AS (
    SELECT *, trip_distance / nullif(CAST(trip_seconds AS DOUBLE) / 3600.0, 0) AS avg_mph FROM staged
),
zone_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY valid_from_date DESC) AS rn
        FROM zone_versions WHERE valid_to_date = DATE '2099-12-31'
    ) WHERE rn = 1
),
zone_dim AS (
    SELECT DISTINCT md5(CAST(location_id AS VARCHAR) || '|' || strftime(valid_from_date, '%Y-%m-%d')) AS zone_key,
        location_id, zone_label AS zone_name, borough_name, service_zone, zone_class, is_airport_zone,
        borough_name IN ('Unknown', 'N/A') AS is_unknown_borough, valid_from_date, valid_to_date,
        valid_to_date = DATE '2099-12-31' AS is_current_version, source_version AS version_number
    FROM zone_versions
),
fares AS (
    SELECT s.*,
        CAST({_C('extra')} + {_C('mta_tax')} + {_C('improvement_surcharge')} + {_C('congestion_surcharge')} AS DOUBLE)
            AS total_surcharges,
        coalesce(airport_fee, 0.0) AS airport_fee_filled,
        CAST({_C('total_amount')} - {_C('fare_amount')} - {_C('tip_amount')} - {_C('tolls_amount')}
            - ({_C('extra')} + {_C('mta_tax')} + {_C('improvement_surcharge')} + {_C('congestion_surcharge')}) AS DOUBLE)
            AS fare_residual,
        tip_amount / nullif(fare_amount, 0) AS tip_rate_on_fare,
        pm.tip_is_captured, pm.counts_as_revenue, pm.processor_fee_pct, pm.payment_method_name, pm.settlement_class
    FROM staged2 s LEFT JOIN payment_methods pm ON s.payment_type = pm.payment_type_code
),
flags AS (
    SELECT f.*,
        abs(fare_residual) > 0.01 AS has_unexplained_residual,
        CASE WHEN tip_is_captured THEN tip_rate_on_fare END AS measurable_tip_rate,
        total_amount > 0 AS is_billable,
        total_amount < 0 AS is_refund,
        trip_distance = 0 AS is_zero_distance,
        trip_seconds < 30 AS is_implausibly_short,
        coalesce(avg_mph, 0) > 80 AS is_implausibly_fast,
        trip_seconds < 0 AS is_negative_duration,
        passenger_count = 0 AS is_zero_passenger,
        passenger_count IS NULL AS is_missing_passenger_count,
        (passenger_count IS NULL AND congestion_surcharge IS NULL AND store_and_fwd_flag IS NULL) AS is_sparse_vendor_feed,
        pz.borough_name IN ('Unknown', 'N/A') AS is_unresolved_pickup_zone,
        dz.borough_name IN ('Unknown', 'N/A') AS is_unresolved_dropoff_zone,
        rate_code_id = 99 AS is_undocumented_rate_code,
        airport_fee_status = 'missing' AS is_missing_airport_fee
    FROM fares f
    LEFT JOIN zone_current pz ON f.pickup_location_id = pz.location_id
    LEFT JOIN zone_current dz ON f.dropoff_location_id = dz.location_id
),
pick_zone AS (
    SELECT * FROM (
        SELECT t.trip_key, z.zone_key, z.location_id, z.borough_name,
            row_number() OVER (PARTITION BY t.trip_key ORDER BY z.valid_from_date DESC) AS rn
        FROM kept t JOIN zone_dim z ON z.location_id = t.pickup_location_id
            AND z.valid_from_date <= CAST(t.pickup_datetime AS DATE) AND CAST(t.pickup_datetime AS DATE) < z.valid_to_date
    ) WHERE rn = 1
),
drop_zone AS (
    SELECT * FROM (
        SELECT t.trip_key, z.zone_key, z.location_id, z.borough_name,
            row_number() OVER (PARTITION BY t.trip_key ORDER BY z.valid_from_date DESC) AS rn
        FROM kept t JOIN zone_dim z ON z.location_id = t.dropoff_location_id
            AND z.valid_from_date <= CAST(t.pickup_datetime AS DATE) AND CAST(t.pickup_datetime AS DATE) < z.valid_to_date
    ) WHERE rn = 1
),
attribution AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT trip_key, assignment_id, shift_id, driver_id, vehicle_id,
            row_number() OVER (PARTITION BY trip_key ORDER BY assignment_id) AS rn
        FROM trip_assignments
    ) WHERE rn = 1
),
wide AS (
    SELECT fl.*,
        pz.zone_key AS pickup_zone_key, pz.borough_name AS pickup_borough, pz.location_id AS pickup_zone_location_id,
        dz.zone_key AS dropoff_zone_key, dz.borough_name AS dropoff_borough,
        a.shift_id, a.driver_id, a.vehicle_id, a.trip_key IS NOT NULL AS is_fleet_attributed,
        CAST(year(pickup_date) * 10000 + month(pickup_date) * 100 + day(pickup_date) AS INTEGER) AS pickup_date_key,
        CASE WHEN pickup_hour IN (23, 0, 1, 2, 3, 4) THEN 'LATE' WHEN pickup_hour IN (5, 6) THEN 'EARLY'
             WHEN pickup_hour IN (7, 8, 9) THEN 'AMPEAK' WHEN pickup_hour BETWEEN 10 AND 15 THEN 'MID'
             WHEN pickup_hour BETWEEN 16 AND 19 THEN 'PMPEAK' ELSE 'EVE' END AS daypart_code
    FROM flags fl
    LEFT JOIN pick_zone pz ON fl.trip_key = pz.trip_key
    LEFT JOIN drop_zone dz ON fl.trip_key = dz.trip_key
    LEFT JOIN attribution a ON fl.trip_key = a.trip_key
)"""

CONFORM_TRIPS_SQL = f"WITH {KEPT_TRIPS_CTE} SELECT {CONFORMED_COLUMNS_SQL} FROM kept"

TRIP_NATURAL_KEY_SQL = f"WITH {RAW_TRIPS_CTE} SELECT service_type, pickup_datetime, total_amount, _source_file, trip_key FROM raw_keyed"

TRIP_FEED_EXTRAS_SQL = f"WITH {KEPT_TRIPS_CTE} SELECT trip_key, service_type, airport_fee, ehail_fee, trip_type FROM kept"

STAGE_TRIPS_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, service_type, pickup_date, pickup_hour, trip_seconds, avg_mph FROM staged2"""

BILLABLE_TRIPS_IN_WINDOW_SQL = f"""WITH {KEPT_TRIPS_CTE}
SELECT trip_key, service_type, pickup_datetime, payment_type, total_amount FROM kept
WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01' AND total_amount > 0"""

ENRICH_TRIPS_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, service_type, airport_fee, ehail_fee, trip_type, airport_fee_status FROM staged"""

FARE_COMPONENTS_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, total_surcharges, airport_fee_filled AS airport_fee, fare_residual, has_unexplained_residual,
    tip_rate_on_fare, measurable_tip_rate, counts_as_revenue FROM flags"""

TRIP_QUALITY_FLAGS_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, is_billable, is_refund, is_zero_distance, is_implausibly_short, is_implausibly_fast,
    is_negative_duration, is_zero_passenger, is_missing_passenger_count, is_sparse_vendor_feed,
    is_unresolved_pickup_zone, is_unresolved_dropoff_zone, is_undocumented_rate_code, is_missing_airport_fee
FROM flags"""

ZONE_AS_OF_JOIN_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, pickup_date, pickup_location_id, pickup_zone_key, dropoff_location_id, dropoff_zone_key FROM wide"""

TRIP_BAND_JOIN_SQL = f"""WITH {TRIP_WIDE_CTE}, banded AS (
    SELECT trip_key,
        CASE WHEN trip_distance >= 0 AND trip_distance < 1 THEN 1 WHEN trip_distance >= 1 AND trip_distance < 3 THEN 2
             WHEN trip_distance >= 3 AND trip_distance < 6 THEN 3 WHEN trip_distance >= 6 AND trip_distance < 12 THEN 4
             WHEN trip_distance >= 12 AND trip_distance < 20 THEN 5 WHEN trip_distance >= 20 AND trip_distance < 9999 THEN 6
        END AS distance_band_order,
        CASE WHEN trip_seconds / 60.0 >= 0 AND trip_seconds / 60.0 < 5 THEN 1
             WHEN trip_seconds / 60.0 >= 5 AND trip_seconds / 60.0 < 15 THEN 2
             WHEN trip_seconds / 60.0 >= 15 AND trip_seconds / 60.0 < 30 THEN 3
             WHEN trip_seconds / 60.0 >= 30 AND trip_seconds / 60.0 < 60 THEN 4
             WHEN trip_seconds / 60.0 >= 60 AND trip_seconds / 60.0 < 99999 THEN 5
        END AS duration_band_order,
        CASE WHEN total_amount >= 0 AND total_amount < 10 THEN 1 WHEN total_amount >= 10 AND total_amount < 25 THEN 2
             WHEN total_amount >= 25 AND total_amount < 50 THEN 3 WHEN total_amount >= 50 AND total_amount < 80 THEN 4
             WHEN total_amount >= 80 AND total_amount < 999999 THEN 5
        END AS fare_band_order
    FROM staged2
)
SELECT * FROM banded
WHERE distance_band_order IS NOT NULL AND duration_band_order IS NOT NULL AND fare_band_order IS NOT NULL"""

_JUNK_TEXT = ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), {_N})" for c in [
        "is_billable", "is_refund", "is_zero_distance", "is_implausibly_short", "is_implausibly_fast",
        "is_negative_duration", "is_zero_passenger", "is_missing_passenger_count", "is_sparse_vendor_feed",
        "is_unresolved_pickup_zone", "is_undocumented_rate_code", "is_missing_airport_fee",
    ]
)
TRIP_QUALITY_KEY_SQL = f"md5(concat_ws('|', {_JUNK_TEXT}))"

FCT_TRIP_SQL = f"""WITH {TRIP_WIDE_CTE}
SELECT trip_key, service_type, pickup_datetime, pickup_date_key, daypart_code, pickup_zone_key, dropoff_zone_key,
    payment_type, rate_code_id, {TRIP_QUALITY_KEY_SQL} AS trip_quality_key, shift_id, driver_id, vehicle_id,
    is_fleet_attributed, trip_distance, trip_seconds, fare_amount, tip_amount, total_surcharges,
    airport_fee_filled AS airport_fee, total_amount, fare_residual, measurable_tip_rate, is_billable
FROM wide"""

FLEET_TRIP_SAMPLE_SQL = f"""WITH {TRIP_WIDE_CTE}, h AS (
    SELECT trip_key, CAST(('0x' || substr(md5('fleet|' || trip_key), 1, 15)) AS BIGINT) AS hash_value FROM staged2
    WHERE service_type = 'yellow' AND trip_seconds > 0 AND trip_seconds < 21600
        AND pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01'
)
SELECT trip_key, hash_value, CAST((hash_value // 100) % 420 AS INTEGER) AS bucket FROM h WHERE hash_value % 100 < 6"""
