"""Declared schemas of the raw source tables.

Sources are read with these schemas, never inferred, so that a file whose
columns drift from the contract is rejected at landing instead of silently
changing downstream types.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_TRIP_COMMON_AMOUNTS = (
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
)

YELLOW_TRIPS = _struct(
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
    *_TRIP_COMMON_AMOUNTS,
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("_load_id", T.StringType()),
    ("_source_file", T.StringType()),
    ("_loaded_at", TS),
)

GREEN_TRIPS = _struct(
    ("vendorid", T.IntegerType()),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
    *_TRIP_COMMON_AMOUNTS,
    ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("trip_type", T.LongType()),
    ("_load_id", T.StringType()),
    ("_source_file", T.StringType()),
    ("_loaded_at", TS),
)

ZONE_VERSIONS = _struct(
    ("location_id", T.IntegerType()),
    ("borough_name", T.StringType()),
    ("zone_label", T.StringType()),
    ("service_zone", T.StringType()),
    ("centroid_lat", T.DoubleType()),
    ("centroid_lon", T.DoubleType()),
    ("area_sq_mi", T.DoubleType()),
    ("resident_population", T.LongType()),
    ("is_airport_zone", T.BooleanType()),
    ("is_congestion_zone", T.BooleanType()),
    ("zone_class", T.StringType()),
    ("demand_tier", T.StringType()),
    ("valid_from_date", T.DateType()),
    ("valid_to_date", T.DateType()),
    ("source_version", T.IntegerType()),
    ("_load_id", T.StringType()),
    ("_loaded_at", TS),
)

PAYMENT_METHODS = _struct(
    ("payment_type_code", T.IntegerType()),
    ("payment_method_name", T.StringType()),
    ("settlement_class", T.StringType()),
    ("tip_is_captured", T.BooleanType()),
    ("settlement_days", T.IntegerType()),
    ("processor_fee_pct", T.DecimalType(5, 4)),
    ("counts_as_revenue", T.BooleanType()),
)

WEATHER_DAILY = _struct(
    ("observation_id", T.StringType()),
    ("obs_date", T.DateType()),
    ("borough_name", T.StringType()),
    ("temp_avg_f", T.DoubleType()),
    ("precip_inches", T.DoubleType()),
    ("snow_inches", T.DoubleType()),
    ("wind_mph", T.DoubleType()),
)

VEHICLES = _struct(
    ("vehicle_id", T.LongType()),
    ("medallion_number", T.StringType()),
    ("vin", T.StringType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("model_year", T.IntegerType()),
    ("fuel_type", T.StringType()),
    ("wheelchair_accessible", T.BooleanType()),
    ("garage_id", T.IntegerType()),
    ("in_service_date", T.DateType()),
    ("retired_date", T.DateType()),
)

DRIVERS = _struct(
    ("driver_id", T.LongType()),
    ("hack_licence_no", T.StringType()),
    ("driver_ref", T.StringType()),
    ("engagement_type", T.StringType()),
    ("home_garage_id", T.IntegerType()),
    ("hire_date", T.DateType()),
    ("termination_date", T.DateType()),
    ("is_wav_certified", T.BooleanType()),
    ("driver_status", T.StringType()),
)

LEASES = _struct(
    ("lease_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("primary_vehicle_id", T.LongType()),
    ("lease_type", T.StringType()),
    ("lease_rate", T.DecimalType(10, 2)),
    ("revenue_share_pct", T.DecimalType(5, 4)),
    ("lease_start_date", T.DateType()),
    ("lease_end_date", T.DateType()),
)

SHIFTS = _struct(
    ("shift_id", T.StringType()),
    ("vehicle_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("shift_start_ts", TS),
    ("shift_end_ts", TS),
    ("derived_end_ts", TS),
    ("reported_trip_count", T.LongType()),
    ("odometer_start", T.DoubleType()),
    ("odometer_end", T.DoubleType()),
    ("telematics_source", T.StringType()),
)

VENDOR_MASTER = _struct(
    ("vendor_id", T.IntegerType()),
    ("vendor_legal_name", T.StringType()),
    ("vendor_short_code", T.StringType()),
    ("contract_tier", T.StringType()),
    ("valid_from_date", T.DateType()),
    ("valid_to_date", T.DateType()),
    ("source_version", T.IntegerType()),
    ("is_approved", T.BooleanType()),
)

FARE_REGIME_MASTER = _struct(
    ("regime_code", T.StringType()),
    ("fare_component", T.StringType()),
    ("rate_amount", T.DecimalType(10, 2)),
    ("applies_to_fleet", T.StringType()),
    ("valid_from_date", T.DateType()),
    ("valid_to_date", T.DateType()),
)

ZONE_POI = _struct(
    ("poi_id", T.StringType()),
    ("location_id", T.IntegerType()),
    ("poi_category", T.StringType()),
    ("poi_category_name", T.StringType()),
    ("poi_name", T.StringType()),
    ("demand_weight", T.IntegerType()),
)

CALENDAR_MASTER = _struct(
    ("calendar_date", T.DateType()),
    ("holiday_name", T.StringType()),
    ("holiday_class", T.StringType()),
    ("is_holiday", T.BooleanType()),
    ("is_school_term", T.BooleanType()),
)

TRIP_ASSIGNMENTS = _struct(
    ("assignment_id", T.StringType()),
    ("trip_key", T.StringType()),
    ("shift_id", T.StringType()),
    ("driver_id", T.LongType()),
    ("vehicle_id", T.LongType()),
    ("assigned_ts", TS),
    ("assignment_method", T.StringType()),
)

STATUS_EVENTS = _struct(
    ("event_id", T.StringType()),
    ("shift_id", T.StringType()),
    ("driver_id", T.LongType()),
    ("vehicle_id", T.LongType()),
    ("event_ts", TS),
    ("status_code", T.StringType()),
    ("zone_id", T.IntegerType()),
    ("received_ts", TS),
    ("source_system", T.StringType()),
)

MAINTENANCE_EVENTS = _struct(
    ("maintenance_id", T.StringType()),
    ("vehicle_id", T.LongType()),
    ("started_date", T.DateType()),
    ("down_days", T.IntegerType()),
    ("maintenance_type", T.StringType()),
    ("cost_usd", T.DecimalType(10, 2)),
)

SOURCE_SCHEMAS = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "zone_versions": ZONE_VERSIONS,
    "payment_methods": PAYMENT_METHODS,
    "weather_daily": WEATHER_DAILY,
    "zone_poi": ZONE_POI,
    "vendor_master": VENDOR_MASTER,
    "fare_regime_master": FARE_REGIME_MASTER,
    "calendar_master": CALENDAR_MASTER,
    "vehicles": VEHICLES,
    "drivers": DRIVERS,
    "leases": LEASES,
    "shifts": SHIFTS,
    "trip_assignments": TRIP_ASSIGNMENTS,
    "status_events": STATUS_EVENTS,
    "maintenance_events": MAINTENANCE_EVENTS,
}

# Tables that grow with the data volume; the others are reference data of a
# bounded size (a few hundred rows) and may be broadcast.
GROWING_TABLES = frozenset({
    "yellow_trips", "green_trips", "vehicles", "drivers", "leases", "shifts",
    "trip_assignments", "status_events", "maintenance_events",
})
