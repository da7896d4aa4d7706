"""Build small source tables for tests.  All rows here are made up for the tests.

``write_tables`` writes each table with its declared schema into a folder
laid out like a real data folder, so the jobs can be run over it unchanged.
Unspecified columns take plain defaults.
"""

from __future__ import annotations

import datetime as dt
import decimal

from tripyard.sources.schemas import SOURCE_SCHEMAS

D = decimal.Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


DEFAULTS = {
    "yellow_trips": dict(
        vendorid=1, tpep_pickup_datetime=ts("2024-03-05 10:00:00"), tpep_dropoff_datetime=ts("2024-03-05 10:15:00"),
        passenger_count=1, trip_distance=2.0, ratecodeid=1, store_and_fwd_flag="N", pulocationid=10, dolocationid=20,
        payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0,
        improvement_surcharge=1.0, total_amount=13.5, congestion_surcharge=0.0, airport_fee=0.0,
        _load_id="ld-1", _source_file="yellow_tripdata_2024-03.parquet", _loaded_at=ts("2024-04-02 03:00:00"),
    ),
    "green_trips": dict(
        vendorid=2, lpep_pickup_datetime=ts("2024-03-05 11:00:00"), lpep_dropoff_datetime=ts("2024-03-05 11:20:00"),
        passenger_count=1, trip_distance=3.0, ratecodeid=1, store_and_fwd_flag="N", pulocationid=10, dolocationid=20,
        payment_type=2, fare_amount=15.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0, ehail_fee=None,
        improvement_surcharge=1.0, total_amount=16.5, congestion_surcharge=0.0, trip_type=1,
        _load_id="ld-g1", _source_file="green_tripdata_2024-03.parquet", _loaded_at=ts("2024-04-02 03:00:00"),
    ),
    "zone_versions": dict(
        location_id=10, borough_name="Eastside", zone_label="Zone Ten", service_zone="Boro", centroid_lat=None,
        centroid_lon=None, area_sq_mi=None, resident_population=None, is_airport_zone=False, is_congestion_zone=False,
        zone_class="urban", demand_tier="mid", valid_from_date=day("2015-01-01"), valid_to_date=day("2099-12-31"),
        source_version=1, _load_id="zv", _loaded_at=ts("2024-01-01 00:00:00"),
    ),
    "payment_methods": dict(
        payment_type_code=1, payment_method_name="Card", settlement_class="electronic", tip_is_captured=True,
        settlement_days=2, processor_fee_pct=D("0.0290"), counts_as_revenue=True,
    ),
    "weather_daily": dict(
        observation_id="W1", obs_date=day("2024-03-05"), borough_name="Eastside", temp_avg_f=50.0,
        precip_inches=0.0, snow_inches=0.0, wind_mph=None,
    ),
    "vehicles": dict(
        vehicle_id=1, medallion_number="M1", vin="V1", make="Make", model="Model", model_year=2020,
        fuel_type="hybrid", wheelchair_accessible=False, garage_id=1, in_service_date=day("2020-01-01"),
        retired_date=None,
    ),
    "drivers": dict(
        driver_id=100, hack_licence_no="H1", driver_ref="D-100", engagement_type="lease_daily", home_garage_id=1,
        hire_date=day("2020-01-01"), termination_date=None, is_wav_certified=False, driver_status="active",
    ),
    "leases": dict(
        lease_id=1, driver_id=100, primary_vehicle_id=1, lease_type="lease_daily", lease_rate=D("120.00"),
        revenue_share_pct=D("0.0000"), lease_start_date=day("2023-01-01"), lease_end_date=None,
    ),
    "shifts": dict(
        shift_id="S1", vehicle_id=1, driver_id=100, shift_start_ts=ts("2024-03-05 08:00:00"),
        shift_end_ts=ts("2024-03-05 10:00:00"), derived_end_ts=ts("2024-03-05 10:00:00"), reported_trip_count=1,
        odometer_start=1000.0, odometer_end=1050.0, telematics_source="t",
    ),
    "trip_assignments": dict(
        assignment_id="A1", trip_key="k", shift_id="S1", driver_id=100, vehicle_id=1,
        assigned_ts=ts("2024-03-05 08:00:00"), assignment_method="dispatch",
    ),
    "status_events": dict(
        event_id="E1", shift_id="S1", driver_id=100, vehicle_id=1, event_ts=ts("2024-03-05 08:00:00"),
        status_code="LOGIN", zone_id=None, received_ts=ts("2024-03-05 08:00:05"), source_system="app",
    ),
    "maintenance_events": dict(
        maintenance_id="MT1", vehicle_id=1, started_date=day("2024-03-01"), down_days=2, maintenance_type="service",
        cost_usd=D("200.00"),
    ),
}


def rows(table: str, *overrides: dict) -> list[tuple]:
    names = [f.name for f in SOURCE_SCHEMAS[table].fields]
    out = []
    for o in overrides:
        values = dict(DEFAULTS[table])
        values.update(o)
        out.append(tuple(values[n] for n in names))
    return out


def frame(spark, table: str, *overrides: dict):
    return spark.createDataFrame(rows(table, *overrides), SOURCE_SCHEMAS[table])


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every source table (empty unless given) under ``folder`` and return it."""
    for name, schema in SOURCE_SCHEMAS.items():
        overrides = tables.get(name, [])
        spark.createDataFrame(rows(name, *overrides), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
