"""Vendor and fare regime masters, leases by date, and jobs that notice changed sources.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tests.builders import write_tables
from tripyard import jobs
from tripyard.plans import dims, fleet
from tripyard.session import build_session
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.sinks import write_table

OPEN = dt.date(2099, 12, 31)


def day(text):
    return dt.date.fromisoformat(text)


def test_dim_vendor_lists_all_versions_of_seen_vendors(spark):
    master = spark.createDataFrame([
        (2, "Old Name", "O", "low", day("2020-01-01"), day("2024-03-11"), 1, True),
        (2, " New Name", "N", "high", day("2024-03-11"), OPEN, 2, False),
        (9, "No Trips", "X", "low", day("2020-01-01"), OPEN, 1, True),
    ], SOURCE_SCHEMAS["vendor_master"])
    out = dims.dim_vendor(spark.createDataFrame([(2,), (2,), (5,), (None,)], "vendor_id int"), master).orderBy("valid_from_date").collect()
    assert [(r["vendor_id"], r["vendor_version"], r["is_current_version"], r["vendor_legal_name"]) for r in out] == [
        (2, 1, False, "Old Name"), (2, 2, True, " New Name")]
    import hashlib

    assert out[1]["vendor_key"] == hashlib.md5(b"2|2024-03-11").hexdigest()


def test_surcharges_against_the_regime_in_force(spark):
    regimes = spark.createDataFrame([
        ("A", "mta_tax", Decimal("0.50"), "all", day("2020-01-01"), OPEN),
        ("C2", "congestion_surcharge", Decimal("2.75"), "green", day("2020-01-01"), OPEN),
        ("C1", "congestion_surcharge", Decimal("2.50"), "yellow", day("2020-01-01"), day("2024-02-01")),
        ("C3", "congestion_surcharge", Decimal("3.00"), "yellow", day("2024-01-15"), OPEN),
    ], SOURCE_SCHEMAS["fare_regime_master"])
    columns = "trip_key string, service_type string, pickup_datetime timestamp_ntz, improvement_surcharge double, mta_tax double, congestion_surcharge double, airport_fee double"
    at = dt.datetime.fromisoformat
    trips = spark.createDataFrame([
        ("right", "yellow", at("2024-01-10 10:00:00"), 0.0, 0.5, 2.5, None),
        ("refund", "yellow", at("2024-01-14 23:59:59"), 0.0, -0.5, -2.5, 0.0),
        ("later start wins", "yellow", at("2024-01-15 00:00:00"), 0.0, 0.5, 2.5, 0.0),
        ("no regime", "green", at("2024-01-10 10:00:00"), 1.0, 0.5, 2.75, None),
        ("too much", "green", at("2024-01-10 10:00:00"), 0.0, 0.8, 0.0, None),
    ], columns)
    found = {(r["trip_key"], r["fare_component"]): (r["charged_amount"], r["regime_code"]) for r in dims.surcharge_exceptions(trips, regimes).collect()}
    assert found == {("later start wins", "congestion_surcharge"): (2.5, "C3"), ("no regime", "improvement_surcharge"): (1.0, None),
                     ("too much", "mta_tax"): (0.8, "A")}
    used = {r["regime_code"]: (r["trips_with_component"], r["trips_at_rate"], r["is_current"]) for r in dims.dim_fare_regime(trips, regimes).collect()}
    assert used == {"A": (5, 4, True), "C1": (2, 2, False), "C2": (1, 1, True), "C3": (1, 0, True)}


def test_each_shift_has_the_lease_of_its_date(spark):
    at = dt.datetime.fromisoformat
    shifts = spark.createDataFrame([("s1", 1, at("2024-03-31 22:00:00")), ("s2", 1, at("2024-04-01 06:00:00")), ("s3", 1, at("2023-01-01 06:00:00")),
                                    ("s4", 2, at("2024-04-01 06:00:00"))], "shift_id string, driver_id long, shift_start_ts timestamp_ntz")
    money = spark.createDataFrame([("s1", 300.0), ("s2", 300.0), ("s4", 100.0)], "shift_id string, gross_revenue double")
    rate, share = Decimal("120.00"), Decimal("0.0000")
    leases = spark.createDataFrame([
        (10, 1, 5, "lease_daily", rate, share, day("2024-01-01"), day("2024-03-31")),
        (11, 1, 5, "lease_daily", Decimal("130.00"), share, day("2024-04-01"), None),
        (12, 2, 6, "owner_operator", Decimal("0.00"), Decimal("0.2500"), day("2024-01-01"), None),
    ], SOURCE_SCHEMAS["leases"])
    out = {r["shift_id"]: (r["lease_id"], r["gross_revenue"], r["shift_cost"], r["shift_margin"]) for r in fleet.driver_lease_history(shifts, money, leases).collect()}
    assert out == {"s1": (10, 300.0, 120.0, 180.0), "s2": (11, 300.0, 130.0, 170.0), "s3": (None, 0.0, None, None), "s4": (12, 100.0, 25.0, 75.0)}


def test_jobs_see_added_and_replaced_sources(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"vehicles": [dict(vehicle_id=1)], "zone_versions": [dict(location_id=10)]})
    assert jobs.stage_vehicles(spark, folder).count() == 1
    assert [r["location_id"] for r in jobs.dim_zone(spark, folder).collect()] == [10]
    more = spark.createDataFrame(spark.read.parquet(f"{folder}/vehicles.parquet").collect(), SOURCE_SCHEMAS["vehicles"])
    more.write.mode("append").parquet(f"{folder}/vehicles.parquet")
    other = write_tables(spark, str(tmp_path / "other"), {"zone_versions": [dict(location_id=11)]})
    spark.read.parquet(f"{other}/zone_versions.parquet").write.mode("overwrite").parquet(f"{folder}/zone_versions.parquet")
    assert jobs.stage_vehicles(spark, folder).count() == 2
    assert [r["location_id"] for r in jobs.dim_zone(spark, folder).collect()] == [11]


def test_refresh_replaces_every_partition(spark, tmp_path):
    path = os.path.join(tmp_path, "table")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.createDataFrame([(1, "a"), (2, "b")], "v int, month string"), path, ["month"])
        write_table(spark.createDataFrame([(3, "b")], "v int, month string"), path, ["month"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_existing_session_keeps_its_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(spark.sparkContext.master).conf.get("spark.sql.shuffle.partitions") == before


def test_long_session_numbers_are_not_cut(spark):
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(4, n, at, at, 1.0) for n in (7, 12345)],
                                 "vehicle_id long, session_seq long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double")
    assert sorted(r["session_id"] for r in fleet.session_summary(rows).collect()) == ["4-0007", "4-12345"]
