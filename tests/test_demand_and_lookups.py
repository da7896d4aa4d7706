"""Points of interest, holidays, empty moves, lookups, landed masters and late trips.  Small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tripyard import jobs
from tripyard.plans import demand_sql, poi
from tripyard.sources.landing import land_masters
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.sinks import append_missing, incremental_upsert
from tripyard.sources.tables import SchemaMismatch


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (jobs.poi_category_demand, demand_sql.POI_CATEGORY_DEMAND_SQL),
    (jobs.holiday_demand, demand_sql.HOLIDAY_DEMAND_SQL),
    (jobs.empty_car_moves, demand_sql.EMPTY_CAR_MOVES_SQL),
])
def test_demand_equals_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    compare(job(spark, data_dir), sql, data_dir)


def points(spark, rows):
    return spark.createDataFrame([(f"p{i}", zone, kind, kind.title(), "-", weight) for i, (zone, kind, weight) in enumerate(rows)],
                                 SOURCE_SCHEMAS["zone_poi"])


def test_zone_points(spark):
    found = points(spark, [(1, "RAIL", 7), (1, "CLINIC", 3), (1, "RAIL", 6), (2, "airport", 0), (9, "AIRPORT", 4)])
    zones = spark.createDataFrame([(1,), (2,), (3,), (9,)], "location_id int")
    assert sorted(map(tuple, poi.zone_poi_attributes(zones, found).collect())) == [
        (1, 3, 16, False, "CLINIC,RAIL"), (2, 1, 0, False, "airport"), (3, 0, 0, False, None), (9, 1, 4, True, "AIRPORT")]
    factors = {r["poi_id"]: r["allocation_factor"] for r in poi.bridge_zone_poi(found).collect()}
    assert factors == {"p0": 7 / 16, "p1": 3 / 16, "p2": 6 / 16, "p3": None, "p4": 1.0}


def test_a_trip_is_split_by_weight(spark):
    bridge = poi.bridge_zone_poi(points(spark, [(1, "RAIL", 6), (1, "CLINIC", 1), (1, "CLINIC", 1), (2, "PARK", 0)]))
    at = dt.datetime(2024, 2, 3, 4)
    trips = spark.createDataFrame([(at, 1, 16.0), (at, 2, 5.0), (at, 3, 1.0)],
                                  "pickup_datetime timestamp_ntz, pickup_location_id int, total_amount double")
    month = dt.date(2024, 2, 1)
    assert set(map(tuple, poi.poi_category_demand(trips, bridge).collect())) == {
        (month, "RAIL", 0.75, 12.0), (month, "CLINIC", 0.25, 4.0), (month, None, 2.0, 6.0)}


def test_lookups_count_every_trip(spark, sf0001):
    rows = jobs.dim_lookups(spark, sf0001).collect()
    trips = jobs.conform_trips(spark, sf0001).count()
    for lookup, listed in (("rate_plan", 7), ("daypart", 6), ("service_type", 2)):
        own = [r for r in rows if r["lookup"] == lookup]
        assert sum(r["trip_count"] for r in own) == trips
        assert sum(r["is_listed"] for r in own) == listed
        assert len({r["code"] for r in own}) == len(own)


def test_masters_land_unchanged_or_not_at_all(spark, odd_dir, tmp_path):
    names = [n for n in SOURCE_SCHEMAS if not n.endswith("_trips")]
    sources = {n: f"{odd_dir}/{n}.parquet" for n in names}
    manifest = {r["table_name"]: r for r in land_masters(spark, sources, str(tmp_path / "bronze"), "load-1").collect()}
    assert sorted(manifest) == sorted(names)
    for n in names:
        source = spark.read.parquet(sources[n])
        landed = spark.read.parquet(str(tmp_path / "bronze" / n))
        assert {"_load_id", "_source_file", "_loaded_at"} <= set(landed.columns)
        assert source.exceptAll(landed.select(source.columns)).isEmpty()
        assert manifest[n]["row_count"] == source.count() == landed.count()
        assert manifest[n]["column_count"] == len(source.columns)

    bad = str(tmp_path / "bad.parquet")
    leases = spark.read.parquet(sources["leases"])
    leases.write.parquet(bad)
    leases.drop("lease_rate").write.mode("append").parquet(bad)
    with pytest.raises(SchemaMismatch, match="missing column lease_rate"):
        land_masters(spark, {"zone_poi": sources["zone_poi"], "leases": bad}, str(tmp_path / "none"), "load-2")
    assert not (tmp_path / "none").exists()


def test_late_rows_are_added_once(spark, tmp_path):
    target = str(tmp_path / "fact")
    make = lambda rows: spark.createDataFrame([(k, dt.datetime.fromisoformat(t)) for k, t in rows], "k string, at timestamp_ntz")
    early = [("a", "2024-01-05"), ("future", "2025-02-01")]
    incremental_upsert(spark, make(early), target, "k", "at", 1)
    all_rows = make([*early, ("late", "2024-01-04"), ("april", "2024-04-01")])
    assert incremental_upsert(spark, all_rows, target, "k", "at", 2) == 0
    for run in (3, 4):
        append_missing(spark, all_rows, target, "k", "at", run)
        got = spark.read.parquet(target).select("k", "load_run", F.col("pickup_month").cast("string")).collect()
        assert sorted(map(tuple, got)) == [("a", 1, "2024-01"), ("april", 3, "2024-04"), ("future", 1, "2025-02"), ("late", 3, "2024-01")]
