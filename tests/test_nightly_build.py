"""The nightly build over two nights, and declared tests that notice what changed in stored tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import data_tests, nightly
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.schemas import SOURCE_SCHEMAS

FEEDS = ("yellow_trips", "green_trips")


@pytest.fixture(scope="module")
def nights(spark, sf0001, tmp_path_factory):
    """Two nights: the first sees the trip files up to March, the second all of them."""
    sources, out = str(tmp_path_factory.mktemp("sources")), str(tmp_path_factory.mktemp("warehouse"))
    for name in SOURCE_SCHEMAS:
        if name not in FEEDS:
            shutil.copy(f"{sf0001}/{name}.parquet", sources)
    early = F.regexp_extract("_source_file", r"(\d{4}-\d{2})", 1) <= "2024-03"
    reports = []
    for part in (early, ~early):
        for name in FEEDS:
            spark.read.parquet(f"{sf0001}/{name}.parquet").where(part).coalesce(1).write.mode("append").parquet(f"{sources}/{name}.parquet")
        reports.append(jobs.nightly_warehouse_build(spark, sources, out).collect())
    return sources, out, reports


def rows(df, columns):
    """Sorted rows as text; sums of doubles may differ in their last digits."""
    return sorted(str([f"{v:.9g}" if isinstance(v, float) else v for v in row]) for row in df.select(*columns).collect())


@pytest.mark.parametrize("table", ["conform_trips", "fct_trip", "fct_shift", "fct_status_interval", "dim_zone", "dim_date", "mart_daily_zone_revenue",
                                   "mart_monthly_service_summary", "mart_driver_scorecard", "agg_zone_monthly", "agg_trip_zone_daypart_dow"])
def test_stored_tables_equal_the_single_queries(spark, nights, table):
    sources, out, _ = nights
    wanted = getattr(jobs, table)(spark, sources)
    stored = spark.read.parquet(f"{out}/{table}")
    if table == "fct_trip":
        stored = stored.drop("airport_fee").withColumnRenamed("airport_fee_filled", "airport_fee")
    assert rows(stored, wanted.columns) == rows(wanted, wanted.columns) != []


def test_a_night_adds_only_what_is_new(spark, nights):
    sources, out, reports = nights
    runs = {r["load_run"]: r["count"] for r in spark.read.parquet(f"{out}/fct_trip").groupBy("load_run").count().collect()}
    sizes = [{r["name"]: r["rows"] for r in report if r["kind"] == "table"} for report in reports]
    assert runs == {1: sizes[0]["fct_trip"], 2: sizes[1]["fct_trip"] - sizes[0]["fct_trip"]} and runs[2] > 0
    landed = spark.read.parquet(f"{out}/bronze/yellow_trips")
    assert landed.count() == spark.read.parquet(f"{sources}/yellow_trips.parquet").count() and landed.select("landing").distinct().count() == 2
    assert all(os.path.exists(r["location"]) for r in reports[1])
    verdicts = {r["name"]: r["status"] for r in reports[1] if r["kind"] == "test"}
    assert verdicts["check_scd2_overlap"] == "fail" and spark.read.parquet(f"{out}/zone_version_overlaps").count() == 1
    assert {verdicts[n] for n in ("check_row_count", "check_rollup", "check_ratio", "unique_fct_trip_trip_key")} == {"pass"}


def test_marts_skip_months_outside_the_window(spark, nights):
    tables = nightly.StoredTables(Warehouse(spark, nights[0]), nights[1])
    dict.__setitem__(tables, "fct_trip", spark.read.parquet(f"{nights[1]}/fct_trip"))
    plan = nightly.TABLES["mart_daily_zone_revenue"](tables.w, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan


# A column, what to change it to in one row, and the only test that this breaks.
CHANGES = {
    "agg_zone_occupancy_hourly": ("on_trip_hours", "on_trip_hours + 1", "check_rollup"),
    "agg_zone_monthly": ("zone_utilization_rate", "zone_utilization_rate + 0.5", "check_ratio"),
    "fct_shift": ("vehicle_id", "-5L", "relationships_fct_shift_vehicle_id"),
    "mart_monthly_service_summary": ("service_type", "'blue'", "accepted_values_mart_monthly_service_summary_service_type"),
    "mart_revenue_component_bridge": ("component_name", "NULL", "not_null_mart_revenue_component_bridge_component_name"),
}
ROWS = {"agg_zone_occupancy_hourly": "on_trip_hours > 0 AND location_id > 0 AND interval_date BETWEEN '2024-02-01' AND '2024-05-31'", "agg_zone_monthly": "total_hours > 0"}


def test_changed_values_fail_exactly_their_own_tests(spark, odd_dir, tmp_path):
    """One row of several stored tables is changed on disk, as a fault in storage or a wrong manual correction would."""
    tables = jobs._stored_tables(spark, odd_dir)
    before = {r["test_name"]: r["failing_rows"] for r in nightly.run_tests(tables).collect()}
    changed = nightly.StoredTables(tables.w, tables.out)
    for name, df in tables.items():
        dict.__setitem__(changed, name, df)
    for name, (column, value, _) in CHANGES.items():
        numbered = tables[name].withColumn("place", F.monotonically_increasing_id())
        one = numbered.where(ROWS.get(name, "true")).agg(F.min("place")).first()[0]
        wrong = numbered.withColumn(column, F.when(F.col("place") == one, F.expr(value)).otherwise(F.col(column)))
        wrong.drop("place").write.parquet(str(tmp_path / name))
        dict.__setitem__(changed, name, spark.read.parquet(str(tmp_path / name)))
    after = {r["test_name"]: r["failing_rows"] for r in nightly.run_tests(changed).collect()}
    assert {n: after[n] - before[n] for n in after if after[n] != before[n]} == {test: 1 for _, _, test in CHANGES.values()}


def test_column_tests_count_by_hand(spark):
    child = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, None, 9), (None, "x", None), (None, "a", 1), (3, "a", 1)], "k int, v string, p int")
    tables = {"child": child, "parent": spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")}
    tests = [data_tests.ColumnTest("child", "k", "unique"), data_tests.ColumnTest("child", "k", "not_null"), data_tests.ColumnTest("child", "v", "not_null"),
             data_tests.ColumnTest("child", "v", "accepted_values", ("a", "b")), data_tests.ColumnTest("child", "p", "relationships", parent="parent.id"),
             data_tests.ColumnTest("child", "v,p", "unique_combination"), data_tests.ColumnTest("parent", "id", "not_null")]
    got = {(r["column_name"], r["test"]): (r["failing_rows"], r["passes"]) for r in data_tests.run_column_tests(tables, tests).collect()}
    assert got == {("k", "unique"): (1, False), ("k", "not_null"): (2, False), ("v", "not_null"): (1, False), ("v", "accepted_values"): (1, False),
                   ("p", "relationships"): (1, False), ("v,p", "unique_combination"): (1, False), ("id", "not_null"): (1, False)}
    empty = {name: df.where("false") for name, df in tables.items()}
    assert {r["failing_rows"] for r in data_tests.run_column_tests(empty, tests).collect()} == {0}
