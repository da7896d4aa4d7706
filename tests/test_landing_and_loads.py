"""Landing rejects files that drifted from the declared columns, and a stopped load is completed by the next one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.plans import trips
from tripyard.sources import sinks
from tripyard.sources.landing import read_feed
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.tables import SchemaMismatch, read_source


@pytest.fixture
def feed(spark, tmp_path):
    """A folder with one good file, and its rows."""
    rows = spark.createDataFrame([(None,) * len(SOURCE_SCHEMAS["green_trips"])], SOURCE_SCHEMAS["green_trips"])
    path = str(tmp_path / "feed")
    rows.coalesce(1).write.parquet(path)
    return path, rows


def test_good_files_land(spark, feed):
    path, rows = feed
    rows.coalesce(1).write.mode("append").parquet(path)
    assert read_feed(spark, path, "green_trips").count() == 2


def test_second_file_with_an_extra_column(spark, feed):
    path, rows = feed
    rows.withColumn("tip_jar", F.lit(1)).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="part-.*unexpected column tip_jar"):
        read_feed(spark, path, "green_trips")


def test_second_file_without_a_column(spark, feed):
    path, rows = feed
    rows.drop("total_amount").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="part-.*missing column total_amount"):
        read_feed(spark, path, "green_trips")


def test_empty_location(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, str(tmp_path), "green_trips")


def test_next_run_completes_a_stopped_load(spark, tmp_path):
    target = str(tmp_path / "trips")
    rows = spark.createDataFrame([("a", dt.datetime(2024, 1, 5)), ("b", dt.datetime(2024, 2, 5)), ("c", dt.datetime(2024, 3, 5))],
                                 "trip_key string, at timestamp_ntz")
    # The first run stopped after it had written its latest month.
    sinks._append_log(spark, f"{target}__loads", 1, sinks.EMPTY_MARK, "started")
    march = rows.where("trip_key = 'c'").withColumn("load_run", F.lit(1)).withColumn("pickup_month", F.lit("2024-03"))
    march.write.partitionBy("pickup_month").parquet(target)

    assert sinks.incremental_upsert(spark, rows, target, "trip_key", "at", 2) == 3
    loaded = spark.read.parquet(target).orderBy("trip_key").collect()
    assert [(r["trip_key"], r["load_run"]) for r in loaded] == [("a", 2), ("b", 2), ("c", 2)]
    assert sinks.incremental_upsert(spark, rows, target, "trip_key", "at", 1) == 0
    assert sinks.incremental_upsert(spark, rows, target, "trip_key", "at", 3) == 0


def test_the_mark_reaches_both_scans(spark, sf001):
    feeds = [read_source(spark, sf001, name) for name in ("yellow_trips", "green_trips")]
    mark = dt.datetime(2024, 6, 30)
    after = trips.deduped_after(*feeds, mark)
    plan = after._jdf.queryExecution().executedPlan().toString()
    for column in ("tpep_pickup_datetime", "lpep_pickup_datetime"):
        assert f"GreaterThan({column},{mark:%Y-%m-%dT%H:%M})" in plan
    everything = trips.dedup_trips(trips.unify_feeds(*feeds)).where(F.col("pickup_datetime") > F.lit(mark).cast("timestamp_ntz"))
    assert sorted(after.collect()) == sorted(everything.collect()) != []


def test_a_new_day_leaves_the_files_of_other_days(spark, tmp_path):
    """Rows above the mark whose keys are new are added; only a month that holds such a key is written anew."""
    target = str(tmp_path / "trips")
    day = lambda *rows: spark.createDataFrame([(k, dt.datetime.fromisoformat(at)) for k, at in rows], "trip_key string, at timestamp_ntz")
    files = lambda: {f.path.split("/")[-1] for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(target).select("path").collect()}
    loaded = lambda: {(r["trip_key"], r["load_run"]) for r in spark.read.parquet(target).collect()}
    asked = []
    source = lambda rows: lambda mark: asked.append(mark) or rows
    sinks.incremental_upsert(spark, source(day(("a", "2024-01-05"), ("b", "2024-02-05"))), target, "trip_key", "at", 1)
    first = files()
    sinks.incremental_upsert(spark, source(day(("b", "2024-02-05"), ("c", "2024-02-06"), ("d", "2024-03-01"))), target, "trip_key", "at", 2)
    assert asked == [sinks.EMPTY_MARK, dt.datetime(2024, 2, 5)] and first < files()
    assert loaded() == {("a", 1), ("b", 1), ("c", 2), ("d", 2)}
    sinks.incremental_upsert(spark, day(("c", "2024-03-02"), ("d", "2024-03-03")), target, "trip_key", "at", 3)
    assert loaded() == {("a", 1), ("b", 1), ("c", 2), ("c", 3), ("d", 3)}, "keys are replaced in the months that receive rows"
    sinks.append_missing(spark, day(("e", "2024-01-01"), ("a", "2024-01-05")), target, "trip_key", "at", 4)
    before = files()
    sinks.append_missing(spark, day(("e", "2024-01-01"), ("a", "2024-01-05")), target, "trip_key", "at", 5)
    assert ("e", 4) in loaded() and ("a", 1) in loaded() and files() == before
