"""Rows that share a key are found among many that do not, and the others are not shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import frame
from tripyard.operators.checks import orphan_keys
from tripyard.operators.dedup import first_per_key
from tripyard.operators.membership import count_repeated_keys, first_per_rarely_repeated_key, split_by_keys
from tripyard.plans import trips
from tripyard.sources.sinks import append_missing


def _rows(spark):
    ids = spark.range(3000).select(F.when(F.col("id") != 7, F.format_string("k%d", F.col("id") % 2990)).alias("key"), (-F.col("id")).alias("v"))
    return ids.unionByName(ids.where("key IS NULL"))


def test_rarely_repeated_keys_keep_the_same_row_as_all_keys(spark):
    df = _rows(spark)
    want = sorted(map(str, first_per_key(df, ["key"], ["v"]).collect()))
    assert sorted(map(str, first_per_rarely_repeated_key(df, ["key"], ["v"]).collect())) == want
    assert count_repeated_keys(df, ["key"]).first()[0] == 9  # k0 to k9 come twice, but one k7 and its copy are NULL


def test_split_by_keys_finds_every_key_and_few_others(spark):
    df = _rows(spark)
    wanted = spark.createDataFrame([("k1",), ("k2500",), ("none",)], "key string")
    near, far = split_by_keys(df, "key", wanted)
    assert near.where(F.col("key").isin("k1", "k2500")).count() == 3
    assert near.count() < 10 and near.count() + far.count() == df.count()


def test_orphans_are_found_without_shuffling_parents_that_no_child_names(spark):
    children = spark.createDataFrame([(1,), (1,), (5000,), (5000,), (None,)], "parent_id long")
    parents = spark.range(3000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"))
    orphans = orphan_keys(children, "parent_id", parents, "id")
    assert [tuple(r) for r in orphans.collect()] == [("5000", 2)]
    assert "getbit" in orphans._jdf.queryExecution().optimizedPlan().toString().lower()
    # Keys of another type are still compared by value.
    assert [tuple(r) for r in orphan_keys(children, "parent_id", parents.select(F.col("id").cast("int")), "id").collect()] == [("5000", 2)]


def test_missing_trips_are_added_once_from_raw_rows(spark, tmp_path):
    rows = [dict(total_amount=a, _source_file=f) for a, f in ((1.0, "b"), (1.0, "a"), (2.0, "b"), (3.0, "b"), (3.0, "a"))]
    keyed = trips._feed(frame(spark, "yellow_trips", *rows), "yellow", "tpep").withColumn("trip_key", trips.natural_trip_key())
    target = str(tmp_path / "t")
    for run, source in enumerate((keyed.where("total_amount = 1"), keyed, keyed), 1):
        append_missing(spark, source, target, "trip_key", "pickup_datetime", run, one_per_key=trips.dedup_trips)
    got = sorted((r.total_amount, r._source_file, r.load_run) for r in spark.read.parquet(target).collect())
    assert got == [(1.0, "a", 1), (2.0, "b", 2), (3.0, "a", 2)]
