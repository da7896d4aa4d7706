"""Distributed operators against brute-force Python on random made-up data.

Each data set includes a hot key holding a large share of the rows, ties and
NULLs, and is run with several shuffle partition counts: results must not
depend on how the work is split.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tripyard.operators.dedup import first_per_key
from tripyard.operators.sequences import contained_in, drop_overlaps, sessionize, with_next

SEEDS = [1, 2, 3]


def nulls_first(v):
    """Sort key placing NULL before every value."""
    return (v is not None, v)


@pytest.fixture(params=[1, 5])
def partitions(spark, request):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", old)


def _keys(rng, n, hot_share=0.4):
    return [0 if rng.random() < hot_share else rng.randint(1, 6) for _ in range(n)]


@pytest.mark.parametrize("seed", SEEDS)
def test_first_per_key_with_nulls_first(spark, partitions, seed):
    rng = random.Random(seed)
    keys = _keys(rng, 200)
    rows = [(k, rng.choice([None, "a", "b"]), rng.choice([None, 1, 2]), i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k int, a string, b int, i int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["a", "b", "i"]).collect())
    want = []
    for k in set(keys):
        best = min((r for r in rows if r[0] == k), key=lambda r: (nulls_first(r[1]), nulls_first(r[2]), r[3]))
        want.append(best)
    assert got == sorted(want)


def _random_trips(rng, n, vehicles=3, hot=0.5):
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        v = 1 if rng.random() < hot else rng.randint(2, vehicles + 1)
        start = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6))
        length = rng.choice([0, 5, 30, 90, 400, 2000])
        rows.append((v, f"t{i:04d}", start, start + dt.timedelta(minutes=length)))
    return rows


def _brute_previous(rows):
    out = {}
    for v in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == v], key=lambda r: (r[2], r[1]))
        for i, r in enumerate(seq):
            out[r[1]] = seq[i - 1][3] if i else None
    return out


@pytest.mark.parametrize("seed", SEEDS)
def test_drop_overlaps_and_sessions_match_whole_history_order(spark, partitions, seed):
    rng = random.Random(seed)
    rows = _random_trips(rng, 250)
    df = spark.createDataFrame(rows, "vehicle_id long, trip_key string, s timestamp_ntz, e timestamp_ntz") \
        .withColumn("day", F.to_date("s"))
    prev = _brute_previous(rows)
    kept = {r.trip_key for r in drop_overlaps(df, "vehicle_id", "day", ["s", "trip_key"], "s", "e").collect()}
    assert kept == {r[1] for r in rows if prev[r[1]] is None or not r[2] < prev[r[1]]}

    sessions = {r.trip_key: r.session_seq for r in
                sessionize(df, "vehicle_id", "day", ["s", "trip_key"], "s", "e", 5 * 3600).collect()}
    want = {}
    for v in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == v], key=lambda r: (r[2], r[1]))
        n = 0
        for r in seq:
            p = prev[r[1]]
            if p is None or (r[2] - p).total_seconds() > 5 * 3600:
                n += 1
            want[r[1]] = n
    assert sessions == want


@pytest.mark.parametrize("seed", SEEDS)
def test_next_row_matches_whole_history_order(spark, partitions, seed):
    rng = random.Random(seed)
    # Some starts are NULL: they sort first and share one NULL bucket.
    rows = [(v, k, None if rng.random() < 0.08 else s, e) for v, k, s, e in _random_trips(rng, 250)]
    df = spark.createDataFrame(rows, "vehicle_id long, trip_key string, s timestamp_ntz, e timestamp_ntz") \
        .withColumn("day", F.to_date("s"))
    got = {r.trip_key: (r.next_s, r.next_e) for r in
           with_next(df, "vehicle_id", "day", ["s", "trip_key"], ["s", "e"]).collect()}
    want = {}
    for v in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == v], key=lambda r: (nulls_first(r[2]), r[1]))
        for i, r in enumerate(seq):
            want[r[1]] = (seq[i + 1][2], seq[i + 1][3]) if i + 1 < len(seq) else (None, None)
    assert got == want


@pytest.mark.parametrize("seed", SEEDS)
def test_containment_join_matches_pairwise_check(spark, partitions, seed):
    rng = random.Random(seed)
    trips_ = _random_trips(rng, 150)
    # Some rows run backwards (end before start), as dirty trips do.
    trips_ = [(v, k, e, s) if rng.random() < 0.15 else (v, k, s, e) for v, k, s, e in trips_]
    base = dt.datetime(2024, 3, 1)
    shifts = []
    for i in range(40):
        v = rng.randint(1, 4)
        s = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6))
        e = s + dt.timedelta(minutes=rng.choice([-30, 60, 600, 2000]))
        shifts.append((v, f"s{i}", s, e))
    r = spark.createDataFrame(trips_, "vehicle_id long, trip_key string, rs timestamp_ntz, re timestamp_ntz")
    i = spark.createDataFrame(shifts, "vehicle_id long, shift_id string, ss timestamp_ntz, se timestamp_ntz")
    got = sorted((x.trip_key, x.shift_id) for x in contained_in(r, i, "vehicle_id", "rs", "re", "ss", "se").collect())
    want = sorted((t[1], s[1]) for t in trips_ for s in shifts if t[0] == s[0] and s[2] <= t[2] and t[3] <= s[3])
    assert got == want


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("part", [[], ["g"]])
def test_distributed_ranks_equal_window_functions(spark, partitions, seed, part):
    from pyspark.sql import Window

    from tripyard.operators.ranking import percent_rank_of, rank_by, row_number_by, tile_of

    rng = random.Random(seed)
    rows = [(i, rng.choice([None, 1, 2, 3]) if rng.random() < 0.9 else None,
             None if rng.random() < 0.1 else float(rng.randint(0, 12))) for i in range(150)]
    df = spark.createDataFrame(rows, "id int, g int, v double")
    got = rank_by(df, part, "v", descending=True, out="r_desc", ids=["id"], buckets=4)
    got = row_number_by(got, part, "v", ["id"], out="rn", ids=["id"], buckets=4)
    got = rank_by(got, part, "v", descending=False, out="r_asc", ids=["id"], buckets=4)
    got = got.select("id", "r_desc", tile_of("rn", "rn_n", 4).alias("tile"),
                     percent_rank_of("r_asc", "r_asc_n").alias("pr"))
    w = Window.partitionBy(*part) if part else Window
    want = df.select(
        "id",
        F.rank().over(w.orderBy(F.col("v").desc_nulls_last())).alias("r_desc"),
        F.ntile(4).over(w.orderBy(F.col("v").asc_nulls_last(), "id")).alias("tile"),
        F.percent_rank().over(w.orderBy(F.col("v").asc_nulls_last())).alias("pr"),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
