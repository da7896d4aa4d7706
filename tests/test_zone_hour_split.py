"""Zone occupancy split across clock hours: hand-worked cases and a conservation law."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans.fleet_reports import zone_hour_split_occupancy

ZONES = [(1, "Alpha", "Bronx"), (2, "Beta", "Queens")]

T = dt.datetime


def _intervals(spark, rows):
    return spark.createDataFrame(
        rows,
        "driver_id long, vehicle_id long, status_code string, zone_id int, "
        "interval_start_ts timestamp_ntz, interval_end_ts timestamp_ntz, interval_seconds long",
    )


def test_intervals_split_at_hour_boundaries(spark):
    zones = spark.createDataFrame(ZONES, "location_id int, zone_name string, borough_name string")
    rows = [
        # 23:30 -> 01:15 next day: 30 min, 60 min, 15 min.
        (10, 100, "ON_TRIP", 1, T(2024, 3, 1, 23, 30), T(2024, 3, 2, 1, 15), 6300),
        # Ends exactly on the hour: only the 22:00 hour.
        (11, 101, "AVAILABLE", 1, T(2024, 3, 1, 22, 40), T(2024, 3, 1, 23, 0), 1200),
        # Zero length: counts in its start hour with no time.
        (12, 102, "BREAK", 1, T(2024, 3, 1, 23, 50), T(2024, 3, 1, 23, 50), 0),
        # No end: counts in its start hour, time unknown.
        (13, 103, "ON_TRIP", 2, T(2024, 3, 1, 8, 5), None, None),
        # Unknown zone: drops.
        (14, 104, "ON_TRIP", 9, T(2024, 3, 1, 8, 5), T(2024, 3, 1, 8, 6), 60),
    ]
    got = {
        (r.location_id, r.interval_date, r.interval_hour): r
        for r in zone_hour_split_occupancy(_intervals(spark, rows), zones).collect()
    }
    assert set(got) == {
        (1, dt.date(2024, 3, 1), 22), (1, dt.date(2024, 3, 1), 23), (1, dt.date(2024, 3, 2), 0),
        (1, dt.date(2024, 3, 2), 1), (2, dt.date(2024, 3, 1), 8),
    }
    h22, h23 = got[(1, dt.date(2024, 3, 1), 22)], got[(1, dt.date(2024, 3, 1), 23)]
    assert (h22.interval_count, h22.total_hours, h22.available_hours, h22.on_trip_hours) == (1, 1200 / 3600, 1200 / 3600, None)
    assert (h23.interval_count, h23.distinct_drivers, h23.total_hours) == (2, 2, 1800 / 3600)
    assert h23.on_trip_hours == 1800 / 3600 and h23.break_hours == 0.0 and h23.zone_occupancy_rate == 1.0
    assert got[(1, dt.date(2024, 3, 2), 0)].total_hours == 1.0
    assert got[(1, dt.date(2024, 3, 2), 1)].total_hours == 900 / 3600
    untimed = got[(2, dt.date(2024, 3, 1), 8)]
    assert (untimed.interval_count, untimed.total_hours, untimed.zone_occupancy_rate) == (1, None, None)


def test_split_keeps_each_zones_total_time(spark, sf001):
    def per_zone(df):
        return {
            r.location_id: (r.t, r.on)
            for r in df.groupBy("location_id").agg(
                F.sum(F.coalesce("total_hours", F.lit(0.0))).alias("t"),
                F.sum(F.coalesce("on_trip_hours", F.lit(0.0))).alias("on"),
            ).collect()
        }

    split = per_zone(jobs.zone_hour_split_occupancy(spark, sf001))
    start_hour = per_zone(jobs.agg_zone_occupancy_hourly(spark, sf001))
    assert split.keys() == start_hour.keys()
    for zone, (total, on_trip) in start_hour.items():
        assert abs(split[zone][0] - total) < 1e-6 and abs(split[zone][1] - on_trip) < 1e-6, zone
