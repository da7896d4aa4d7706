"""Streaming jobs on made-up files: the final tables equal the batch jobs'
after late rows, repeated deliveries and a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from tests.builders import frame, ts, write_tables
from tripyard import jobs
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.streaming import status_stream, trip_ingest


def _land(spark, rows_frame, folder, name, stamp):
    """Write one arriving file (single parquet part) with a given modification time."""
    tmp = f"{folder}/.staging-{name}"
    rows_frame.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = f"{folder}/{name}.parquet"
    os.replace(f"{tmp}/{part}", target)
    os.utime(target, (stamp, stamp))


def test_trip_ingest_emits_each_key_once_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    early = dict(tpep_pickup_datetime=ts("2009-05-01 10:00:00"), tpep_dropoff_datetime=ts("2009-05-01 10:10:00"))
    files = {
        "yellow_tripdata_2024-01": [dict(_source_file="yellow_tripdata_2024-01.parquet", total_amount=10.0),
                                    dict(_source_file="yellow_tripdata_2024-01.parquet", total_amount=11.0)],
        "yellow_tripdata_2024-02": [dict(_source_file="yellow_tripdata_2024-02.parquet", total_amount=11.0),
                                    dict(_source_file="yellow_tripdata_2024-02.parquet", total_amount=12.0, **early)],
        "yellow_tripdata_2024-03": [dict(_source_file="yellow_tripdata_2024-03.parquet", total_amount=10.0),
                                    dict(_source_file="yellow_tripdata_2024-03.parquet", total_amount=13.0)],
    }
    target, ckpt = str(tmp_path / "conformed"), str(tmp_path / "ckpt")
    stamp = 1_700_000_000
    names = sorted(files)
    for phase in (names[:2], names[2:], []):
        for n in phase:
            stamp += 10
            _land(spark, frame(spark, "yellow_trips", *files[n]), landing, n, stamp)
        trip_ingest.ingest_trip_files(spark, landing, "yellow_trips", target, ckpt)
    got = sorted((r.total_amount, r._source_file) for r in spark.read.parquet(target).collect())
    assert got == [
        (10.0, "yellow_tripdata_2024-01.parquet"), (11.0, "yellow_tripdata_2024-01.parquet"),
        (12.0, "yellow_tripdata_2024-02.parquet"), (13.0, "yellow_tripdata_2024-03.parquet"),
    ]


def test_status_stream_equals_batch_intervals_and_zone_hours(spark, tmp_path):
    base = dt.datetime(2024, 3, 5, 8, 0, 0)

    def ev(i, minute, code, zone, arrive_minute):
        return dict(event_id=f"E{i:02d}", event_ts=base + dt.timedelta(minutes=minute), status_code=code,
                    zone_id=zone, received_ts=base + dt.timedelta(minutes=arrive_minute))

    events = [
        ev(1, 0, "LOGIN", None, 0), ev(2, 1, "AVAILABLE", None, 1), ev(3, 20, "DISPATCHED", 10, 20),
        ev(4, 23, "ON_TRIP", 10, 24), ev(5, 50, "AVAILABLE", 20, 300),   # arrives hours late
        ev(6, 75, "ON_TRIP", 20, 76), ev(7, 100, "AVAILABLE", 10, 101), ev(8, 130, "LOGOUT", None, 90),  # arrives early
    ]
    repeats = [events[5]]  # delivered twice
    other_shift = [dict(events[2], event_id="X1", shift_id="S9")]  # shift not in the shifts table
    d = write_tables(spark, str(tmp_path / "data"), {
        "status_events": events + repeats + other_shift, "zone_versions": [dict(), dict(location_id=20)],
        "shifts": [dict(shift_end_ts=ts("2024-03-05 10:00:00"))],
    })
    arrival = sorted(events + repeats + other_shift, key=lambda e: (e["received_ts"], e["event_id"]))
    landing = str(tmp_path / "events")
    os.makedirs(landing)
    w = Warehouse(spark, d)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stamp = 1_700_000_000
    chunks = [arrival[i:i + 3] for i in range(0, len(arrival), 3)]
    for phase in (chunks[:2], chunks[2:]):
        for j, chunk in enumerate(phase):
            stamp += 10
            _land(spark, spark.createDataFrame(
                [tuple(dict(_defaults_event(), **e)[f.name] for f in SOURCE_SCHEMAS["status_events"].fields) for e in chunk],
                SOURCE_SCHEMAS["status_events"]), landing, f"events-{stamp}", stamp)
        status_stream.run_status_stream(spark, landing, w.staged_shifts, w.current_zones, out, ckpt)

    cols = ["interval_id", "shift_id", "status_code", "interval_start_ts", "interval_end_ts", "interval_seconds",
            "is_negative_interval", "is_terminal_interval"]
    streamed = sorted(tuple(r) for r in status_stream.current_intervals(spark, out).select(*cols).collect())
    batch = sorted(tuple(r) for r in jobs.status_intervals(spark, d).select(*cols).collect())
    assert streamed == batch and len(batch) == 8
    hcols = ["interval_date", "interval_hour", "location_id", "interval_count", "distinct_drivers", "total_hours",
             "on_trip_hours", "zone_occupancy_rate"]
    streamed_h = sorted(tuple(r) for r in status_stream.current_zone_hours(spark, out).select(*hcols).collect())
    batch_h = sorted(tuple(r) for r in jobs.agg_zone_occupancy_hourly(spark, d).select(*hcols).collect())
    assert streamed_h == batch_h


def _defaults_event():
    from tests.builders import DEFAULTS

    return dict(DEFAULTS["status_events"])
