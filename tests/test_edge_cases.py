"""Hand-worked edge cases, each on a few made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import day, frame, ts, write_tables
from tripyard import jobs
from tripyard.plans import trips


def _one(df, **where):
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    got = df.collect()
    assert len(got) == 1, got
    return got[0]


def test_natural_key_distinguishes_null_positions(spark):
    a = frame(spark, "yellow_trips", dict(vendorid=1, pulocationid=None))
    b = frame(spark, "yellow_trips", dict(vendorid=None, pulocationid=1))
    keyed = trips.unify_feeds(a.unionByName(b), frame(spark, "green_trips").limit(0))
    keys = [r.trip_key for r in keyed.collect()]
    assert len(set(keys)) == 2


def test_natural_key_format(spark):
    row = frame(spark, "yellow_trips", dict(
        vendorid=2, tpep_pickup_datetime=ts("2024-01-02 03:04:05"), tpep_dropoff_datetime=ts("2024-01-02 03:10:00"),
        pulocationid=7, dolocationid=None, trip_distance=1.5, total_amount=-5.0,
    ))
    key = trips.unify_feeds(row, frame(spark, "green_trips").limit(0)).first().trip_key
    import hashlib

    text = "yellow|2|2024-01-02 03:04:05|2024-01-02 03:10:00|7|\\N|1.50|-5.00"
    assert key == hashlib.md5(text.encode()).hexdigest()


def test_dedup_keeps_earliest_source_file(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"yellow_trips": [
        dict(_source_file="b.parquet", _load_id="x", passenger_count=2),
        dict(_source_file="a.parquet", _load_id="y", passenger_count=3),
        dict(_source_file="a.parquet", _load_id="y", passenger_count=3),
    ]})
    out = jobs.conform_trips(spark, d).collect()
    assert len(out) == 1 and out[0]._source_file == "a.parquet" and out[0].passenger_count == 3


def test_speed_and_zero_duration(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"yellow_trips": [
        dict(trip_distance=5.0, tpep_dropoff_datetime=ts("2024-03-05 10:15:00")),
        dict(trip_distance=1.0, tpep_dropoff_datetime=ts("2024-03-05 10:00:00"), total_amount=3.0),
        dict(trip_distance=1.0, tpep_dropoff_datetime=ts("2024-03-05 09:59:00"), total_amount=4.0),
    ]})
    got = {r.trip_seconds: r.avg_mph for r in jobs.stage_trips(spark, d).collect()}
    assert got[900] == pytest.approx(20.0)
    assert got[0] is None
    assert got[-60] == pytest.approx(-60.0)


def test_window_edges(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"yellow_trips": [
        dict(tpep_pickup_datetime=ts("2024-01-01 00:00:00"), tpep_dropoff_datetime=ts("2024-01-01 00:10:00")),
        dict(tpep_pickup_datetime=ts("2024-07-01 00:00:00"), tpep_dropoff_datetime=ts("2024-07-01 00:10:00")),
        dict(tpep_pickup_datetime=ts("2024-03-01 00:00:00"), total_amount=0.0),
        dict(tpep_pickup_datetime=ts("2024-03-02 00:00:00"), total_amount=5.0, payment_type=4),
    ]})
    got = sorted(r.pickup_datetime for r in jobs.billable_trips_in_window(spark, d).collect())
    assert got == [ts("2024-01-01 00:00:00"), ts("2024-03-02 00:00:00")]


def test_airport_fee_status_tip_rates_and_passengers(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {
        "yellow_trips": [
            dict(airport_fee=None, passenger_count=None, payment_type=2, tip_amount=0.0, total_amount=11.5),
            dict(airport_fee=0.0, payment_type=1, fare_amount=10.0, tip_amount=2.0, total_amount=13.5),
        ],
        "green_trips": [dict()],
        "payment_methods": [
            dict(),
            dict(payment_type_code=2, payment_method_name="Cash", settlement_class="cash", tip_is_captured=False),
        ],
    })
    enr = {r.service_type + str(r.airport_fee): r.airport_fee_status for r in jobs.enrich_trips(spark, d).collect()}
    assert enr == {"greenNone": "not_applicable", "yellowNone": "missing", "yellow0.0": "present"}
    fares = jobs.fare_components(spark, d).join(jobs.conform_trips(spark, d), "trip_key")
    card = _one(fares, payment_type=1, service_type="yellow")
    assert card.measurable_tip_rate == pytest.approx(0.2)
    cash = _one(fares, payment_type=2, service_type="yellow")
    assert cash.measurable_tip_rate is None and cash.tip_rate_on_fare == 0.0
    flags = jobs.trip_quality_flags(spark, d).join(jobs.conform_trips(spark, d), "trip_key")
    missing = _one(flags, payment_type=2, service_type="yellow")
    assert missing.is_zero_passenger is None and missing.is_missing_passenger_count is True


def test_residual_is_exact_in_cents(spark, tmp_path):
    # 0.1 + 0.2 style sums must not turn a one-cent residual into "two cents or more".
    d = write_tables(spark, str(tmp_path), {"yellow_trips": [
        dict(fare_amount=0.1, extra=0.2, mta_tax=0.0, tip_amount=0.0, improvement_surcharge=0.0,
             congestion_surcharge=0.0, total_amount=0.31),
    ]})
    r = jobs.fare_components(spark, d).first()
    assert r.fare_residual == pytest.approx(0.01)
    assert r.has_unexplained_residual is False


def test_as_of_zone_changeover_gap_and_overlap(spark, tmp_path):
    zones = [
        dict(location_id=10, valid_from_date=day("2015-01-01"), valid_to_date=day("2024-03-05"), borough_name="Old"),
        dict(location_id=10, valid_from_date=day("2024-03-05"), valid_to_date=day("2099-12-31"), borough_name="New"),
        dict(location_id=20, valid_from_date=day("2024-03-10"), valid_to_date=day("2099-12-31")),
        dict(location_id=30, valid_from_date=day("2015-01-01"), valid_to_date=day("2024-06-01")),
        dict(location_id=30, valid_from_date=day("2024-02-01"), valid_to_date=day("2099-12-31")),
    ]
    d = write_tables(spark, str(tmp_path), {"zone_versions": zones, "yellow_trips": [
        dict(pulocationid=10, dolocationid=20, tpep_pickup_datetime=ts("2024-03-05 10:00:00")),
        dict(pulocationid=30, dolocationid=10, tpep_pickup_datetime=ts("2024-03-01 10:00:00"), total_amount=9.0),
    ]})
    out = jobs.zone_as_of_join(spark, d).collect()
    assert len(out) == 2
    dz = {r.location_id: r.zone_key for r in jobs.dim_zone(spark, d).collect() if r.valid_from_date >= day("2024-02-01")}
    first = [r for r in out if r.pickup_location_id == 10][0]
    assert first.pickup_zone_key == dz[10] and first.dropoff_zone_key is None
    second = [r for r in out if r.pickup_location_id == 30][0]
    assert second.pickup_zone_key == dz[30]
    assert jobs.check_scd2_overlap(spark, d).count() == 1
    assert jobs.check_row_count(spark, d).first().passes


def test_bands(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"yellow_trips": [
        dict(trip_distance=3.0, total_amount=25.0),
        dict(trip_distance=1.0, total_amount=-5.0, tpep_pickup_datetime=ts("2024-03-06 10:00:00")),
    ]})
    out = jobs.trip_band_join(spark, d).collect()
    assert [(r.distance_band_order, r.duration_band_order, r.fare_band_order) for r in out] == [(3, 3, 3)]


def _fleet_trip(key_time: str, minutes: int, **kw):
    start = ts(key_time)
    return dict(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **kw)


def _assign_all(spark, folder, vehicle=1, shift="S1"):
    """Assignments for every conformed trip of the folder (made-up ids)."""
    keys = [r.trip_key for r in jobs.conform_trips(spark, folder).orderBy("pickup_datetime").collect()]
    return [dict(assignment_id=f"A{i:03d}", trip_key=k, vehicle_id=vehicle, shift_id=shift) for i, k in enumerate(keys)]


def test_overlaps_and_sessions_across_days(spark, tmp_path):
    base = str(tmp_path / "a")
    trips_rows = [
        _fleet_trip("2024-03-05 00:00:00", 100, total_amount=1.0),   # 00:00-01:40
        _fleet_trip("2024-03-05 00:10:00", 10, total_amount=2.0),    # overlaps the first: dropped
        _fleet_trip("2024-03-05 00:30:00", 10, total_amount=3.0),    # only the previous trip counts: kept
        _fleet_trip("2024-03-05 05:40:00", 10, total_amount=4.0),    # gap from 00:40 is exactly 5 h
        _fleet_trip("2024-03-05 23:50:00", 30, total_amount=5.0),    # runs past midnight
        _fleet_trip("2024-03-06 00:10:00", 5, total_amount=6.0),     # overlaps yesterday's trip: dropped
        _fleet_trip("2024-03-06 05:20:01", 5, total_amount=7.0),     # 5 h 1 s after 00:15 + ... new session
    ]
    write_tables(spark, base, {"yellow_trips": trips_rows})
    d = write_tables(spark, str(tmp_path / "b"), {"yellow_trips": trips_rows,
                                                   "trip_assignments": _assign_all(spark, base)})
    kept = {r.pickup_datetime for r in jobs.drop_overlapping_trips(spark, d).collect()}
    dropped = {ts("2024-03-05 00:10:00"), ts("2024-03-06 00:10:00")}
    assert kept == {r["tpep_pickup_datetime"] for r in trips_rows} - dropped
    seq = {r.trip_key: r.session_seq for r in jobs.vehicle_trip_sessions(spark, d).collect()}
    by_time = {r.pickup_datetime: seq[r.trip_key] for r in jobs.conform_trips(spark, d).collect()}
    assert by_time[ts("2024-03-05 05:40:00")] == 1
    assert by_time[ts("2024-03-05 23:50:00")] == 2
    assert by_time[ts("2024-03-06 00:10:00")] == 2
    assert by_time[ts("2024-03-06 05:20:01")] == 3
    summary = jobs.session_summary(spark, d).orderBy("session_seq").collect()
    assert [s.session_id for s in summary] == ["1-0001", "1-0002", "1-0003"]
    assert summary[0].session_start_ts == ts("2024-03-04 23:45:00")


def test_status_intervals_occupancy_and_economics(spark, tmp_path):
    events = [
        dict(event_id="E1", event_ts=ts("2024-03-05 08:00:00"), status_code="LOGIN", received_ts=ts("2024-03-05 09:00:00")),
        dict(event_id="E3", event_ts=ts("2024-03-05 08:30:00"), status_code="ON_TRIP", zone_id=10,
             received_ts=ts("2024-03-05 08:31:00")),
        dict(event_id="E2", event_ts=ts("2024-03-05 08:01:00"), status_code="AVAILABLE", received_ts=ts("2024-03-05 08:00:00")),
        dict(event_id="E2", event_ts=ts("2024-03-05 08:01:00"), status_code="AVAILABLE", received_ts=ts("2024-03-05 08:00:00")),
        dict(event_id="E4", event_ts=ts("2024-03-05 09:30:00"), status_code="AVAILABLE", zone_id=10,
             received_ts=ts("2024-03-05 09:30:00")),
        dict(event_id="E5", event_ts=ts("2024-03-05 10:05:00"), status_code="LOGOUT", received_ts=ts("2024-03-05 10:05:00")),
    ]
    shifts = [dict(), dict(shift_id="S2", shift_start_ts=ts("2024-03-06 08:00:00"), shift_end_ts=None,
                           derived_end_ts=ts("2024-03-06 09:00:00"))]
    trip = _fleet_trip("2024-03-05 08:30:00", 60, total_amount=200.0, fare_amount=196.5, trip_distance=10.0)
    base = str(tmp_path / "a")
    write_tables(spark, base, {"yellow_trips": [trip]})
    d = write_tables(spark, str(tmp_path / "b"), {
        "yellow_trips": [trip], "status_events": events, "shifts": shifts,
        "trip_assignments": _assign_all(spark, base) * 2, "payment_methods": [dict()], "drivers": [dict()],
        "leases": [dict()],
    })
    iv = {r.interval_id: r for r in jobs.status_intervals(spark, d).collect()}
    assert set(iv) == {"E1", "E2", "E3", "E4", "E5"}
    assert iv["E1"].interval_seconds == 60 and iv["E3"].interval_seconds == 3600
    last = iv["E5"]
    assert last.is_terminal_interval and last.interval_seconds == 0 and last.is_negative_interval
    occ = {r.shift_id: r for r in jobs.shift_occupancy(spark, d).collect()}
    assert occ["S1"].on_trip_seconds == 3600 and occ["S1"].event_count == 5
    empty = occ["S2"]
    assert empty.event_count is None and empty.on_trip_seconds == 0 and empty.unaccounted_seconds == 3600
    econ = {r.shift_id: r for r in jobs.shift_economics(spark, d).collect()}
    s1 = econ["S1"]
    assert s1.trip_count == 1 and s1.gross_revenue == 200.0 and s1.shift_cost == 120.0
    assert s1.revenue_per_online_hour == pytest.approx(100.0)
    assert econ["S2"].trip_count == 0 and econ["S2"].gross_revenue == 0.0


@pytest.mark.parametrize("lease_type,rate,share,expected", [
    ("lease_daily", "120.00", "0.0000", 120.0),
    ("lease_weekly", "840.00", "0.0000", 140.0),
    ("owner_operator", "0.00", "0.1200", 24.0),
])
def test_shift_cost_by_lease(spark, tmp_path, lease_type, rate, share, expected):
    import decimal

    trip = _fleet_trip("2024-03-05 08:30:00", 30, total_amount=200.0, fare_amount=196.5)
    base = str(tmp_path / "a")
    write_tables(spark, base, {"yellow_trips": [trip]})
    d = write_tables(spark, str(tmp_path / "b"), {
        "yellow_trips": [trip], "shifts": [dict()], "trip_assignments": _assign_all(spark, base),
        "payment_methods": [dict()], "drivers": [dict(engagement_type=lease_type)],
        "leases": [dict(lease_type=lease_type, lease_rate=decimal.Decimal(rate), revenue_share_pct=decimal.Decimal(share))],
    })
    s = jobs.shift_economics(spark, d).first()
    assert s.shift_cost == pytest.approx(expected)
    assert s.shift_margin == pytest.approx(200.0 - expected)


def test_zone_daily_lags_count_rows_not_days(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"zone_versions": [dict()], "yellow_trips": [
        _fleet_trip("2024-03-01 10:00:00", 10, total_amount=5.0),
        _fleet_trip("2024-03-03 10:00:00", 10, total_amount=6.0),
        _fleet_trip("2024-03-03 11:00:00", 10, total_amount=7.0),
    ]})
    rows_ = {r.pickup_date: r for r in jobs.agg_trip_zone_daily(spark, d).collect()}
    assert rows_[day("2024-03-03")].prev_day_trip_count == 1
    assert rows_[day("2024-03-03")].trip_count_7d_avg == pytest.approx(1.5)
    assert rows_[day("2024-03-03")].revenue_28d_rolling == pytest.approx(18.0)


def test_weather_day_without_trips(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {
        "weather_daily": [dict(), dict(observation_id="W2", obs_date=day("2024-03-09"), snow_inches=1.0)],
        "zone_versions": [dict()],
        "yellow_trips": [dict()],
    })
    got = {r.observation_id: r for r in jobs.agg_weather_demand_daily(spark, d).collect()}
    assert got["W1"].trip_count == 1 and got["W1"].weather_class == "fair"
    assert got["W2"].trip_count == 0 and got["W2"].total_revenue is None and got["W2"].weather_class == "snow"


def test_driver_occupancy_from_summed_parts(spark, tmp_path):
    shifts = [
        dict(shift_id="S1", shift_start_ts=ts("2024-03-05 06:00:00"), shift_end_ts=ts("2024-03-05 08:00:00")),
        dict(shift_id="S2", shift_start_ts=ts("2024-03-05 12:00:00"), shift_end_ts=ts("2024-03-05 20:00:00")),
    ]
    events = [
        dict(event_id="E1", shift_id="S1", event_ts=ts("2024-03-05 06:00:00"), status_code="ON_TRIP", zone_id=10),
        dict(event_id="E2", shift_id="S1", event_ts=ts("2024-03-05 07:00:00"), status_code="AVAILABLE", zone_id=10),
        dict(event_id="E3", shift_id="S2", event_ts=ts("2024-03-05 12:00:00"), status_code="ON_TRIP", zone_id=10),
        dict(event_id="E4", shift_id="S2", event_ts=ts("2024-03-05 13:00:00"), status_code="AVAILABLE", zone_id=10),
    ]
    d = write_tables(spark, str(tmp_path), {"shifts": shifts, "status_events": events, "drivers": [dict()],
                                            "leases": [dict()], "vehicles": [dict()]})
    daily = jobs.agg_driver_daily(spark, d).first()
    assert daily.occupancy_rate == pytest.approx(0.2)
    assert daily.online_hours == pytest.approx(10.0)


def test_zone_hours_absent_status_is_null_and_month_zero(spark, tmp_path):
    events = [
        dict(event_id="E1", event_ts=ts("2024-03-05 08:00:00"), status_code="AVAILABLE", zone_id=10),
        dict(event_id="E2", event_ts=ts("2024-03-05 09:00:00"), status_code="AVAILABLE", zone_id=10),
    ]
    d = write_tables(spark, str(tmp_path), {"status_events": events, "shifts": [dict()], "zone_versions": [dict()]})
    hourly = jobs.agg_zone_occupancy_hourly(spark, d).collect()
    assert len(hourly) == 2 and all(h.on_trip_hours is None and h.zone_occupancy_rate is None for h in hourly)
    month = jobs.agg_zone_monthly(spark, d).first()
    assert month.on_trip_hours == 0.0 and month.distinct_drivers == 1 and month.total_hours == pytest.approx(2.0)
    assert jobs.check_rollup(spark, d).count() == 0 and jobs.check_ratio(spark, d).count() == 0


def test_revenue_walk_does_not_count_airport_fee_twice(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), {"zone_versions": [dict()], "yellow_trips": [
        dict(fare_amount=10.0, extra=0.0, mta_tax=0.0, tip_amount=0.0, tolls_amount=0.0, improvement_surcharge=0.0,
             congestion_surcharge=0.0, airport_fee=1.75, total_amount=11.75),
    ]})
    walk = {r.component_name: r.amount for r in jobs.mart_revenue_component_bridge(spark, d).collect()}
    assert walk["residual"] == 0.0 and walk["airport_fee"] == 1.75
    assert sum(walk.values()) == pytest.approx(11.75)


def test_net_revenue_per_active_day(spark, tmp_path):
    shifts = [dict(shift_id=f"S{i}", shift_start_ts=ts(f"2024-03-0{i} 08:00:00"), shift_end_ts=ts(f"2024-03-0{i} 10:00:00"))
              for i in range(1, 5)]
    trips_rows = [_fleet_trip(f"2024-03-0{i} 08:30:00", 30, total_amount=250.0, fare_amount=246.5) for i in range(1, 5)]
    base = str(tmp_path / "a")
    write_tables(spark, base, {"yellow_trips": trips_rows})
    keys = {r.pickup_datetime.day: r.trip_key for r in jobs.conform_trips(spark, base).collect()}
    assignments = [dict(assignment_id=f"A{i}", trip_key=keys[i], shift_id=f"S{i}") for i in range(1, 5)]
    d = write_tables(spark, str(tmp_path / "b"), {
        "yellow_trips": trips_rows, "shifts": shifts, "trip_assignments": assignments, "vehicles": [dict()],
        "maintenance_events": [dict()], "payment_methods": [dict()], "drivers": [dict()], "leases": [dict()],
    })
    v = jobs.mart_vehicle_utilisation(spark, d).first()
    assert v.gross_revenue == 1000.0 and v.maintenance_cost == 200.0 and v.active_days == 4
    assert v.net_revenue_per_active_day == pytest.approx(200.0)


def test_join_evidence_worked_example(spark):
    from tripyard.operators.profiling import join_evidence

    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    r = join_evidence(left, "k", right, "k").first()
    assert (r.joined_rows, r.matched_rows, r.unmatched_rows, r.fan_out) == (4, 2, 2, 1.0)
    assert (r.left_rows, r.left_null_keys, r.left_distinct_keys, r.max_right_group) == (4, 1, 2, 2)


def test_incremental_load_high_water_mark_and_rerun(spark, tmp_path):
    from tripyard.sources.sinks import incremental_upsert

    target = str(tmp_path / "fact")
    first = frame(spark, "yellow_trips", dict(tpep_pickup_datetime=ts("2024-03-05 10:00:00")))
    green0 = frame(spark, "green_trips").limit(0)

    def conform(y):
        return trips.conformed(trips.dedup_trips(trips.unify_feeds(y, green0)))

    assert incremental_upsert(spark, conform(first), target, "trip_key", "pickup_datetime", 1) == 1
    later = frame(spark, "yellow_trips",
                  dict(tpep_pickup_datetime=ts("2024-03-05 09:00:00"), total_amount=1.0),
                  dict(tpep_pickup_datetime=ts("2024-03-05 10:00:00"), total_amount=2.0),
                  dict(tpep_pickup_datetime=ts("2024-03-05 10:01:00"), total_amount=3.0))
    incremental_upsert(spark, conform(later), target, "trip_key", "pickup_datetime", 2)
    got = sorted((r.total_amount, r.load_run) for r in spark.read.parquet(target).collect())
    assert got == [(3.0, 2), (13.5, 1)]
    assert incremental_upsert(spark, conform(later), target, "trip_key", "pickup_datetime", 2) == 0
    assert incremental_upsert(spark, conform(later), target, "trip_key", "pickup_datetime", 3) == 0
    assert sorted((r.total_amount, r.load_run) for r in spark.read.parquet(target).collect()) == got
