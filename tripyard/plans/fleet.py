"""Fleet models: shifts, status events and their intervals, shift occupancy
and economics, the shift, interval and maintenance facts, and the vehicle
trip sequences (overlaps, sessions, containment, derived events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    broadcast_if_small,
    date_key,
    daypart_code,
    exact_sum,
    safe_ratio,
    seconds_between,
)
from tripyard.operators.membership import split_by_keys
from tripyard.operators.sequences import contained_in, drop_overlaps, sessionize, with_next
from tripyard.settings import DEFAULT_RULES, Rules

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _zero_double(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def stage_shifts(shifts: DataFrame) -> DataFrame:
    eff_end = F.coalesce(F.col("shift_end_ts"), F.col("derived_end_ts"))
    return shifts.select(
        "shift_id", "vehicle_id", "driver_id",
        F.to_date("shift_start_ts").alias("shift_date"),
        "shift_start_ts",
        eff_end.alias("effective_end_ts"),
        F.col("shift_end_ts").isNull().alias("is_unclosed_shift"),
        seconds_between(F.col("shift_start_ts"), eff_end).alias("shift_seconds"),
        (F.col("odometer_end") - F.col("odometer_start")).alias("odometer_miles"),
        "shift_end_ts", "derived_end_ts",
    )


def stage_status_events(events: DataFrame) -> DataFrame:
    """One row per event id (repeated deliveries are identical rows)."""
    return events.dropDuplicates(["event_id"]).select(
        "event_id", "shift_id", "driver_id", "vehicle_id", "event_ts", "status_code", "zone_id", "received_ts",
        seconds_between(F.col("event_ts"), F.col("received_ts")).alias("skew_seconds"),
        (F.col("status_code") == "ON_TRIP").alias("is_occupied"),
        F.col("status_code").isin("AVAILABLE", "DISPATCHED").alias("is_available"),
    )


def stage_maintenance(maintenance: DataFrame) -> DataFrame:
    return maintenance.select(
        "maintenance_id", "vehicle_id", "started_date", "down_days",
        F.date_add(F.col("started_date"), F.col("down_days")).alias("ended_date"),
        "maintenance_type", "cost_usd",
    )


def stage_vehicles(vehicles: DataFrame) -> DataFrame:
    return vehicles.select(
        "vehicle_id", "medallion_number", "garage_id", "fuel_type", "in_service_date", "retired_date",
        F.col("retired_date").isNull().alias("is_in_service"),
    )


def status_intervals(events: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each event lasts until the shift's next event by (event_ts, event_id);
    the last one until the shift's effective end.  Arrival order is ignored.
    Events of unknown shifts drop.  The next event is found per (shift, event
    hour), with an hour's last event taking the first event of the shift's
    next busy hour, so a shift flooded with events is still spread over many
    tasks."""
    s = shifts.select(F.col("shift_id").alias("_sid"), "effective_end_ts")
    e = (
        events.join(s, F.col("shift_id") == F.col("_sid")).drop("_sid")
        .withColumn("_hour", F.date_trunc("hour", "event_ts"))
    )
    nxt = with_next(e, "shift_id", "_hour", ["event_ts", "event_id"], ["event_ts"])
    out = (
        nxt.withColumn("interval_end_ts", F.coalesce(F.col("next_event_ts"), F.col("effective_end_ts")))
        .withColumn("is_terminal_interval", F.col("next_event_ts").isNull())
        .withColumn("_raw", seconds_between(F.col("event_ts"), F.col("interval_end_ts")))
    )
    return out.select(
        F.col("event_id").alias("interval_id"),
        "shift_id", "driver_id", "vehicle_id", "status_code", "zone_id",
        F.col("event_ts").alias("interval_start_ts"),
        "interval_end_ts",
        "is_terminal_interval",
        F.greatest(F.col("_raw"), F.lit(0).cast("bigint")).alias("interval_seconds"),
        (F.col("_raw") < 0).alias("is_negative_interval"),
        "skew_seconds",
        F.to_date("event_ts").alias("interval_date"),
        F.hour("event_ts").cast("int").alias("interval_hour"),
    )


def _sum_status(*codes: str) -> F.Column:
    return F.sum(F.when(F.col("status_code").isin(*codes), F.col("interval_seconds")).otherwise(_zero()))


def shift_occupancy(shifts: DataFrame, intervals: DataFrame) -> DataFrame:
    per_shift = intervals.groupBy(F.col("shift_id").alias("_sid")).agg(
        _sum_status("ON_TRIP").alias("_on"),
        _sum_status("AVAILABLE", "DISPATCHED").alias("_avail"),
        _sum_status("BREAK").alias("_brk"),
        _sum_status("DISPATCHED").alias("_disp"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("is_negative_interval")).alias("_neg"),
    )
    j = shifts.join(per_shift, F.col("shift_id") == F.col("_sid"), "left")
    on, av, br = (F.coalesce(F.col(c), _zero()) for c in ("_on", "_avail", "_brk"))
    online = F.col("shift_seconds")
    return j.select(
        "shift_id", "driver_id", "vehicle_id", "shift_date",
        online.alias("online_seconds"),
        on.alias("on_trip_seconds"),
        av.alias("available_seconds"),
        br.alias("break_seconds"),
        F.coalesce(F.col("_disp"), _zero()).alias("dispatch_seconds"),
        (online - on - av - br).alias("unaccounted_seconds"),
        safe_ratio(on, online).alias("occupancy_rate"),
        safe_ratio(av, online).alias("idle_rate"),
        "event_count",
        F.coalesce(F.col("_neg"), _zero()).alias("negative_interval_count"),
        # Carried for the shift fact, so it needs no second join to the shifts.
        "is_unclosed_shift", "odometer_miles",
    )


OCCUPANCY_COLUMNS = [
    "shift_id", "driver_id", "vehicle_id", "shift_date", "online_seconds", "on_trip_seconds", "available_seconds",
    "break_seconds", "dispatch_seconds", "unaccounted_seconds", "occupancy_rate", "idle_rate", "event_count",
    "negative_interval_count",
]
ECONOMICS_COLUMNS = [
    "shift_id", "trip_count", "gross_revenue", "fare_revenue", "tip_revenue", "airport_fee_collected",
    "surcharge_collected", "recognised_revenue", "paid_miles", "paid_seconds", "lease_type", "shift_cost",
    "shift_margin", "revenue_per_online_hour", "revenue_per_paid_mile",
]


def shift_economics(occupancy: DataFrame, assignments: DataFrame, trip_fares: DataFrame,
                    drivers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Money per shift from its assigned trips, charged the driver's lease.

    Returns the shift ledger: the occupancy columns followed by the money
    columns (``ECONOMICS_COLUMNS``) and the driver's home garage.  Trips are
    summed per shift before joining to the shifts, so the join sees one row
    per shift; lease terms and garage come from one broadcast of the driver
    dimension (one lease per driver)."""
    a = assignments.select("shift_id", "trip_key")
    # Few of all trips are assigned; the others are left out before the shuffle.
    t = split_by_keys(trip_fares, "trip_key", a)[0].select(
        F.col("trip_key").alias("_tk"), "total_amount", "fare_amount", "tip_amount", "airport_fee_filled",
        "total_surcharges", "counts_as_revenue", "trip_distance", "trip_seconds",
    )
    per_shift = (
        a.join(t, F.col("trip_key") == F.col("_tk"))
        .groupBy(F.col("shift_id").alias("_sid"))
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            exact_sum("total_amount").alias("_gross"),
            exact_sum("fare_amount").alias("_fare"),
            exact_sum("tip_amount").alias("_tip"),
            exact_sum("airport_fee_filled").alias("_apt"),
            exact_sum("total_surcharges").alias("_sur"),
            exact_sum(F.when(F.col("counts_as_revenue"), F.col("total_amount")).otherwise(F.lit(0.0))).alias("_rec"),
            exact_sum("trip_distance").alias("_miles"),
            F.sum("trip_seconds").alias("_secs"),
        )
    )
    lease = broadcast_if_small(drivers.select(
        F.col("driver_id").alias("_did"), "lease_type", "lease_rate", "revenue_share_pct", "garage_id",
    ))
    j = (
        occupancy.join(per_shift, F.col("shift_id") == F.col("_sid"), "left")
        .join(lease, F.col("driver_id") == F.col("_did"), "left")
    )
    z = _zero_double
    gross = z("_gross")
    cost = (
        F.when(F.col("lease_type") == "lease_daily", F.col("lease_rate").cast("double"))
        .when(F.col("lease_type") == "lease_weekly", F.col("lease_rate").cast("double") / F.lit(float(rules.shifts_per_lease_week)))
        .when(F.col("lease_type") == "owner_operator", gross * F.col("revenue_share_pct").cast("double"))
    )
    return j.select(
        *[c for c in occupancy.columns],
        F.coalesce(F.col("_trips"), _zero()).alias("trip_count"),
        gross.alias("gross_revenue"),
        z("_fare").alias("fare_revenue"),
        z("_tip").alias("tip_revenue"),
        z("_apt").alias("airport_fee_collected"),
        z("_sur").alias("surcharge_collected"),
        z("_rec").alias("recognised_revenue"),
        z("_miles").alias("paid_miles"),
        F.coalesce(F.col("_secs"), _zero()).alias("paid_seconds"),
        "lease_type",
        cost.alias("shift_cost"),
        (gross - cost).alias("shift_margin"),
        F.try_divide(gross, F.col("online_seconds") / F.lit(3600.0)).alias("revenue_per_online_hour"),
        F.try_divide(gross, z("_miles")).alias("revenue_per_paid_mile"),
        "garage_id",
    )


def fct_shift(ledger: DataFrame) -> DataFrame:
    """The shift fact, selected from the shift ledger (one row per shift)."""
    return ledger.select(
        "shift_id", date_key("shift_date").alias("shift_date_key"), "shift_date", "driver_id", "vehicle_id", "garage_id",
        "is_unclosed_shift", "online_seconds", "on_trip_seconds", "available_seconds", "break_seconds",
        "trip_count", "gross_revenue", "tip_revenue", "airport_fee_collected", "shift_cost", "shift_margin",
        "paid_miles", "odometer_miles",
        F.try_divide(F.col("paid_miles"), F.col("odometer_miles")).alias("paid_mile_ratio"),
        "negative_interval_count",
    )


def fct_status_interval(intervals: DataFrame, current_zones: DataFrame) -> DataFrame:
    """Interval fact keyed to each zone's current version (not the one in force then)."""
    z = broadcast_if_small(current_zones.select(F.col("location_id").alias("_zl"), "zone_key"))
    return intervals.join(z, F.col("zone_id") == F.col("_zl"), "left").select(
        "interval_id", "shift_id", "driver_id", "vehicle_id", "status_code",
        date_key("interval_date").alias("date_key"), "interval_date", "interval_hour",
        daypart_code("interval_hour").alias("daypart_code"),
        "zone_id", "zone_key", "interval_seconds", "is_negative_interval",
    )


def fct_maintenance(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    v = vehicles.select(F.col("vehicle_id").alias("_vid"), "garage_id")
    return maintenance.join(v, F.col("vehicle_id") == F.col("_vid"), "left").select(
        "maintenance_id", "vehicle_id", "garage_id", date_key("started_date").alias("started_date_key"),
        "started_date", "ended_date", "down_days", "maintenance_type", "cost_usd",
    )


def vehicle_trips(assignments: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct (vehicle, trip) pairs of the assignments with the trip's times, zones and distance."""
    vt = assignments.select("vehicle_id", "trip_key").distinct()
    t = trips.select(
        F.col("trip_key").alias("_tk"), "pickup_datetime", "dropoff_datetime", "trip_distance",
        "pickup_location_id", "dropoff_location_id",
    )
    return (
        vt.join(t, F.col("trip_key") == F.col("_tk"))
        .drop("_tk")
        .withColumn("pickup_day", F.to_date("pickup_datetime"))
    )


def drop_overlapping_trips(vtrips: DataFrame) -> DataFrame:
    kept = drop_overlaps(vtrips, "vehicle_id", "pickup_day", ["pickup_datetime", "trip_key"],
                         "pickup_datetime", "dropoff_datetime")
    return kept.select("vehicle_id", "trip_key", "pickup_datetime", "dropoff_datetime")


def vehicle_trip_sessions(vtrips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sessionize(vtrips, "vehicle_id", "pickup_day", ["pickup_datetime", "trip_key"],
                      "pickup_datetime", "dropoff_datetime", rules.session_gap_seconds)


def driver_lease_history(shifts: DataFrame, economics: DataFrame, leases: DataFrame) -> DataFrame:
    """Per shift: the lease in force on its date, its cost under that lease, and the margin left of its revenue.

    Of several leases in force the latest start wins, then the larger id.  Without one the lease, cost and margin are
    NULL.  Both days of a lease count; an open lease has no end.
    """
    # A driver has few leases, so they travel as one list, latest first, and no shift is repeated.
    held = leases.groupBy("driver_id").agg(F.sort_array(F.collect_list(F.struct(
        "lease_start_date", "lease_id", "lease_end_date", "lease_type", "lease_rate", "revenue_share_pct")), asc=False).alias("_leases"))
    revenue = economics.select("shift_id", F.col("gross_revenue").alias("_revenue"))
    dated = (shifts.select("shift_id", "driver_id", F.to_date("shift_start_ts").alias("shift_date"))
             .join(held, "driver_id", "left").join(revenue, "shift_id", "left"))
    in_force = F.filter("_leases", lambda x: (x["lease_start_date"] <= F.col("shift_date"))
                        & (x["lease_end_date"].isNull() | (x["lease_end_date"] >= F.col("shift_date"))))
    rows = dated.withColumn("_l", F.get(in_force, F.lit(0))).withColumn("gross_revenue", F.coalesce("_revenue", F.lit(0.0)))
    rate, kind = F.col("_l.lease_rate").cast("double"), F.col("_l.lease_type")
    cost = (F.when(kind == "lease_daily", rate).when(kind == "lease_weekly", rate / 6)
            .when(kind == "owner_operator", F.col("gross_revenue") * F.col("_l.revenue_share_pct").cast("double")))
    return rows.select("shift_id", "driver_id", "shift_date", F.col("_l.lease_id").alias("lease_id"), kind.alias("lease_type"),
                       "gross_revenue", cost.alias("shift_cost"), (F.col("gross_revenue") - cost).alias("shift_margin"))


def session_summary(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    g = sessions.groupBy("vehicle_id", "session_seq").agg(
        F.min("pickup_datetime").alias("_first"),
        F.max("dropoff_datetime").alias("_last"),
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("trip_distance").alias("total_miles"),
    )
    return g.select(
        F.format_string("%d-%04d", "vehicle_id", "session_seq").alias("session_id"),
        "vehicle_id", "session_seq",
        (F.col("_first") - F.expr(f"INTERVAL {rules.session_pad_before_minutes} MINUTES")).alias("session_start_ts"),
        (F.col("_last") + F.expr(f"INTERVAL {rules.session_pad_after_minutes} MINUTES")).alias("session_end_ts"),
        "trip_count", "total_miles",
    )


def assign_trips_to_shifts(assignments: DataFrame, trips: DataFrame, staged_shifts: DataFrame) -> DataFrame:
    """Every shift of the assignment's vehicle that wholly contains its trip."""
    t = trips.select(F.col("trip_key").alias("_tk"), "pickup_datetime", "dropoff_datetime")
    rows = assignments.select("assignment_id", "trip_key", "vehicle_id", F.col("shift_id").alias("assigned_shift_id")) \
        .join(t, F.col("trip_key") == F.col("_tk")).drop("_tk")
    shifts = staged_shifts.select(
        "vehicle_id", F.col("shift_id").alias("containing_shift_id"),
        F.col("shift_start_ts").alias("_s"), F.col("effective_end_ts").alias("_e"),
    )
    pairs = contained_in(rows, shifts, "vehicle_id", "pickup_datetime", "dropoff_datetime", "_s", "_e")
    return pairs.select(
        "assignment_id", "trip_key", "vehicle_id", "containing_shift_id",
        (F.col("containing_shift_id") == F.col("assigned_shift_id")).alias("is_assigned_shift"),
    )


# Tie order of derived events at the same instant.
_EVENT_RANK = {"LOGIN": 0, "SIGNON_AVAILABLE": 1, "DISPATCHED": 2, "ON_TRIP": 3, "AVAILABLE": 4, "BREAK": 5, "LOGOUT": 6}


def derive_status_events(staged_shifts: DataFrame, assignments: DataFrame, trips: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The status sequence a shift implies from its sign-on, assigned trips and logout."""
    t = trips.select(F.col("trip_key").alias("_tk"), "pickup_datetime", "dropoff_datetime",
                     "pickup_location_id", "dropoff_location_id")
    s = staged_shifts.select(F.col("shift_id").alias("_sid"), "shift_start_ts", "shift_end_ts")
    st = (
        assignments.select("shift_id", "trip_key")
        .join(t, F.col("trip_key") == F.col("_tk")).drop("_tk")
        .join(s.select("_sid"), F.col("shift_id") == F.col("_sid")).drop("_sid")
    )
    w = Window.partitionBy("shift_id").orderBy("pickup_datetime", "trip_key")
    st = st.withColumn("_trip_no", F.row_number().over(w)).withColumn("_next_pickup", F.lead("pickup_datetime").over(w))
    gap = seconds_between(F.col("dropoff_datetime"), F.col("_next_pickup"))
    brk = F.col("_next_pickup").isNotNull() & (gap > rules.break_after_gap_minutes * 60)

    def ev(code, ts, zone, rank, cond=None):
        return F.when(cond, F.struct(ts.alias("ts"), F.lit(code).alias("code"), zone.alias("zone"), F.lit(rank).alias("rank"))) \
            if cond is not None else F.struct(ts.alias("ts"), F.lit(code).alias("code"), zone.alias("zone"), F.lit(rank).alias("rank"))

    trip_events = st.select(
        "shift_id", "_trip_no",
        F.explode(F.filter(F.array(
            ev("DISPATCHED", F.col("pickup_datetime") - F.expr(f"INTERVAL {rules.dispatch_lead_minutes} MINUTES"),
               F.col("pickup_location_id"), _EVENT_RANK["DISPATCHED"]),
            ev("ON_TRIP", F.col("pickup_datetime"), F.col("pickup_location_id"), _EVENT_RANK["ON_TRIP"]),
            ev("AVAILABLE", F.col("dropoff_datetime"), F.col("dropoff_location_id"), _EVENT_RANK["AVAILABLE"]),
            ev("BREAK", F.col("dropoff_datetime") + F.expr("INTERVAL 1 MINUTE"), F.col("dropoff_location_id"),
               _EVENT_RANK["BREAK"], brk),
        ), lambda x: x.isNotNull())).alias("e"),
    )
    null_zone = F.lit(None).cast("int")
    shift_events = staged_shifts.select(
        "shift_id", F.lit(0).alias("_trip_no"),
        F.explode(F.filter(F.array(
            ev("LOGIN", F.col("shift_start_ts"), null_zone, _EVENT_RANK["LOGIN"]),
            ev("AVAILABLE", F.col("shift_start_ts") + F.expr("INTERVAL 1 MINUTE"), null_zone, _EVENT_RANK["SIGNON_AVAILABLE"]),
            ev("LOGOUT", F.col("shift_end_ts"), null_zone, _EVENT_RANK["LOGOUT"], F.col("shift_end_ts").isNotNull()),
        ), lambda x: x.isNotNull())).alias("e"),
    )
    allev = trip_events.unionByName(shift_events)
    order = Window.partitionBy("shift_id").orderBy(F.col("e.ts"), F.col("e.rank"), F.col("_trip_no"))
    return allev.select(
        "shift_id",
        F.row_number().over(order).cast("int").alias("event_seq"),
        F.col("e.ts").alias("event_ts"),
        F.col("e.code").alias("status_code"),
        F.col("e.zone").cast("int").alias("zone_id"),
    )


def vehicle_downtime_daily(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per vehicle and calendar day under maintenance.

    Each downtime range [started_date, started_date + down_days) is expanded
    to its days (at most the longest repair, so the expansion is bounded per
    event) and grouped by vehicle and day, so overlapping ranges count a day
    once and downtime is placed in the month it actually falls in.
    """
    days = maintenance.where(F.col("down_days") > 0).select(
        "vehicle_id", "maintenance_id",
        F.explode(F.sequence(F.col("started_date"), F.date_add(F.col("started_date"), F.col("down_days") - 1))).alias("down_date"),
    )
    per_day = days.groupBy("vehicle_id", "down_date").agg(F.count(F.lit(1)).alias("covering_events"))
    v = vehicles.select(F.col("vehicle_id").alias("_vid"), "garage_id")
    return per_day.join(v, F.col("vehicle_id") == F.col("_vid"), "left").select(
        "vehicle_id", "garage_id", "down_date", F.trunc("down_date", "month").alias("month_start_date"), "covering_events",
    )


def empty_car_moves(assignments: DataFrame, trips: DataFrame) -> DataFrame:
    """Moves without a passenger: from a trip's dropoff zone to the pickup zone of the shift's next trip.

    A next pickup before the dropoff is no move.  The median is exact; its aggregate keeps one counter per distinct
    number of seconds, which a shift's length bounds.
    """
    legs = assignments.select("shift_id", "trip_key").distinct().join(
        trips.select("trip_key", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"), "trip_key")
    legs = legs.withColumn("hour", F.date_trunc("hour", "pickup_datetime")).withColumn("start", F.col("pickup_datetime"))
    moves = with_next(legs, "shift_id", "hour", ["pickup_datetime", "dropoff_datetime", "trip_key"], ["start", "pickup_location_id"])
    idle = seconds_between("dropoff_datetime", "next_start")
    return moves.withColumn("idle", idle).where("idle >= 0").groupBy(
        F.col("dropoff_location_id").alias("from_location_id"), F.col("next_pickup_location_id").alias("to_location_id"),
    ).agg(
        F.count(F.lit(1)).alias("move_count"),
        (F.sum("idle") / 60.0).alias("idle_minutes"),
        (F.median("idle") / 60.0).alias("median_idle_minutes"),
    )
