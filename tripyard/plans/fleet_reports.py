"""Fleet reports: driver, vehicle and garage rollups, zone occupancy and scorecards.

Each level of the pyramid is fed from the one below (driver-day to
driver-month to the scorecard; vehicle-day to vehicle-month to garage-month),
while distinct counts always go back to the finest rows that hold the ids.
Ratios are recomputed from summed parts, never averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    broadcast_if_small,
    cents,
    daypart_code,
    month_start,
    safe_ratio,
    seconds_between,
    week_start_monday,
)
from tripyard.operators.ranking import attach, percent_rank_of, rank_table, row_number_table, tile_of
from tripyard.plans.dims import make_model
from tripyard.session import checkpointed
from tripyard.settings import DEFAULT_RULES, Rules


def _zero_filled(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _exact_money(c: str) -> F.Column:
    return F.sum(cents(c)) / 100.0


def agg_driver_daily(fct_shift: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver and shift day; unknown drivers drop (inner join)."""
    d = drivers.select(
        F.col("driver_id").alias("_did"), "driver_ref", "engagement_type", F.col("home_garage_id").alias("garage_id_home"),
    )
    s = fct_shift.drop("garage_id").join(d, F.col("driver_id") == F.col("_did"))
    g = s.groupBy("shift_date", "driver_id", "driver_ref", "engagement_type", F.col("garage_id_home").alias("garage_id")).agg(
        F.count(F.lit(1)).alias("shift_count"),
        F.count_distinct("vehicle_id").alias("vehicles_driven"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_seconds").alias("_online_s"),
        F.sum("on_trip_seconds").alias("_on_s"),
        F.sum("break_seconds").alias("_break_s"),
        _exact_money("gross_revenue").alias("gross_revenue"),
        _exact_money("tip_revenue").alias("tip_revenue"),
        _exact_money("airport_fee_collected").alias("airport_fee_collected"),
        F.sum("shift_cost").alias("total_cost"),
        F.sum("shift_margin").alias("total_margin"),
        F.sum(cents("paid_miles")).alias("_miles_c"),
        F.count_if(F.col("is_unclosed_shift")).alias("unclosed_shift_count"),
    )
    return g.select(
        "shift_date", "driver_id", "driver_ref", "engagement_type", "garage_id", "shift_count", "vehicles_driven",
        "trip_count",
        (F.col("_online_s") / 3600.0).alias("online_hours"),
        (F.col("_on_s") / 3600.0).alias("on_trip_hours"),
        (F.col("_break_s") / 3600.0).alias("break_hours"),
        "gross_revenue", "tip_revenue", "airport_fee_collected", "total_cost", "total_margin",
        (F.col("_miles_c") / 100.0).alias("paid_miles"),
        "unclosed_shift_count",
        safe_ratio("_on_s", "_online_s").alias("occupancy_rate"),
        safe_ratio("gross_revenue", F.col("_online_s") / 3600.0).alias("revenue_per_online_hour"),
        safe_ratio("gross_revenue", "trip_count").alias("revenue_per_trip"),
    )


def _driver_rollup(daily: DataFrame, period: F.Column, name: str, with_details: bool) -> DataFrame:
    keys = [period.alias(name), "driver_id"]
    if with_details:
        keys += ["driver_ref", "engagement_type", "garage_id"]
    g = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("shift_count").alias("shift_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_hours").alias("online_hours"),
        F.sum("on_trip_hours").alias("on_trip_hours"),
        _exact_money("gross_revenue").alias("gross_revenue"),
        _exact_money("tip_revenue").alias("tip_revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_margin").alias("total_margin"),
        _exact_money("paid_miles").alias("paid_miles"),
    )
    return g


def agg_driver_monthly(daily: DataFrame) -> DataFrame:
    g = _driver_rollup(daily, month_start("shift_date"), "month_start_date", True)
    return g.select(
        "month_start_date", "driver_id", "driver_ref", "engagement_type", "garage_id", "active_days", "shift_count",
        "trip_count", "online_hours", "on_trip_hours", "gross_revenue", "tip_revenue", "total_cost", "total_margin",
        "paid_miles",
        safe_ratio("on_trip_hours", "online_hours").alias("occupancy_rate"),
        safe_ratio("gross_revenue", "online_hours").alias("revenue_per_online_hour"),
        safe_ratio("trip_count", "online_hours").alias("trips_per_online_hour"),
        safe_ratio("total_margin", "gross_revenue").alias("margin_rate"),
    )


def driver_weekly(daily: DataFrame) -> DataFrame:
    g = _driver_rollup(daily, week_start_monday("shift_date"), "week_start_date", False)
    return g.select(
        "week_start_date", "driver_id", "active_days", "shift_count", "trip_count", "online_hours", "on_trip_hours",
        "gross_revenue", "total_cost", "total_margin",
        safe_ratio("on_trip_hours", "online_hours").alias("occupancy_rate"),
        safe_ratio("gross_revenue", "online_hours").alias("revenue_per_online_hour"),
    )


def agg_vehicle_daily(fct_shift: DataFrame, vehicles: DataFrame) -> DataFrame:
    v = vehicles.select(F.col("vehicle_id").alias("_vid"), F.col("garage_id").alias("_vgarage"))
    s = fct_shift.join(v, F.col("vehicle_id") == F.col("_vid"))
    g = s.groupBy("shift_date", "vehicle_id", F.col("_vgarage").alias("garage_id")).agg(
        F.count(F.lit(1)).alias("shift_count"),
        F.count_distinct("driver_id").alias("drivers_used"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_seconds").alias("_online_s"),
        F.sum("on_trip_seconds").alias("_on_s"),
        _exact_money("gross_revenue").alias("gross_revenue"),
        _exact_money("paid_miles").alias("paid_miles"),
        F.sum("odometer_miles").alias("odometer_miles"),
    )
    return g.select(
        "shift_date", "vehicle_id", "garage_id", "shift_count", "drivers_used", "trip_count",
        (F.col("_online_s") / 3600.0).alias("online_hours"),
        (F.col("_on_s") / 3600.0).alias("on_trip_hours"),
        "gross_revenue", "paid_miles", "odometer_miles",
        safe_ratio("_on_s", "_online_s").alias("occupancy_rate"),
        (F.col("_online_s") / 86400.0).alias("asset_utilisation"),
        safe_ratio("paid_miles", "odometer_miles").alias("paid_mile_ratio"),
    )


def garage_daily(vehicle_daily: DataFrame) -> DataFrame:
    g = vehicle_daily.groupBy("shift_date", "garage_id").agg(
        F.count_distinct("vehicle_id").alias("active_vehicles"),
        F.sum("shift_count").alias("shift_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_hours").alias("online_hours"),
        F.sum("on_trip_hours").alias("on_trip_hours"),
        _exact_money("gross_revenue").alias("gross_revenue"),
    )
    return g.withColumn("occupancy_rate", safe_ratio("on_trip_hours", "online_hours")).withColumn(
        "revenue_per_online_hour", safe_ratio("gross_revenue", "online_hours")
    )


def agg_vehicle_monthly(vehicle_daily: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Vehicle-months with activity; downtime is charged wholly to its start month."""
    act = vehicle_daily.groupBy(month_start("shift_date").alias("month_start_date"), "vehicle_id", "garage_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("shift_count").alias("shift_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_hours").alias("online_hours"),
        F.sum("on_trip_hours").alias("on_trip_hours"),
        _exact_money("gross_revenue").alias("gross_revenue"),
        _exact_money("paid_miles").alias("paid_miles"),
    )
    down = maintenance.groupBy(
        F.col("vehicle_id").alias("_mv"), month_start("started_date").alias("_mm")
    ).agg(
        F.sum(F.col("down_days").cast("bigint")).alias("_down"),
        F.sum("cost_usd").alias("_cost"),
    )
    j = act.join(down, (F.col("vehicle_id") == F.col("_mv")) & (F.col("month_start_date") == F.col("_mm")), "left")
    cal = F.dayofmonth(F.last_day("month_start_date")).cast("int")
    down_days = F.coalesce(F.col("_down"), F.lit(0).cast("bigint"))
    avail = (cal - down_days).cast("bigint")
    return j.select(
        "month_start_date", "vehicle_id", "garage_id", "active_days", "shift_count", "trip_count", "online_hours",
        "on_trip_hours", "gross_revenue", "paid_miles",
        down_days.alias("down_days"),
        F.coalesce(F.col("_cost").cast("double"), F.lit(0.0)).alias("maintenance_cost"),
        cal.alias("calendar_days"),
        avail.alias("available_days"),
        safe_ratio("active_days", avail).alias("availability_rate"),
        safe_ratio("on_trip_hours", "online_hours").alias("occupancy_rate"),
        safe_ratio("gross_revenue", "online_hours").alias("revenue_per_online_hour"),
    )


def agg_garage_monthly(vehicle_monthly: DataFrame) -> DataFrame:
    g = vehicle_monthly.groupBy("month_start_date", "garage_id").agg(
        F.count_distinct("vehicle_id").alias("active_vehicles"),
        F.sum("shift_count").alias("shift_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_hours").alias("online_hours"),
        F.sum("on_trip_hours").alias("on_trip_hours"),
        _exact_money("gross_revenue").alias("gross_revenue"),
        F.sum("down_days").alias("down_days"),
        _exact_money("maintenance_cost").alias("maintenance_cost"),
    )
    return g.withColumn("occupancy_rate", safe_ratio("on_trip_hours", "online_hours")).withColumn(
        "revenue_per_online_hour", safe_ratio("gross_revenue", "online_hours")
    )


def _zone_intervals(fct_status_interval: DataFrame, current_zones: DataFrame) -> DataFrame:
    z = broadcast_if_small(current_zones.select(
        F.col("zone_key").alias("_zk"), F.col("location_id"), "zone_name", "borough_name", "is_airport_zone",
    ))
    return fct_status_interval.where(F.col("zone_key").isNotNull()).join(z, F.col("zone_key") == F.col("_zk")).drop("_zk")


def _status_seconds(code: str) -> F.Column:
    # No otherwise: a group without this status sums to NULL, not 0.
    return F.sum(F.when(F.col("status_code") == code, F.col("interval_seconds")))


def zone_hourly_seconds(zone_intervals: DataFrame) -> DataFrame:
    return zone_intervals.groupBy("interval_date", "interval_hour", "location_id", "zone_name", "borough_name").agg(
        F.count(F.lit(1)).alias("interval_count"),
        F.count_distinct("driver_id").alias("distinct_drivers"),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        F.sum("interval_seconds").alias("_total_s"),
        _status_seconds("ON_TRIP").alias("_on_s"),
        _status_seconds("AVAILABLE").alias("_avail_s"),
        _status_seconds("BREAK").alias("_break_s"),
    )


def agg_zone_occupancy_hourly(fct_status_interval: DataFrame, current_zones: DataFrame) -> DataFrame:
    """Per zone, date and start hour; an interval counts wholly in its start hour."""
    return _hourly_report(zone_hourly_seconds(_zone_intervals(fct_status_interval, current_zones)))


def zone_hour_split_occupancy(intervals: DataFrame, current_zones: DataFrame) -> DataFrame:
    """Per zone, date and clock hour, with each status interval split across
    the hours it spans: an hour gets only the part of the interval inside it,
    where the start-hour report puts a long interval wholly in its first hour.

    An interval counts in every hour it has time in; one without time (zero
    length, negative, or missing an end) counts once, in its start hour.
    Each piece is measured as the difference of two whole-second offsets from
    the interval's start, so an interval's pieces add up exactly to its
    ``interval_seconds`` and zone totals equal the start-hour report's.
    An interval expands to at most its own length in hours, which its shift
    bounds; the zones are joined by a size-checked broadcast on location."""
    z = broadcast_if_small(current_zones.select(
        F.col("location_id").alias("_zl"), "location_id", "zone_name", "borough_name",
    ))
    iv = intervals.join(z, F.col("zone_id") == F.col("_zl")).drop("_zl")
    start, end = F.col("interval_start_ts"), F.col("interval_end_ts")
    timed = F.coalesce(F.col("interval_seconds") > 0, F.lit(False))
    one_hour = F.expr("INTERVAL 1 HOUR")
    hours = F.when(timed, F.sequence(F.date_trunc("hour", start), F.date_trunc("hour", end), one_hour)) \
        .otherwise(F.array(F.date_trunc("hour", start)))
    h = F.col("_h")
    piece = F.when(
        timed, seconds_between(start, F.least(end, h + one_hour)) - seconds_between(start, F.greatest(start, h))
    ).otherwise(F.col("interval_seconds"))
    pieces = (
        iv.select("driver_id", "vehicle_id", "status_code", "location_id", "zone_name", "borough_name",
                  "interval_seconds", start, end, F.explode(hours).alias("_h"))
        .withColumn("_piece", piece)
        .where(~timed | (F.col("_piece") > 0))
        .select(
            F.to_date(h).alias("interval_date"), F.hour(h).cast("int").alias("interval_hour"),
            "location_id", "zone_name", "borough_name", "driver_id", "vehicle_id", "status_code",
            F.col("_piece").alias("interval_seconds"),
        )
    )
    return _hourly_report(zone_hourly_seconds(pieces))


def _hourly_report(h: DataFrame) -> DataFrame:
    return h.select(
        "interval_date", "interval_hour", "location_id", daypart_code("interval_hour").alias("daypart_code"),
        "zone_name", "borough_name", "interval_count", "distinct_drivers", "distinct_vehicles",
        (F.col("_total_s") / 3600.0).alias("total_hours"),
        (F.col("_on_s") / 3600.0).alias("on_trip_hours"),
        (F.col("_avail_s") / 3600.0).alias("available_hours"),
        (F.col("_break_s") / 3600.0).alias("break_hours"),
        safe_ratio("_on_s", "_total_s").alias("zone_occupancy_rate"),
    )


def agg_zone_monthly(hourly: DataFrame, fct_status_interval: DataFrame, current_zones: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Zone-months in the window: hours summed from the hourly rows (NULL as 0),
    distinct drivers and vehicles counted from the intervals themselves."""
    lo, hi = rules.report_start.date(), rules.report_end.date()
    hw = hourly.where((F.col("interval_date") >= F.lit(lo)) & (F.col("interval_date") < F.lit(hi)))
    z = _zero_filled
    hours = hw.groupBy(month_start("interval_date").alias("month_start_date"), "location_id").agg(
        F.sum(z("total_hours")).alias("total_hours"),
        F.sum(z("on_trip_hours")).alias("on_trip_hours"),
        F.sum(z("available_hours")).alias("available_hours"),
        F.sum(z("break_hours")).alias("break_hours"),
    )
    zi = _zone_intervals(fct_status_interval, current_zones).where(
        (F.col("interval_date") >= F.lit(lo)) & (F.col("interval_date") < F.lit(hi))
    )
    ids = zi.groupBy(
        month_start("interval_date").alias("_m"), F.col("location_id").alias("_l"), "zone_name", "borough_name", "is_airport_zone",
    ).agg(
        F.count_distinct("driver_id").alias("distinct_drivers"),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
    )
    j = hours.join(ids, (F.col("month_start_date") == F.col("_m")) & (F.col("location_id") == F.col("_l")))
    return j.select(
        "month_start_date", "location_id", "zone_name", "borough_name", "is_airport_zone",
        "total_hours", "on_trip_hours", "available_hours", "break_hours",
        (F.col("total_hours") - F.col("on_trip_hours") - F.col("available_hours") - F.col("break_hours")).alias("other_hours"),
        "distinct_drivers", "distinct_vehicles",
        safe_ratio("on_trip_hours", "total_hours").alias("zone_utilization_rate"),
    )


def approx_zone_month_distinct_drivers(fct_status_interval: DataFrame, current_zones: DataFrame,
                                       rules: Rules = DEFAULT_RULES, rsd: float = 0.01) -> DataFrame:
    """Zone-month distinct drivers and vehicles from mergeable HyperLogLog sketches."""
    lo, hi = rules.report_start.date(), rules.report_end.date()
    zi = _zone_intervals(fct_status_interval, current_zones).where(
        (F.col("interval_date") >= F.lit(lo)) & (F.col("interval_date") < F.lit(hi))
    )
    return zi.groupBy(month_start("interval_date").alias("month_start_date"), "location_id").agg(
        F.approx_count_distinct("driver_id", rsd).alias("approx_distinct_drivers"),
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_distinct_vehicles"),
    )


def _ranked(df: DataFrame, part: list[str], id_col: str) -> DataFrame:
    """Fleet and garage rank by revenue per hour (descending, NULLs last),
    quartile (ascending, ties by id, 4 best) and occupancy percent rank.

    Computed with the distributed rank operators, so neither the fleet-wide
    ranking nor a large garage or month is sorted in a single task."""
    rph = "revenue_per_online_hour"
    ids = part + [id_col]
    # The input is already at ranking grain; cutting its lineage keeps the
    # rank tables from repeating the upstream plan.
    base = checkpointed(df)
    tables = [
        rank_table(base, ids, part, rph, True, "fleet_rank"),
        rank_table(base, ids, part + ["garage_id"], rph, True, "garage_rank"),
        row_number_table(base, ids, part, rph, [id_col], "_qrn"),
        rank_table(base, ids, part, "occupancy_rate", False, "_occ_rank"),
    ]
    r = base
    for t in tables:
        r = attach(r, t, ids)
    return (
        r.withColumn("revenue_quartile", tile_of("_qrn", "_qrn_n", 4))
        .withColumn("occupancy_percentile", percent_rank_of("_occ_rank", "_occ_rank_n"))
        .drop("fleet_rank_n", "garage_rank_n", "_qrn", "_qrn_n", "_occ_rank", "_occ_rank_n")
    )


def mart_driver_scorecard(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whole-period driver totals, ratios and ranks.

    The input is first reduced to one row per driver by a partially
    aggregated group-by; ranks are then computed without a single-task sort."""
    g = monthly.groupBy("driver_id", "driver_ref", "engagement_type", "garage_id").agg(
        F.sum("active_days").alias("active_days"),
        F.sum("shift_count").alias("shift_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_hours").alias("online_hours"),
        F.sum("on_trip_hours").alias("on_trip_hours"),
        _exact_money("gross_revenue").alias("gross_revenue"),
        _exact_money("tip_revenue").alias("tip_revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_margin").alias("total_margin"),
        _exact_money("paid_miles").alias("paid_miles"),
    )
    r = g.select(
        "*",
        safe_ratio("on_trip_hours", "online_hours").alias("occupancy_rate"),
        safe_ratio("gross_revenue", "online_hours").alias("revenue_per_online_hour"),
        safe_ratio("gross_revenue", "trip_count").alias("revenue_per_trip"),
        safe_ratio("trip_count", "online_hours").alias("trips_per_online_hour"),
        safe_ratio("tip_revenue", "gross_revenue").alias("tip_share"),
        (F.col("online_hours") < rules.ranking_floor_hours).alias("is_below_ranking_floor"),
    )
    return _ranked(r, [], "driver_id").select(
        "driver_id", "garage_id", "online_hours", "gross_revenue", "trip_count", "occupancy_rate",
        "revenue_per_online_hour", "revenue_per_trip", "trips_per_online_hour", "tip_share",
        "is_below_ranking_floor", "fleet_rank", "garage_rank", "revenue_quartile", "occupancy_percentile",
    )


def vehicle_monthly_scorecard(vehicle_monthly: DataFrame) -> DataFrame:
    """Vehicles ranked within each month."""
    return _ranked(vehicle_monthly, ["month_start_date"], "vehicle_id").select(
        "month_start_date", "vehicle_id", "garage_id", "online_hours", "gross_revenue", "occupancy_rate",
        "revenue_per_online_hour", "fleet_rank", "garage_rank", "revenue_quartile", "occupancy_percentile",
    )


def mart_vehicle_utilisation(vehicle_monthly: DataFrame, vehicles: DataFrame) -> DataFrame:
    v = vehicles.select(
        F.col("vehicle_id").alias("_vid"), "medallion_number", make_model().alias("make_model"), "fuel_type",
        F.col("garage_id").alias("_vgarage"),
    )
    j = vehicle_monthly.join(v, F.col("vehicle_id") == F.col("_vid"))
    g = j.groupBy("vehicle_id", "medallion_number", "make_model", "fuel_type", F.col("_vgarage").alias("garage_id")).agg(
        F.sum("active_days").alias("active_days"),
        F.sum("shift_count").alias("shift_count"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("online_hours").alias("online_hours"),
        F.sum("on_trip_hours").alias("on_trip_hours"),
        F.sum(cents("gross_revenue")).alias("_gross_c"),
        F.sum("down_days").alias("down_days"),
        F.sum(cents("maintenance_cost")).alias("_maint_c"),
        F.sum("available_days").alias("available_days"),
    )
    return g.select(
        "vehicle_id", "medallion_number", "make_model", "fuel_type", "garage_id", "active_days", "trip_count",
        "online_hours",
        (F.col("_gross_c") / 100.0).alias("gross_revenue"),
        "down_days",
        (F.col("_maint_c") / 100.0).alias("maintenance_cost"),
        safe_ratio("on_trip_hours", "online_hours").alias("occupancy_rate"),
        safe_ratio("active_days", "available_days").alias("availability_rate"),
        safe_ratio(F.col("_gross_c") / 100.0, "online_hours").alias("revenue_per_online_hour"),
        safe_ratio((F.col("_gross_c") - F.col("_maint_c")) / 100.0, "active_days").alias("net_revenue_per_active_day"),
    )
