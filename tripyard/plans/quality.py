"""The warehouse's declared data tests, as Spark jobs over the built models.

Each ``check_*`` returns the violating rows (or a one-row verdict) for every
instance the warehouse declares; ``run_assertions`` runs them all and reports
one verdict row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators import checks
from tripyard.plans import fleet_reports
from tripyard.plans.data_tests import side_by_side
from tripyard.plans.warehouse import Warehouse
from tripyard.settings import ACCEPTED_RATE_CODES, ENGAGEMENT_TYPES, STATUS_CODES

FRESHNESS_NOW = dt.datetime(2024, 8, 6)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tag(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)


def check_unique(w: Warehouse) -> DataFrame:
    instances = [("trip_assignments", "assignment_id"), ("status_events", "event_id"), ("leases", "driver_id")]
    return _union([
        _tag(checks.duplicate_values(w.source(t), c), table_name=t, column_name=c) for t, c in instances
    ])


def check_not_null(w: Warehouse) -> DataFrame:
    shifts, events = w.source("shifts"), w.source("status_events")
    parts = [
        _tag(checks.null_rows(shifts, "shift_end_ts", "shift_id"), table_name="shifts", column_name="shift_end_ts"),
        _tag(checks.null_rows(shifts, "odometer_end", "shift_id"), table_name="shifts", column_name="odometer_end"),
        _tag(
            checks.null_rows(events, "zone_id", "event_id", F.col("status_code").isin("ON_TRIP", "DISPATCHED")),
            table_name="status_events", column_name="zone_id",
        ),
    ]
    return _union(parts)


def check_accepted_values(w: Warehouse) -> DataFrame:
    instances = [
        ("yellow_trips", "ratecodeid", list(ACCEPTED_RATE_CODES)),
        ("green_trips", "ratecodeid", list(ACCEPTED_RATE_CODES)),
        ("status_events", "status_code", list(STATUS_CODES)),
        ("drivers", "engagement_type", list(ENGAGEMENT_TYPES)),
    ]
    return _union([
        _tag(checks.unaccepted_values(w.source(t), c, vals), table_name=t, column_name=c) for t, c, vals in instances
    ])


def check_relationships(w: Warehouse) -> DataFrame:
    instances = [
        ("status_events", "shift_id", w.source("shifts"), "shift_id"),
        ("trip_assignments", "trip_key", w.conformed_trips, "trip_key"),
        ("trip_assignments", "shift_id", w.source("shifts"), "shift_id"),
        ("shifts", "vehicle_id", w.source("vehicles"), "vehicle_id"),
        ("shifts", "driver_id", w.source("drivers"), "driver_id"),
        ("leases", "driver_id", w.source("drivers"), "driver_id"),
    ]
    return _union([
        _tag(checks.orphan_keys(w.source(t), c, parent, field), child_table=t, child_column=c)
        for t, c, parent, field in instances
    ])


def check_unique_combination(w: Warehouse) -> DataFrame:
    return checks.repeated_combinations(w.source("weather_daily"), ["obs_date", "borough_name"])


def check_freshness(w: Warehouse, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    r = w.rules
    return _union([
        _tag(checks.freshness(w.source(t), "_loaded_at", now, r.freshness_warn_hours, r.freshness_error_hours), table_name=t)
        for t in ("yellow_trips", "green_trips")
    ])


def check_row_count(w: Warehouse) -> DataFrame:
    """Compares the trip fact with its source; where both are stored, the stored tables."""
    return checks.row_count_match(w.conformed_trips, w.fct_trip)


def check_scd2_overlap(w: Warehouse) -> DataFrame:
    versions = w.source("zone_versions").dropDuplicates(["location_id", "valid_from_date"])
    return checks.overlapping_versions(versions, "location_id", "valid_from_date", "valid_to_date")


def _zone_month_and_hour(w: Warehouse, tables: Mapping[str, DataFrame] | None):
    """Zone hours per month and per hour: the stored tables if given, else as they would be built now."""
    if tables is not None:
        return tables["agg_zone_monthly"], tables["agg_zone_occupancy_hourly"]
    hourly = fleet_reports.agg_zone_occupancy_hourly(w.fct_status_interval, w.current_zones)
    monthly = fleet_reports.agg_zone_monthly(hourly, w.fct_status_interval, w.current_zones, w.rules)
    return monthly, hourly


def check_rollup(w: Warehouse, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    monthly, hourly = _zone_month_and_hour(w, tables)
    lo, hi = w.rules.report_start.date(), w.rules.report_end.date()
    measures = ["total_hours", "on_trip_hours", "available_hours", "break_hours"]
    rolled = (
        hourly.where((F.col("interval_date") >= F.lit(lo)) & (F.col("interval_date") < F.lit(hi)))
        .groupBy(F.trunc("interval_date", "month").alias("month_start_date"), "location_id")
        .agg(*[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in measures])
    )
    return checks.rollup_mismatches(monthly, rolled, ["month_start_date", "location_id"], measures, 0.001)


def check_ratio(w: Warehouse, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    monthly, _ = _zone_month_and_hour(w, tables)
    expected = F.try_divide(F.col("on_trip_hours"), F.col("total_hours"))
    bad = (F.col("total_hours") > 0) & (
        F.col("zone_utilization_rate").isNull() | (F.abs(F.col("zone_utilization_rate") - expected) > 0.0001)
    )
    return monthly.where(bad).select("month_start_date", "location_id", "zone_utilization_rate")


def check_time_budget(w: Warehouse) -> DataFrame:
    occ = w.shift_occupancy
    excess = F.col("on_trip_seconds") + F.col("available_seconds") + F.col("break_seconds") - F.col("online_seconds")
    return occ.select("shift_id", excess.alias("excess_seconds")).where(
        F.col("excess_seconds") > w.rules.time_budget_slack_seconds
    )


def check_violation_limit(w: Warehouse) -> DataFrame:
    return checks.violation_limit(w.status_intervals, F.col("is_negative_interval"), w.rules.negative_interval_limit)


def check_forbidden_rows(w: Warehouse) -> DataFrame:
    e = w.enriched_trips
    return e.where((F.col("service_type") == "green") & F.col("airport_fee").isNotNull()).select("trip_key", "airport_fee")


def run_assertions(w: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check above: name, kind, failing row count and pass / fail verdict.

    ``w`` reads the stored ``tables`` wherever one of its models is stored.  Row checks fail when they return rows; verdict
    checks (freshness, row count, violation limit) fail on their own verdict."""
    row_tests = [
        ("check_unique", check_unique(w)),
        ("check_not_null", check_not_null(w)),
        ("check_accepted_values", check_accepted_values(w)),
        ("check_relationships", check_relationships(w)),
        ("check_unique_combination", check_unique_combination(w)),
        ("check_scd2_overlap", check_scd2_overlap(w)),
        ("check_rollup", check_rollup(w, tables)),
        ("check_ratio", check_ratio(w, tables)),
        ("check_time_budget", check_time_budget(w)),
        ("check_forbidden_rows", check_forbidden_rows(w)),
    ]
    frames = [
        df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(name).alias("test_name"), F.lit("rows").alias("test_kind"), "failing_rows",
            F.when(F.col("failing_rows") == 0, "pass").otherwise("fail").alias("status"),
        )
        for name, df in row_tests
    ]
    fresh = check_freshness(w).agg(
        F.count_if(F.col("status") == "error").alias("failing_rows"), F.max(F.col("status") == "warn").alias("_warn"),
    ).select(
        F.lit("check_freshness").alias("test_name"), F.lit("verdict").alias("test_kind"), "failing_rows",
        F.when(F.col("failing_rows") > 0, "fail").when(F.col("_warn"), "warn").otherwise("pass").alias("status"),
    )
    verdicts = [
        ("check_row_count", check_row_count(w)),
        ("check_violation_limit", check_violation_limit(w)),
    ]
    frames.append(fresh)
    for name, df in verdicts:
        frames.append(df.select(
            F.lit(name).alias("test_name"), F.lit("verdict").alias("test_kind"),
            F.when(F.col("passes"), 0).otherwise(1).cast("bigint").alias("failing_rows"),
            F.when(F.col("passes"), "pass").otherwise("fail").alias("status"),
        ))
    return side_by_side(frames)
