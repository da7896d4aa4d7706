"""Declared tests of stored tables: what must hold of their columns, and one aggregation per table that finds out.

The tests read tables as they were written and rebuild none, so a value that changed on disk shows in the verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import broadcast_if_small
from tripyard.operators.membership import count_repeated_keys
from tripyard.settings import SERVICE_TYPES, STATUS_CODES


JOBS_AT_ONCE = 8


class ColumnTest(NamedTuple):
    table: str
    column: str  # several, separated by commas, for a combination
    test: str  # unique, not_null, accepted_values, relationships or unique_combination
    accepted: tuple = ()
    parent: str = ""  # "table.column" that holds every value


def _keys(*columns: str) -> list[ColumnTest]:
    """Columns ("table.column") that identify a row of their table."""
    return [ColumnTest(*c.split("."), test) for c in columns for test in ("unique", "not_null")]


def _filled(table: str, *columns: str) -> list[ColumnTest]:
    return [ColumnTest(table, c, "not_null") for c in columns]


def _linked(table: str, **parents: str) -> list[ColumnTest]:
    return [ColumnTest(table, column, "relationships", parent=parent) for column, parent in parents.items()]


MART_TESTS = [
    *_keys("fct_trip.trip_key", "fct_shift.shift_id", "fct_status_interval.interval_id", "fct_maintenance.maintenance_id",
           "mart_driver_scorecard.driver_id", "mart_vehicle_utilisation.vehicle_id"),
    *_filled("fct_trip", "is_fleet_attributed"), *_filled("mart_daily_zone_revenue", "pickup_date", "total_revenue"),
    *_filled("mart_monthly_service_summary", "trip_month"), *_filled("mart_revenue_component_bridge", "component_name"),
    *_filled("mart_driver_scorecard", "is_below_ranking_floor"),
    ColumnTest("mart_monthly_service_summary", "service_type", "accepted_values", SERVICE_TYPES),
    ColumnTest("fct_status_interval", "status_code", "accepted_values", STATUS_CODES),
    *_linked("fct_trip", pickup_zone_key="dim_zone.zone_key", dropoff_zone_key="dim_zone.zone_key",
             trip_quality_key="dim_trip_quality.trip_quality_key", payment_type="dim_payment_method.payment_type"),
    *_linked("fct_shift", driver_id="dim_driver.driver_id", vehicle_id="dim_vehicle.vehicle_id"),
    *_linked("mart_daily_zone_revenue", pickup_location_id="dim_zone.location_id"),
    ColumnTest("agg_zone_monthly", "month_start_date,location_id", "unique_combination"),
]

STAGE_AND_DIMENSION_TESTS = [
    *_keys("conform_trips.trip_key", "status_intervals.interval_id", "dim_date.date_key", "dim_date.calendar_date", "dim_zone.zone_key",
           "dim_vendor.vendor_key", "dim_fare_regime.regime_code", "dim_payment_method.payment_type", "dim_driver.driver_id",
           "dim_vehicle.vehicle_id", "dim_garage.garage_id", "dim_trip_quality.trip_quality_key", "bridge_zone_poi.poi_id",
           "dim_rate_plan.rate_code_id", "dim_daypart.hour_of_day", "dim_service_type.service_type"),
    *_filled("conform_trips", "service_type", "pickup_datetime"), *_filled("status_intervals", "shift_id", "interval_start_ts"),
    *_filled("fct_trip", "pickup_date_key", "daypart_code"), *_filled("fct_shift", "shift_date_key", "online_seconds"),
    *_filled("dim_zone", "location_id", "is_current_version"), *_filled("dim_vendor", "vendor_id"),
    *_filled("dim_payment_method", "tip_is_captured"), *_filled("dim_vehicle", "medallion_number"),
    *_filled("agg_trip_zone_daypart_dow", "trip_count"), *_filled("agg_zone_monthly", "month_start_date", "location_id"),
    ColumnTest("conform_trips", "service_type", "accepted_values", SERVICE_TYPES),
    *_linked("dim_driver", garage_id="dim_garage.garage_id"),
]


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """The rows of small frames of one schema, such as verdicts.  Each is a job of its own, and several run at a time; one plan over all of
    them would take longer to make than to run."""
    with ThreadPool(JOBS_AT_ONCE) as pool:
        rows = [row for part in pool.map(DataFrame.collect, frames, chunksize=1) for row in part]
    return frames[0].sparkSession.createDataFrame(rows, frames[0].schema)


def tables_of(tests: Iterable[ColumnTest]) -> list[str]:
    """The tables that the tests read, parents included."""
    return sorted({t.table for t in tests} | {t.parent.split(".")[0] for t in tests if t.parent})


def _verdicts(totals: DataFrame, tests: list[ColumnTest]) -> DataFrame:
    """One row per test from one row with their failing rows, ``t0`` and so on."""
    rows = [F.struct(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test"),
                     F.col(f"t{i}").cast("long").alias("failing_rows")) for i, t in enumerate(tests)]
    return totals.select(F.inline(F.array(*rows)))


def _one_pass(df: DataFrame, tests: list[ColumnTest], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failing rows per test that looks at one row at a time."""
    counts = {}
    for i, t in enumerate(tests):
        column = F.col(t.column) if "," not in t.column else None
        if t.test == "not_null":
            counts[i] = column.isNull()
        elif t.test == "accepted_values":
            counts[i] = column.isNotNull() & ~column.isin(*t.accepted)
        elif t.test == "relationships":
            table, field = t.parent.split(".")
            parents = tables[table].select(F.col(field).alias(f"_parent{i}")).where(F.col(f"_parent{i}").isNotNull()).distinct()
            df = df.join(broadcast_if_small(parents), column == F.col(f"_parent{i}"), "left")
            counts[i] = column.isNotNull() & F.col(f"_parent{i}").isNull()
    return _verdicts(df.agg(*[F.count_if(failed).alias(f"t{i}") for i, failed in counts.items()]), tests)


def _unique(df: DataFrame, test: ColumnTest) -> DataFrame:
    return _verdicts(count_repeated_keys(df, test.column.split(",")).select(F.col("repeated").alias("t0")), [test])


def run_column_tests(tables: Mapping[str, DataFrame], tests: Iterable[ColumnTest]) -> DataFrame:
    """One row per test with its failing rows, and whether it passes.

    A NULL fails only ``not_null``.  Uniqueness counts the keys that occur more than once.  The tests of single rows are answered by one
    aggregation per table, which shuffles no rows; each key is looked at by itself.
    """
    results = []
    by_table: dict[str, list[ColumnTest]] = {}
    for t in tests:
        by_table.setdefault(t.table, []).append(t)
    for table, own in by_table.items():
        keyed = [t for t in own if t.test in ("unique", "unique_combination")]
        others = [t for t in own if t not in keyed]
        if others:
            results.append(_one_pass(tables[table], others, tables))
        results += [_unique(tables[table], t) for t in keyed]
    return side_by_side(results).withColumn("passes", F.col("failing_rows") == 0)
