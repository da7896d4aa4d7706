"""The nightly warehouse build: land what newly arrived, add its trips to the stored trip tables, then renew dimensions, facts
and marts and test them.

Everything is written once to the output folder, and later steps read the written tables.  Trips are the bulk of the data, so a night
reads only the trip files that arrived since the last one and adds files to the months concerned; marts read only the months
of the reporting window.  A night that stopped is made good by the next, which gets the same number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from multiprocessing.pool import ThreadPool
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans import data_tests, dims, fleet_reports, poi, quality, reports, trips
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.landing import PICKUP_COLUMN, land_masters, land_new_files, landing_manifest
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.sinks import append_missing, committed_runs, commit_run, write_table
from tripyard.sources.tables import table_path

TABLES_AT_ONCE = 8

Build = Callable[[Warehouse, Mapping[str, DataFrame]], DataFrame]


def _model(attribute: str, *after: str) -> Build:
    """A model of the warehouse, once the tables that it can read instead of computing are stored."""
    return lambda w, t: ([t[name] for name in after], getattr(w, attribute))[1]


def _mart(build: Callable) -> Build:
    """A report over the stored trip fact, without the months outside the reporting window, whose files are then not read."""
    def run(w: Warehouse, t: Mapping[str, DataFrame]) -> DataFrame:
        months = F.col("pickup_month").between(f"{w.rules.report_start:%Y-%m}", f"{w.rules.report_end:%Y-%m}")
        return build(t["fct_trip"].where(months), w.rules)

    return run


def _trip_fact(w: Warehouse, conformed: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The trip fact over stored conformed trips, which get their fleet columns while they are narrow."""
    over = Warehouse(w.spark, w.data_dir, w.rules, w.validate)
    over._sources = w._sources
    over.__dict__.update(dim_zone=dim_zone, zone_lookup=w.zone_lookup, deduped_trips=trips.attribute_stored(conformed, w.fleet_attribution))
    return trips.fact_columns(over.trips_wide)


#: How each table is built from the warehouse and other stored tables.
TABLES: dict[str, Build] = {
    "zone_version_overlaps": lambda w, t: quality.check_scd2_overlap(w),
    "dim_zone": _model("dim_zone"),
    "dim_driver": _model("dim_driver"),
    "dim_vehicle": _model("dim_vehicle"),
    "dim_garage": lambda w, t: dims.dim_garage(w.source("vehicles"), w.source("drivers")),
    "dim_payment_method": lambda w, t: dims.dim_payment_method(w.source("payment_methods")),
    "dim_rate_plan": lambda w, t: dims.dim_rate_plan(w.spark),
    "dim_daypart": lambda w, t: dims.dim_daypart(w.spark),
    "dim_service_type": lambda w, t: dims.dim_service_type(w.spark),
    "bridge_zone_poi": lambda w, t: poi.bridge_zone_poi(w.source("zone_poi")),
    "conform_trips": lambda w, t: trips.dedup_trips(w.raw_trips, reread=True),
    "fct_trip": lambda w, t: _trip_fact(w, t["conform_trips"], t["dim_zone"]),
    "dim_date": lambda w, t: dims.dim_date(t["conform_trips"].select("pickup_datetime"), w.rules),
    "dim_vendor": lambda w, t: dims.dim_vendor(t["conform_trips"].select("vendor_id"), w.source("vendor_master"), w.rules),
    "dim_fare_regime": lambda w, t: dims.dim_fare_regime(t["fct_trip"], w.source("fare_regime_master"), w.rules),
    "dim_trip_quality": lambda w, t: dims.dim_trip_quality(t["fct_trip"]),
    "status_intervals": _model("status_intervals"),
    "fct_shift": _model("fct_shift", "fct_trip", "status_intervals", "dim_driver"),
    "fct_status_interval": _model("fct_status_interval", "status_intervals", "dim_zone"),
    "fct_maintenance": _model("fct_maintenance"),
    "mart_daily_zone_revenue": _mart(reports.mart_daily_zone_revenue),
    "mart_monthly_service_summary": _mart(reports.mart_monthly_service_summary),
    "mart_revenue_component_bridge": _mart(reports.mart_revenue_component_bridge),
    "mart_trip_quality_scorecard": _mart(reports.mart_trip_quality_scorecard),
    "agg_trip_zone_daily": _mart(reports.agg_trip_zone_daily),
    "agg_trip_zone_daypart_dow": _mart(reports.agg_trip_zone_daypart_dow),
    "agg_od_flow_matrix": _mart(reports.agg_od_flow_matrix),
    "agg_trip_band_profile": _mart(reports.agg_trip_band_profile),
    "agg_weather_demand_daily": lambda w, t: reports.agg_weather_demand_daily(
        reports.stage_weather(w.source("weather_daily")), w.current_zones, t["fct_trip"]),
    "agg_driver_daily": lambda w, t: fleet_reports.agg_driver_daily(t["fct_shift"], w.source("drivers")),
    "agg_driver_monthly": lambda w, t: fleet_reports.agg_driver_monthly(t["agg_driver_daily"]),
    "mart_driver_scorecard": lambda w, t: fleet_reports.mart_driver_scorecard(t["agg_driver_monthly"], w.rules),
    "agg_vehicle_daily": lambda w, t: fleet_reports.agg_vehicle_daily(t["fct_shift"], w.source("vehicles")),
    "agg_vehicle_monthly": lambda w, t: fleet_reports.agg_vehicle_monthly(t["agg_vehicle_daily"], w.source("maintenance_events")),
    "agg_garage_monthly": lambda w, t: fleet_reports.agg_garage_monthly(t["agg_vehicle_monthly"]),
    "mart_vehicle_utilisation": lambda w, t: fleet_reports.mart_vehicle_utilisation(t["agg_vehicle_monthly"], w.source("vehicles")),
    "agg_zone_occupancy_hourly": lambda w, t: fleet_reports.agg_zone_occupancy_hourly(t["fct_status_interval"], w.current_zones),
    "agg_zone_monthly": lambda w, t: fleet_reports.agg_zone_monthly(
        t["agg_zone_occupancy_hourly"], t["fct_status_interval"], w.current_zones, w.rules),
}


class StoredTables(dict):
    """The tables of a warehouse by name.  One that is not there yet is written under ``out`` when it is asked for, and read back."""

    def __init__(self, w: Warehouse, out: str):
        super().__init__()
        self.w, self.out = w, out
        self._locks = {name: RLock() for name in TABLES}

    def build(self, names: Iterable[str]) -> None:
        """Stores the named tables, several at a time: most are small and keep no cluster busy by themselves."""
        with ThreadPool(TABLES_AT_ONCE) as pool:
            pool.map(self.__getitem__, names, chunksize=1)

    def __missing__(self, name: str) -> DataFrame:
        # Whoever needs a table that is being written waits for it.  Tables need only those listed before them, so nobody waits in a circle.
        with self._locks[name]:
            return self[name] if name in self else self._write(name)

    def _write(self, name: str) -> DataFrame:
        df = TABLES[name](self.w, self)
        path, by_month = f"{self.out}/{name}", name in ("conform_trips", "fct_trip")
        if by_month:
            df = df.withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
        write_table(df, path, ["pickup_month"] if by_month else None)
        self[name] = self.w.spark.read.parquet(path)
        return self[name]

    def __setitem__(self, name: str, stored: DataFrame) -> None:
        """Also makes the warehouse read the stored table wherever one of its models would compute it."""
        models = self.w.__dict__
        if name == "conform_trips":
            models["deduped_trips"] = stored
        elif name == "fct_trip":
            # The fact has all columns of the models under it, and the fleet columns that shifts bring themselves.
            models["fct_trip"] = stored
            models["trip_flags"] = models["trip_fares"] = stored.drop("shift_id", "driver_id", "vehicle_id")
        elif hasattr(Warehouse, name):
            models[name] = stored
        super().__setitem__(name, stored)


def add_new_trips(tables: StoredTables, run: int) -> None:
    """Adds the trips of this run's landed files to the stored conformed trips and the trip fact.

    A trip that is already stored stays as it is.  Only the new trips get zones, fares, flags and their shift, as known tonight.
    """
    w, paths = tables.w, {name: f"{tables.out}/{name}" for name in ("conform_trips", "fct_trip")}
    append_missing(w.spark, w.raw_trips, paths["conform_trips"], "trip_key", "pickup_datetime", run,
                   one_per_key=trips.dedup_trips)
    new = w.spark.read.parquet(paths["conform_trips"]).where(F.col("load_run") == run)
    fact = _trip_fact(w, new.drop("load_run", "pickup_month"), tables["dim_zone"])
    append_missing(w.spark, fact, paths["fct_trip"], "trip_key", "pickup_datetime", run)
    for name, path in paths.items():
        tables[name] = w.spark.read.parquet(path)


def run_tests(tables: StoredTables) -> DataFrame:
    """The verdict of every declared column test and assertion over stored tables, one row each."""
    declared = data_tests.MART_TESTS + data_tests.STAGE_AND_DIMENSION_TESTS
    tables.build([*data_tests.tables_of(declared), "agg_zone_occupancy_hourly"])  # stored before any test looks at them
    columns = data_tests.run_column_tests(tables, declared).select(
        F.concat_ws("_", "test", "table_name", F.replace("column_name", F.lit(","), F.lit("_"))).alias("test_name"), F.lit("rows").alias("test_kind"),
        "failing_rows", F.when(F.col("passes"), "pass").otherwise("fail").alias("status"))
    return columns.unionByName(quality.run_assertions(tables.w, tables))


def build_nightly(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Brings the warehouse in ``out_dir`` up to date with the sources in ``data_dir``.

    Returns one row per table with its rows and location, then one per data test with its failing rows and verdict.  Overlapping versions of
    a zone are written to ``zone_version_overlaps`` and tested before any trip is joined to them; the join then takes the
    version that starts last.  Run it every night with the same ``out_dir``.
    """
    out = out_dir.rstrip("/")
    run = max(committed_runs(spark, out), default=0) + 1
    w = Warehouse(spark, data_dir)
    for feed in PICKUP_COLUMN:
        w._sources[feed] = land_new_files(spark, table_path(data_dir, feed), feed, f"{out}/bronze/{feed}", run)
    masters = {n: table_path(data_dir, n) for n in SOURCE_SCHEMAS if n not in PICKUP_COLUMN}
    write_table(land_masters(spark, masters, f"{out}/bronze", load_id=f"night-{run}"), f"{out}/bronze_masters")
    for name in masters:
        w._sources[name] = spark.read.parquet(f"{out}/bronze/{name}").select(*SOURCE_SCHEMAS[name].names)

    tables = StoredTables(w, out)
    tables["zone_version_overlaps"]
    add_new_trips(tables, run)
    tables.build(TABLES)
    for feed in PICKUP_COLUMN:
        w._sources[feed] = spark.read.parquet(f"{out}/bronze/{feed}")
    manifest = reduce(DataFrame.unionByName, [landing_manifest(w.source(feed), feed) for feed in PICKUP_COLUMN])
    write_table(manifest, f"{out}/bronze_manifest")
    write_table(run_tests(tables), f"{out}/data_tests")
    commit_run(spark, out, run)

    sizes = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("table").alias("kind"), F.lit(name).alias("name"), "rows", F.lit("written").alias("status"), F.lit(f"{out}/{name}").alias("location"),
    ) for name, df in tables.items()]
    verdicts = spark.read.parquet(f"{out}/data_tests").select(
        F.lit("test").alias("kind"), F.col("test_name").alias("name"), F.col("failing_rows").alias("rows"), "status",
        F.lit(f"{out}/data_tests").alias("location"))
    return reduce(DataFrame.unionByName, [*sizes, verdicts])
