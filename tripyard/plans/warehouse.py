"""The warehouse: every model as a lazily built DataFrame over one data folder.

``Warehouse(spark, data_dir)`` reads each source once (with its declared
schema) and builds each model on first use, memoizing the DataFrame so a
model shared by many marts is one plan node.  Nothing here runs a job; jobs
run when a caller acts on a returned frame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import broadcast_if_small, in_window
from tripyard.plans import dims, fleet, trips
from tripyard.settings import DEFAULT_RULES, Rules
from tripyard.sources.tables import read_source, source_files


class Warehouse:
    _shared: dict = {}

    @classmethod
    def for_session(cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> "Warehouse":
        """One warehouse per (session, folder, rules), so jobs in a session share lazy plans, for as long as the
        folder's source files stay the same."""
        key = (id(spark), spark.sparkContext.applicationId, data_dir, rules)
        files = source_files(spark, data_dir)
        old_files, shared = cls._shared.get(key, (None, None))
        if files != old_files:
            if shared is not None:
                shared.release()
            shared = cls(spark, data_dir, rules)
            cls._shared[key] = (files, shared)
        return shared

    def release(self) -> None:
        """Frees the cached zone tables of this warehouse and of its reporting-window view."""
        for value in list(self.__dict__.values()):
            if isinstance(value, DataFrame) and value.is_cached:
                value.unpersist()
            elif isinstance(value, Warehouse) and value is not self:
                value.release()

    def __init__(self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, validate: bool = True,
                 window_only: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules
        self.validate = validate
        self.window_only = window_only
        self._sources: dict[str, DataFrame] = {}

    @cached_property
    def in_window(self) -> "Warehouse":
        """The same warehouse restricted to trips picked up in the reporting window.

        The window filter is applied to the raw feed rows, before the
        deduplication shuffle, so it reaches the Parquet scans (row groups
        outside the window are skipped).  This is exact: the natural key holds
        the pickup time to the second and the window bounds are whole seconds,
        so all copies of a trip fall on the same side of each bound.  Reports
        restricted to the window are built from this view.
        """
        if self.window_only:
            return self
        view = Warehouse(self.spark, self.data_dir, self.rules, self.validate, window_only=True)
        view._sources = self._sources
        return view

    # -- sources ---------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        if name not in self._sources:
            self._sources[name] = read_source(self.spark, self.data_dir, name, self.validate)
        return self._sources[name]

    # -- trips -------------------------------------------------------------
    @cached_property
    def raw_trips(self) -> DataFrame:
        """Every raw row of both feeds under shared names, with its natural key."""
        raw = trips.unify_feeds(self.source("yellow_trips"), self.source("green_trips"))
        if self.window_only:
            raw = raw.where(in_window("pickup_datetime", self.rules.report_start, self.rules.report_end))
        return raw

    @cached_property
    def deduped_trips(self) -> DataFrame:
        return trips.dedup_trips(self.raw_trips)

    @cached_property
    def conformed_trips(self) -> DataFrame:
        return trips.conformed(self.deduped_trips)

    @cached_property
    def enriched_trips(self) -> DataFrame:
        return trips.enrich(self.deduped_trips)

    @cached_property
    def staged_trips(self) -> DataFrame:
        return trips.stage_trips(self.enriched_trips)

    @cached_property
    def trip_fares(self) -> DataFrame:
        return trips.fare_components(self.staged_trips, self.source("payment_methods"), self.rules)

    @cached_property
    def trip_flags(self) -> DataFrame:
        """Trips with fares, both zone roles resolved and the quality verdicts."""
        return trips.quality_flags(trips.attach_zones(self.trip_fares, self.zone_lookup), self.rules)

    @cached_property
    def trips_wide(self) -> DataFrame:
        """Conformed trips with staged, enriched, fare, flag and as-of zone columns."""
        return self.trip_flags

    @cached_property
    def fleet_attribution(self) -> DataFrame:
        return trips.fleet_attribution(self.source("trip_assignments"))

    @cached_property
    def fct_trip(self) -> DataFrame:
        return trips.fact_trip(self.trips_wide, self.fleet_attribution)

    def fct_trip_with_zones(self) -> DataFrame:
        """The trip fact with the as-of pickup and dropoff zone versions' attributes."""
        return self.fct_trip

    # -- zones and other dimensions --------------------------------------
    # The zone tables are bounded by the zone master (a few hundred versions),
    # whatever the trip volume, so they are kept in memory once per session
    # rather than rebuilt, with their small shuffles, by every job.  A lost
    # executor only means recomputing them from their lineage.
    @cached_property
    def dim_zone(self) -> DataFrame:
        return dims.dim_zone(self.source("zone_versions"), self.rules).cache()

    @cached_property
    def zone_attributes(self) -> DataFrame:
        return dims.zone_attributes(self.source("zone_versions"), self.rules).cache()

    @cached_property
    def zone_segments(self) -> DataFrame:
        return dims.zone_segments(self.dim_zone).cache()

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return dims.zone_lookup(self.zone_segments, self.dim_zone, self.zone_attributes).cache()

    @cached_property
    def current_zones(self) -> DataFrame:
        return dims.current_zone_versions(self.dim_zone).cache()

    @cached_property
    def dim_driver(self) -> DataFrame:
        return dims.dim_driver(self.source("drivers"), self.source("leases"), self.rules)

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return dims.dim_vehicle(self.source("vehicles"), self.source("maintenance_events"), self.rules)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.raw_trips.select("pickup_datetime"), self.rules)

    @cached_property
    def dim_trip_quality(self) -> DataFrame:
        return dims.dim_trip_quality(self.trip_flags)

    # -- fleet -------------------------------------------------------------
    @cached_property
    def staged_shifts(self) -> DataFrame:
        return fleet.stage_shifts(self.source("shifts"))

    @cached_property
    def staged_status_events(self) -> DataFrame:
        return fleet.stage_status_events(self.source("status_events"))

    @cached_property
    def staged_maintenance(self) -> DataFrame:
        return fleet.stage_maintenance(self.source("maintenance_events"))

    @cached_property
    def unique_assignments(self) -> DataFrame:
        return self.source("trip_assignments").dropDuplicates(["assignment_id"])

    @cached_property
    def status_intervals(self) -> DataFrame:
        return fleet.status_intervals(self.staged_status_events, self.staged_shifts)

    @cached_property
    def shift_occupancy(self) -> DataFrame:
        return fleet.shift_occupancy(self.staged_shifts, self.status_intervals)

    @cached_property
    def shift_economics(self) -> DataFrame:
        return fleet.shift_economics(
            self.shift_occupancy, self.unique_assignments, self.trip_fares, self.dim_driver, self.rules
        )

    @cached_property
    def fct_shift(self) -> DataFrame:
        return fleet.fct_shift(self.shift_economics)

    @cached_property
    def fct_status_interval(self) -> DataFrame:
        return fleet.fct_status_interval(self.status_intervals, self.current_zones)

    @cached_property
    def fct_maintenance(self) -> DataFrame:
        return fleet.fct_maintenance(self.staged_maintenance, self.source("vehicles"))

    @cached_property
    def vehicle_trips(self) -> DataFrame:
        """Each distinct (vehicle, trip) of the assignments matched to its conformed trip."""
        return fleet.vehicle_trips(self.unique_assignments, self.conformed_trips)
