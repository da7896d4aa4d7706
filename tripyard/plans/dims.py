"""Dimensions: versioned zones and vendors, calendar, drivers, vehicles,
garages, payment methods, fare regimes and the trip-quality junk dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import (
    date_key,
    daypart_code,
    hash_key,
    is_peak_hour,
    month_start,
    text_of,
    week_start_monday,
    weekday_sunday0,
)
from tripyard.operators.dedup import first_per_key
from tripyard.plans.trips import JUNK_FLAG_COLUMNS, is_clean_trip, trip_quality_key
from tripyard.settings import (
    DEFAULT_RULES,
    LOW_EMISSION_FUELS,
    RATE_CODES,
    SERVICE_TYPES,
    UNRESOLVED_BOROUGHS,
    Rules,
)


def _zone_key() -> F.Column:
    return hash_key(text_of("location_id", T.IntegerType()), text_of("valid_from_date", T.DateType()))


def _unresolved(borough: str = "borough_name") -> F.Column:
    return F.col(borough).isin(*UNRESOLVED_BOROUGHS)


def stage_zone_versions(zones: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Zone master under warehouse names, one row per input row."""
    return zones.select(
        _zone_key().alias("zone_key"),
        "location_id",
        F.col("zone_label").alias("zone_name"),
        "borough_name",
        "service_zone",
        "is_airport_zone",
        "valid_from_date",
        "valid_to_date",
        (F.col("valid_to_date") == F.lit(rules.open_end_date)).alias("is_current"),
        _unresolved().alias("is_unknown_borough"),
    )


def dim_zone(zones: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Type 2 zone dimension, one row per (location_id, valid_from_date); copies collapse."""
    versions = zones.dropDuplicates(["location_id", "valid_from_date"])
    return versions.select(
        _zone_key().alias("zone_key"),
        "location_id",
        F.col("zone_label").alias("zone_name"),
        "borough_name",
        "service_zone",
        "zone_class",
        "is_airport_zone",
        _unresolved().alias("is_unknown_borough"),
        "valid_from_date",
        "valid_to_date",
        (F.col("valid_to_date") == F.lit(rules.open_end_date)).alias("is_current_version"),
        F.col("source_version").alias("version_number"),
    )


def zone_attributes(zones: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each zone's current version (open-ended; the latest start if several)."""
    current = zones.where(F.col("valid_to_date") == F.lit(rules.open_end_date))
    latest = first_per_key(
        current.select(
            "location_id", "valid_from_date", F.col("zone_label").alias("zone_name"), "borough_name",
            "service_zone", "zone_class", "demand_tier", "is_airport_zone", "is_congestion_zone",
        ),
        ["location_id"],
        ["valid_from_date"],
        largest=True,
    )
    return latest.select(
        "location_id", "zone_name", "borough_name", "service_zone", "zone_class", "demand_tier",
        "is_airport_zone", "is_congestion_zone", _unresolved().alias("is_unresolved_zone"),
    )


def current_zone_versions(dim: DataFrame) -> DataFrame:
    """Current version per location from the zone dimension (latest start among open-ended ones)."""
    cur = dim.where(F.col("is_current_version"))
    return first_per_key(cur, ["location_id"], ["valid_from_date"], largest=True)


def zone_segments(dim: DataFrame) -> DataFrame:
    """Split each location's timeline at every version boundary and name the
    version in force on each piece: among versions covering it, the one with
    the latest ``valid_from_date``.  Pieces never overlap, so an as-of join
    against them matches at most once.  Works on the zone dimension only,
    whose size is fixed by the number of zones."""
    v = dim.select("location_id", "valid_from_date", "valid_to_date", "zone_key")
    points = (
        v.select("location_id", F.col("valid_from_date").alias("p"))
        .union(v.select("location_id", F.col("valid_to_date").alias("p")))
        .distinct()
    )
    w = Window.partitionBy("location_id").orderBy("p")
    pieces = (
        points.withColumn("seg_end", F.lead("p").over(w))
        .where(F.col("seg_end").isNotNull())
        .withColumnRenamed("p", "seg_start")
    )
    covering = pieces.alias("s").join(
        v.alias("v"),
        (F.col("s.location_id") == F.col("v.location_id"))
        & (F.col("v.valid_from_date") <= F.col("s.seg_start"))
        & (F.col("s.seg_end") <= F.col("v.valid_to_date")),
    ).select("s.location_id", "s.seg_start", "s.seg_end", "v.valid_from_date", "v.zone_key")
    return first_per_key(covering, ["location_id", "seg_start"], ["valid_from_date"], largest=True)


def zone_lookup(segments: DataFrame, dim: DataFrame, attrs: DataFrame) -> DataFrame:
    """One row per location: its current-version verdict and, as an array,
    the non-overlapping segments of its history with the version in force on
    each (zone key, borough and name of that version).

    A trip joins this once per role on the location alone (a broadcast
    equi-join, at most one match) and picks its segment from the array, so
    the as-of resolution and the current-zone verdict cost one lookup and
    never multiply rows.  The table is bounded by the zone master's size.
    """
    versions = dim.select(
        F.col("zone_key").alias("_vk"), F.col("borough_name").alias("_vb"), F.col("zone_name").alias("_vn"),
    )
    segs = segments.join(versions, F.col("zone_key") == F.col("_vk")).groupBy("location_id").agg(
        F.collect_list(F.struct(
            F.col("seg_start"), F.col("seg_end"), F.col("zone_key"),
            F.col("_vb").alias("borough_name"), F.col("_vn").alias("zone_name"),
        )).alias("segments")
    )
    flags = attrs.select("location_id", "is_unresolved_zone")
    return segs.join(flags, "location_id", "full")


def dim_date(pickups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calendar over the trip span: from the earliest to the latest pickup date
    (pickups dated inside the configured calendar span only), one row per day."""
    d = F.to_date("pickup_datetime")
    span = pickups.select(d.alias("d")).where(
        (F.col("d") >= F.lit(rules.calendar_start)) & (F.col("d") <= F.lit(rules.calendar_end))
    ).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    holidays = [h[0] if isinstance(h, tuple) else h for h in rules.holidays]
    cd = F.col("calendar_date")
    is_holiday = cd.isin(*holidays) if holidays else F.lit(False)
    dow = weekday_sunday0(cd)
    return days.select(
        date_key(cd).alias("date_key"),
        cd,
        F.year(cd).alias("calendar_year"),
        F.quarter(cd).alias("calendar_quarter"),
        F.month(cd).alias("calendar_month"),
        F.date_format(cd, "MMMM").alias("month_name"),
        F.weekofyear(cd).alias("iso_week"),
        month_start(cd).alias("month_start_date"),
        week_start_monday(cd).alias("week_start_date"),
        dow.alias("day_of_week"),
        F.date_format(cd, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        is_holiday.alias("is_holiday"),
        (dow.isin(0, 6) | is_holiday).alias("is_non_working_day"),
        (~F.month(cd).isin(7, 8)).alias("is_school_term"),
    )


def latest_lease(leases: DataFrame) -> DataFrame:
    """One lease per driver: the latest start, ties to the larger lease id."""
    cols = ["driver_id", "lease_start_date", "lease_id", "lease_type", "lease_rate", "revenue_share_pct",
            "primary_vehicle_id", "lease_end_date"]
    return first_per_key(leases.select(*cols), ["driver_id"], ["lease_start_date", "lease_id"], largest=True)


def dim_driver(drivers: DataFrame, leases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lease = latest_lease(leases).withColumnRenamed("driver_id", "_lease_driver")
    return drivers.join(lease, F.col("driver_id") == F.col("_lease_driver"), "left").select(
        "driver_id", "driver_ref", "engagement_type", "driver_status", "hire_date", "termination_date",
        F.datediff(F.lit(rules.tenure_as_of), F.col("hire_date")).alias("tenure_days"),
        F.col("home_garage_id").alias("garage_id"),
        "lease_id", "lease_type", "lease_rate", "revenue_share_pct", "primary_vehicle_id",
    )


def maintenance_totals(maintenance: DataFrame) -> DataFrame:
    return maintenance.groupBy(F.col("vehicle_id").alias("_m_vehicle")).agg(
        F.count(F.lit(1)).alias("maintenance_events"),
        F.sum(F.col("down_days").cast("bigint")).alias("maintenance_down_days"),
        F.sum("cost_usd").alias("maintenance_cost_usd"),
    )


def make_model() -> F.Column:
    return F.concat(F.col("make"), F.lit(" "), F.col("model"))


def dim_vehicle(vehicles: DataFrame, maintenance: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregates maintenance per vehicle before joining, so the join sees one row per vehicle."""
    totals = maintenance_totals(maintenance)
    return vehicles.join(totals, F.col("vehicle_id") == F.col("_m_vehicle"), "left").select(
        "vehicle_id", "medallion_number", make_model().alias("make_model"), "model_year",
        (F.lit(rules.vehicle_age_base_year) - F.col("model_year")).alias("vehicle_age_years"),
        "fuel_type",
        F.col("fuel_type").isin(*LOW_EMISSION_FUELS).alias("is_low_emission"),
        "garage_id",
        F.col("retired_date").isNull().alias("is_in_service"),
        F.coalesce("maintenance_events", F.lit(0).cast("bigint")).alias("maintenance_events"),
        F.coalesce("maintenance_down_days", F.lit(0).cast("bigint")).alias("maintenance_down_days"),
        F.coalesce("maintenance_cost_usd", F.lit(0).cast(T.DecimalType(20, 2))).alias("maintenance_cost_usd"),
    )


def dim_garage(vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every garage referenced by a vehicle or a driver, with vehicle and driver counts."""
    v = vehicles.where(F.col("garage_id").isNotNull()).groupBy("garage_id").agg(F.count(F.lit(1)).alias("vehicle_count"))
    d = (
        drivers.where(F.col("home_garage_id").isNotNull())
        .groupBy(F.col("home_garage_id").alias("garage_id"))
        .agg(F.count(F.lit(1)).alias("driver_count"))
    )
    return v.join(d, "garage_id", "full").select(
        "garage_id",
        F.coalesce("vehicle_count", F.lit(0).cast("bigint")).alias("vehicle_count"),
        F.coalesce("driver_count", F.lit(0).cast("bigint")).alias("driver_count"),
    )


def dim_trip_quality(flags: DataFrame) -> DataFrame:
    """Observed combinations of the twelve junk flags (NULL a value of its own)."""
    combos = flags.select(*JUNK_FLAG_COLUMNS).distinct()
    return combos.select(trip_quality_key().alias("trip_quality_key"), *JUNK_FLAG_COLUMNS, is_clean_trip().alias("is_clean_trip"))


def dim_payment_method(payment_methods: DataFrame) -> DataFrame:
    return payment_methods.select(
        F.col("payment_type_code").alias("payment_type"), "payment_method_name", "settlement_class",
        "tip_is_captured", "settlement_days", "processor_fee_pct", "counts_as_revenue",
    )


def dim_vendor(vendor_ids: DataFrame, master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All versions of every vendor in ``master`` that ``vendor_ids`` (``vendor_id``, repeats allowed) names."""
    key = hash_key(text_of("vendor_id", T.IntegerType()), text_of("valid_from_date", T.DateType()))
    return master.join(vendor_ids.distinct(), "vendor_id", "left_semi").select(
        key.alias("vendor_key"), "vendor_id", F.col("source_version").alias("vendor_version"), "valid_from_date", "valid_to_date",
        (F.col("valid_to_date") == F.lit(rules.open_end_date)).alias("is_current_version"),
        "vendor_legal_name", "vendor_short_code", "contract_tier", "is_approved",
    )


# Trip columns whose amount a fare regime sets.
SURCHARGES = ("improvement_surcharge", "mta_tax", "congestion_surcharge", "airport_fee")


def surcharges_in_force(trips: DataFrame, regimes: DataFrame) -> DataFrame:
    """Every surcharge that a trip was charged, with the regime in force on its pickup date (NULLs without one).

    ``trips`` are enriched conformed trips.  If several regimes fit, the latest start wins, then the smallest code.
    """
    charges = trips.select("trip_key", "service_type", F.to_date("pickup_datetime").alias("pickup_date"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("fare_component"), F.col(c).cast("double").alias("charged_amount")) for c in SURCHARGES])).alias("c"))
    charges = charges.select("trip_key", "service_type", "pickup_date", "c.*").where("charged_amount <> 0")
    # One row per component holds its regimes, latest first, so a trip takes the first that fits and is never repeated.
    listed = regimes.groupBy("fare_component").agg(F.sort_array(F.collect_list(F.struct(
        F.datediff(F.lit("2100-01-01"), "valid_from_date").alias("age"), "regime_code", "rate_amount", "applies_to_fleet",
        "valid_from_date", "valid_to_date"))).alias("regimes"))
    fits = F.filter("regimes", lambda r: r["applies_to_fleet"].isin("all") | (r["applies_to_fleet"] == F.col("service_type")))
    in_force = F.filter(fits, lambda r: (r["valid_from_date"] <= F.col("pickup_date")) & (F.col("pickup_date") < r["valid_to_date"]))
    return charges.join(F.broadcast(listed), "fare_component", "left").withColumn("_r", F.get(in_force, F.lit(0))).select(
        "trip_key", "fare_component", "service_type", "pickup_date", "charged_amount",
        F.col("_r.regime_code").alias("regime_code"), F.col("_r.rate_amount").alias("rate_amount"))


def _at_rate() -> F.Column:
    return F.coalesce(F.round(F.abs("charged_amount") * 100).cast("long") == (F.col("rate_amount") * 100).cast("long"), F.lit(False))


def surcharge_exceptions(trips: DataFrame, regimes: DataFrame) -> DataFrame:
    """The surcharges charged at another rate than the regime in force (refunds by their absolute amount), or without one."""
    return surcharges_in_force(trips, regimes).where(~_at_rate())


def dim_fare_regime(trips: DataFrame, regimes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Effective-dated fare regimes with a current flag, and how many trips were charged under each and at its rate."""
    used = surcharges_in_force(trips, regimes).where("regime_code is not null").groupBy("regime_code", "fare_component").agg(
        F.count(F.lit(1)).alias("trips_with_component"), F.count(F.when(_at_rate(), 1)).alias("trips_at_rate"))
    return regimes.join(used, ["regime_code", "fare_component"], "left").select(
        "regime_code", "fare_component", "rate_amount", "applies_to_fleet", "valid_from_date", "valid_to_date",
        (F.col("valid_to_date") == F.lit(rules.open_end_date)).alias("is_current"),
        F.coalesce("trips_with_component", F.lit(0).cast("bigint")).alias("trips_with_component"),
        F.coalesce("trips_at_rate", F.lit(0).cast("bigint")).alias("trips_at_rate"),
    )


def dim_rate_plan(spark: SparkSession) -> DataFrame:
    """One row per listed rate code."""
    return spark.createDataFrame([(c,) for c in RATE_CODES], "rate_code_id int")


def dim_daypart(spark: SparkSession) -> DataFrame:
    """One row per hour of the day with its daypart code and peak flag."""
    return spark.range(24).select(F.col("id").cast("int").alias("hour_of_day")).select(
        "hour_of_day", daypart_code("hour_of_day").alias("daypart_code"), is_peak_hour("hour_of_day").alias("is_peak_hour"))


def dim_service_type(spark: SparkSession) -> DataFrame:
    """One row per trip feed."""
    return spark.createDataFrame([(s,) for s in SERVICE_TYPES], "service_type string")


def lookup_usage(trips: DataFrame, rate_plans: DataFrame, dayparts: DataFrame, service_types: DataFrame) -> DataFrame:
    """Trips per code of each lookup, codes that it lists but no trip carries, or the other way round, included."""
    used = trips.groupBy("rate_code_id", "service_type", daypart_code(F.hour("pickup_datetime")).alias("daypart")).count()
    used = used.select("count", F.explode(F.create_map(
        F.lit("rate_plan"), F.col("rate_code_id").cast("long").cast("string"),
        F.lit("service_type"), F.col("service_type"), F.lit("daypart"), F.col("daypart"),
    )).alias("lookup", "code")).select("lookup", "code", F.lit(False).alias("listed"), "count")
    for name, codes in (
        ("rate_plan", rate_plans.select(F.col("rate_code_id").cast("string").alias("code"))),
        ("service_type", service_types.select(F.col("service_type").alias("code"))),
        ("daypart", dayparts.select(F.col("daypart_code").alias("code"))),
    ):
        used = used.unionAll(codes.select(F.lit(name), "code", F.lit(True), F.lit(0).cast("long")))
    return used.groupBy("lookup", "code").agg(F.max("listed").alias("is_listed"), F.sum("count").alias("trip_count"))
