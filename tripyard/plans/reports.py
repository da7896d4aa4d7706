"""Trip reports: aggregates and finance, commercial and quality marts.

Inputs are the trip fact with its as-of zone attributes (``Warehouse.
fct_trip_with_zones``) and small reference tables.  Money is summed exactly in
cents, ratios are recomputed from summed parts, and every group-by runs with
map-side partial aggregation, so a hot pickup zone is pre-aggregated before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    broadcast_if_small,
    cents,
    daypart_code,
    exact_avg,
    exact_sum,
    in_window,
    is_peak_hour,
    month_start,
    safe_ratio,
    weekday_sunday0,
)
from tripyard.operators.stats import exact_median, null_safe_join_cond
from tripyard.plans.trips import trip_bands
from tripyard.settings import DEFAULT_RULES, Rules


def _window(df: DataFrame, rules: Rules) -> DataFrame:
    return df.where(in_window("pickup_datetime", rules.report_start, rules.report_end))


def _billable_window(df: DataFrame, rules: Rules) -> DataFrame:
    return _window(df, rules).where(F.col("total_amount") > 0)


def _revenue_components():
    return [
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("fare_amount").alias("fare_revenue"),
        exact_sum("tip_amount").alias("tip_revenue"),
        exact_sum("total_surcharges").alias("surcharge_revenue"),
        exact_sum("tolls_amount").alias("toll_revenue"),
        exact_sum("airport_fee_filled").alias("airport_fee_revenue"),
        exact_sum("total_amount").alias("total_revenue"),
    ]


def mart_daily_zone_revenue(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable in-window revenue by component per pickup day and zone."""
    t = _billable_window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
    return t.groupBy("pickup_date", F.col("pickup_zone_location_id").alias("pickup_location_id")).agg(*_revenue_components())


def zone_daypart_revenue(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As the daily zone revenue, split further by daypart."""
    t = _billable_window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
    return t.groupBy(
        "pickup_date", F.col("pickup_zone_location_id").alias("pickup_location_id"), "daypart_code"
    ).agg(*_revenue_components())


def agg_trip_zone_daily(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily zone activity with row-based lags, rolling measures and the day's revenue rank.

    The windows run over the small daily aggregate (one row per zone and
    day), partitioned by zone or by day, never over trips.
    """
    t = _window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
    daily = t.groupBy("pickup_date", F.col("pickup_zone_location_id").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(cents("total_amount")).alias("_rev_cents"),
        exact_sum("trip_distance").alias("total_miles"),
        F.count_distinct("driver_id").alias("attributed_driver_count"),
    )
    by_zone = Window.partitionBy("pickup_location_id").orderBy("pickup_date")
    return daily.select(
        "pickup_date", "pickup_location_id", "trip_count",
        (F.col("_rev_cents") / 100.0).alias("total_revenue"),
        "total_miles", "attributed_driver_count",
        F.lag("trip_count", 1).over(by_zone).alias("prev_day_trip_count"),
        F.lag("trip_count", 7).over(by_zone).alias("same_day_last_week_trip_count"),
        F.avg("trip_count").over(by_zone.rowsBetween(-6, 0)).alias("trip_count_7d_avg"),
        (F.sum("_rev_cents").over(by_zone.rowsBetween(-27, 0)) / 100.0).alias("revenue_28d_rolling"),
        F.rank().over(Window.partitionBy("pickup_date").orderBy(F.col("_rev_cents").desc())).cast("int").alias("revenue_rank_that_day"),
    )


_CUBE_KEYS = ["pickup_zone_key", "pickup_location_id", "day_of_week", "is_non_working_day", "daypart_code", "is_peak", "service_type"]


def _cube_input(fz: DataFrame, rules: Rules) -> DataFrame:
    t = _window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
    dow = weekday_sunday0("pickup_date")
    return t.select(
        "*",
        F.col("pickup_zone_location_id").alias("pickup_location_id_v"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_non_working_day"),
        is_peak_hour("pickup_hour").alias("is_peak"),
    ).drop("pickup_location_id").withColumnRenamed("pickup_location_id_v", "pickup_location_id")


def agg_trip_zone_daypart_dow(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Demand cube per zone version, weekday, daypart and service type, with an exact median total."""
    t = _cube_input(fz, rules)
    cube = t.groupBy(*_CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("is_billable")).alias("billable_trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("fare_amount").alias("fare_revenue"),
        exact_sum("tip_amount").alias("tip_revenue"),
        exact_sum("total_surcharges").alias("surcharge_revenue"),
        exact_sum("trip_distance").alias("total_miles"),
        (F.sum("trip_seconds") / 3600.0).alias("total_paid_hours"),
        exact_avg("total_amount").alias("avg_total_amount"),
        exact_avg("trip_distance").alias("avg_trip_distance"),
        (F.avg("trip_seconds") / 60.0).alias("avg_trip_minutes"),
        F.avg("measurable_tip_rate").alias("avg_measurable_tip_rate"),
        F.count("measurable_tip_rate").alias("measurable_tip_trip_count"),
    )
    med = exact_median(t.select(*_CUBE_KEYS, "total_amount"), _CUBE_KEYS, "total_amount", "median_total_amount")
    joined = cube.join(med, null_safe_join_cond(cube, med, _CUBE_KEYS), "left")
    return joined.select(
        *[cube[c] for c in _CUBE_KEYS],
        "trip_count", "billable_trip_count", "total_revenue", "fare_revenue", "tip_revenue", "surcharge_revenue",
        "total_miles", "total_paid_hours", "avg_total_amount", "avg_trip_distance", "avg_trip_minutes",
        "median_total_amount", "avg_measurable_tip_rate", "measurable_tip_trip_count",
        (F.col("measurable_tip_trip_count") / F.col("trip_count")).alias("tip_measurable_share"),
    )


def approx_median_total_zone_daypart(fz: DataFrame, rules: Rules = DEFAULT_RULES, accuracy: int = 10000) -> DataFrame:
    """Demand-cube cells with an approximate median total from a mergeable quantile sketch."""
    keys = [c for c in _CUBE_KEYS if c != "pickup_location_id"]
    t = _cube_input(fz, rules)
    return t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("total_amount", 0.5, accuracy).alias("approx_median_total_amount"),
    )


def agg_od_flow_matrix(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flows between zone versions with at least ``rules.od_min_trips`` billable in-window trips."""
    t = _billable_window(fz, rules).where(F.col("pickup_zone_key").isNotNull() & F.col("dropoff_zone_key").isNotNull())
    g = t.groupBy(
        F.col("pickup_zone_key").alias("origin_zone_key"), F.col("dropoff_zone_key").alias("dest_zone_key"),
        F.col("pickup_zone_location_id").alias("origin_location_id"), F.col("pickup_borough").alias("origin_borough"),
        F.col("dropoff_zone_location_id").alias("dest_location_id"), F.col("dropoff_borough").alias("dest_borough"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_fare"),
        exact_avg("trip_distance").alias("avg_distance"),
        (F.avg("trip_seconds") / 60.0).alias("avg_minutes"),
    ).where(F.col("trip_count") >= rules.od_min_trips)
    return g.select(
        "origin_zone_key", "dest_zone_key", "origin_location_id", "origin_borough", "dest_location_id", "dest_borough",
        (F.col("origin_borough") == F.col("dest_borough")).alias("is_intra_borough"),
        "trip_count", "total_revenue", "avg_fare", "avg_distance", "avg_minutes",
        F.try_divide(F.col("avg_distance"), F.col("avg_minutes") / 60.0).alias("avg_corridor_mph"),
    )


def borough_od_flow_monthly(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = _billable_window(fz, rules).where(F.col("pickup_zone_key").isNotNull() & F.col("dropoff_zone_key").isNotNull())
    return t.groupBy(
        month_start("pickup_date").alias("trip_month"),
        F.col("pickup_borough").alias("origin_borough"), F.col("dropoff_borough").alias("dest_borough"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_fare"),
        exact_avg("trip_distance").alias("avg_distance"),
        (F.avg("trip_seconds") / 60.0).alias("avg_minutes"),
    )


def agg_trip_band_profile(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = trip_bands(_window(fz, rules).where(F.col("pickup_zone_key").isNotNull()))
    return t.groupBy(
        "distance_band_order", "duration_band_order", "fare_band_order", "service_type",
        F.col("pickup_borough").alias("borough_name"), "daypart_code",
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_total_amount"),
        F.avg("tip_rate_on_fare").alias("avg_tip_rate"),
        F.count_if(~(F.col("total_amount") > 0)).alias("non_billable_count"),
    )


def borough_dow_daypart_demand(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = _window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
    return t.groupBy(
        F.col("pickup_borough").alias("borough_name"), weekday_sunday0("pickup_date").alias("day_of_week"), "daypart_code",
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_fare"),
    )


def _service_summary(t: DataFrame, grain: list, with_fees: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("trip_distance").alias("total_miles"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_fare"),
    ]
    if with_fees:
        fee = F.col("total_amount").cast("decimal(18,2)") * F.col("processor_fee_pct")
        aggs.append(F.sum(fee).cast("double").alias("est_processor_fees"))
    return t.groupBy(*grain).agg(*aggs)


def mart_monthly_service_summary(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable in-window summary per month, service type and listed payment method."""
    t = _billable_window(fz, rules).where(F.col("payment_method_name").isNotNull())
    return _service_summary(
        t, [month_start("pickup_date").alias("trip_month"), "service_type", "payment_method_name",
            "settlement_class", "counts_as_revenue"], True,
    )


def monthly_service_rate_plan_summary(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = _billable_window(fz, rules).where(F.col("payment_method_name").isNotNull())
    return _service_summary(
        t, [month_start("pickup_date").alias("trip_month"), "service_type", "payment_method_name", "rate_code_id"], True,
    )


# Revenue walk components in order: (order, name, trip column).
REVENUE_COMPONENTS = (
    (1, "fare", "fare_amount"),
    (2, "tip", "tip_amount"),
    (3, "tolls", "tolls_amount"),
    (4, "extra", "extra"),
    (5, "mta_tax", "mta_tax"),
    (6, "improvement_surcharge", "improvement_surcharge"),
    (7, "congestion_surcharge", "congestion_surcharge"),
    (8, "airport_fee", "airport_fee_filled"),
    (9, "residual", "_residual_ex_fee"),
)


def mart_revenue_component_bridge(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable in-window revenue per month, service type and pickup borough split
    into nine ordered components that sum to the total (the residual excludes
    the airport fee, which has its own component)."""
    t = (
        _billable_window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
        .withColumn("_residual_ex_fee", (cents("fare_residual") - cents("airport_fee_filled")) / 100.0)
    )
    grain = [month_start("pickup_date").alias("trip_month"), "service_type", F.col("pickup_borough").alias("borough_name")]
    sums = t.groupBy(*grain).agg(
        F.sum(cents("total_amount")).alias("_total"),
        *[F.sum(cents(c)).alias(f"_c{o}") for o, _n, c in REVENUE_COMPONENTS],
    )
    walk = F.explode(F.array(*[
        F.struct(F.lit(o).alias("component_order"), F.lit(n).alias("component_name"), F.col(f"_c{o}").alias("_cents"))
        for o, n, _c in REVENUE_COMPONENTS
    ])).alias("w")
    return (
        sums.select("trip_month", "service_type", "borough_name", "_total", walk)
        .where(F.col("w._cents").isNotNull())
        .select(
            "trip_month", "service_type", "borough_name",
            F.col("w.component_order").alias("component_order"),
            F.col("w.component_name").alias("component_name"),
            (F.col("w._cents") / 100.0).alias("amount"),
            F.try_divide(F.col("w._cents").cast("double"), F.col("_total").cast("double")).alias("share_of_total"),
        )
    )


def mart_trip_quality_scorecard(fz: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly quality counts per vendor and service type; NULL verdicts count nowhere."""
    from tripyard.plans.trips import is_clean_trip

    t = _window(fz, rules).withColumn("_clean", is_clean_trip())
    cnt = F.count_if
    g = t.groupBy(month_start("pickup_date").alias("trip_month"), "vendor_id", "service_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        cnt(F.col("_clean")).alias("clean_trip_count"),
        cnt(~F.col("is_billable")).alias("non_billable_count"),
        cnt(F.col("is_refund")).alias("refund_count"),
        cnt(F.col("is_zero_distance")).alias("zero_distance_count"),
        cnt(F.col("is_implausibly_fast")).alias("implausible_speed_count"),
        cnt(F.col("is_sparse_vendor_feed")).alias("sparse_feed_count"),
        cnt(F.col("is_unresolved_pickup_zone")).alias("unresolved_zone_count"),
        cnt(F.col("is_undocumented_rate_code")).alias("undocumented_rate_count"),
        cnt(F.col("has_unexplained_residual")).alias("unbalanced_total_count"),
    )
    return g.withColumn("clean_rate", F.col("clean_trip_count") / F.col("trip_count")).withColumn(
        "sparse_feed_rate", F.col("sparse_feed_count") / F.col("trip_count")
    )


def gold_daily_zone_revenue(conformed: DataFrame, zone_attrs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Older daily zone revenue: conformed trips, unversioned (current) zone lookup, left join."""
    z = broadcast_if_small(zone_attrs.select(
        F.col("location_id").alias("_zl"), "borough_name", "zone_name", F.col("is_unresolved_zone").alias("is_unknown_borough"),
    ))
    t = _billable_window(conformed, rules).join(z, F.col("pickup_location_id") == F.col("_zl"), "left")
    return t.groupBy(
        F.to_date("pickup_datetime").alias("trip_date"), "pickup_location_id", "borough_name", "zone_name", "is_unknown_borough",
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("fare_amount").alias("fare_revenue"),
        exact_sum("tip_amount").alias("tip_revenue"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def gold_monthly_service_summary(conformed: DataFrame, payment_methods: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    pm = broadcast_if_small(payment_methods.select(
        F.col("payment_type_code").cast("bigint").alias("_pc"), "payment_method_name"
    ))
    t = _billable_window(conformed, rules).join(pm, F.col("payment_type") == F.col("_pc"), "left")
    return _service_summary(t, [month_start("pickup_datetime").alias("trip_month"), "service_type", "payment_method_name"], False)


def weather_class() -> F.Column:
    return (
        F.when(F.col("snow_inches") > 0.5, F.lit("snow"))
        .when(F.col("precip_inches") > 0.10, F.lit("wet"))
        .when(F.col("temp_avg_f") > 80, F.lit("hot"))
        .when(F.col("temp_avg_f") < 32, F.lit("freezing"))
        .otherwise(F.lit("fair"))
    )


def stage_weather(weather: DataFrame) -> DataFrame:
    return weather.select(
        "observation_id", "obs_date", "borough_name", "temp_avg_f", "precip_inches", "snow_inches",
        (F.col("precip_inches") > 0.10).alias("is_wet_day"),
        (F.col("snow_inches") > 0.50).alias("is_snow_day"),
    )


def agg_weather_demand_daily(weather: DataFrame, current_zones: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per weather observation with that day's trips in its borough.

    Trips are aggregated per (day, borough) first - counting only trips
    resolved to a zone's current version - and then joined to the
    observations, so the join never sees trip rows."""
    cz = broadcast_if_small(current_zones.select(F.col("zone_key").alias("_zk"), F.col("borough_name").alias("_b")))
    per_day = (
        fct.join(cz, F.col("pickup_zone_key") == F.col("_zk"))
        .groupBy(F.col("pickup_date").alias("_d"), "_b")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(cents("total_amount")).alias("_rev"),
            F.sum(cents("trip_distance")).alias("_dist"),
            F.sum("trip_seconds").alias("_secs"),
        )
    )
    j = weather.join(per_day, (F.col("obs_date") == F.col("_d")) & (F.col("borough_name") == F.col("_b")), "left")
    n = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    return j.select(
        "observation_id", "obs_date", "borough_name", weather_class().alias("weather_class"),
        n.alias("trip_count"),
        (F.col("_rev") / 100.0).alias("total_revenue"),
        F.try_divide(F.col("_dist").cast("double"), F.col("_n") * 100.0).alias("avg_trip_distance"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_n") * 100.0).alias("avg_fare"),
        F.try_divide(F.col("_secs") / 3600.0, F.col("_n").cast("double")).alias("avg_paid_hours_per_trip"),
    )


def trip_weather_slice(fz: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every in-window trip with the day's observation for its as-of pickup borough
    (the revision, i.e. the greater observation id, when there are two)."""
    from tripyard.operators.dedup import first_per_key

    w = first_per_key(
        weather.select("obs_date", "borough_name", "observation_id", "temp_avg_f", "precip_inches", "snow_inches"),
        ["obs_date", "borough_name"], ["observation_id"], largest=True,
    )
    w = broadcast_if_small(w.select(
        F.col("obs_date").alias("_d"), F.col("borough_name").alias("_b"), "observation_id",
        weather_class().alias("weather_class"), "temp_avg_f",
    ))
    t = _window(fz, rules)
    return t.join(w, (F.col("pickup_date") == F.col("_d")) & (F.col("pickup_borough") == F.col("_b")), "left").select(
        "trip_key", "pickup_date", F.col("pickup_borough").alias("borough_name"), "observation_id", "weather_class", "temp_avg_f",
    )


def airport_pickup_fact(fz: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips picked up in an airport zone (any version flagged), all fee components."""
    airports = broadcast_if_small(zones.where(F.col("is_airport_zone")).select(F.col("location_id").alias("_al")).distinct())
    t = fz.join(airports, F.col("pickup_location_id") == F.col("_al"), "left_semi")
    return t.select(
        "trip_key", "service_type", "pickup_datetime", "pickup_location_id", "fare_amount", "extra", "mta_tax",
        "improvement_surcharge", "congestion_surcharge", F.col("airport_fee_filled").alias("airport_fee"),
        "tolls_amount", "tip_amount", "total_amount", "total_surcharges", "fare_residual",
    )


def holiday_demand(fz: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each holiday's trips and revenue per pickup borough against the mean of the other days of its weekday.

    Days without trips count as days.  Trips are added up per day and borough first; what follows is a few hundred
    rows a borough.
    """
    daily = (
        _billable_window(fz, rules).where(F.col("pickup_zone_key").isNotNull())
        .groupBy("pickup_date", F.col("pickup_borough").alias("borough_name"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("cents"))
        .withColumn("weekday", F.dayofweek("pickup_date"))
    )
    # An empty entry per borough and weekday keeps boroughs that have no trip on a holiday's weekday.
    empty = daily.select("borough_name").distinct().select(
        F.lit(None).cast("date").alias("pickup_date"), "borough_name", F.lit(0).cast("long").alias("trips"),
        F.lit(0).cast("long").alias("cents"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    first, end = F.lit(rules.report_start).cast("date"), F.lit(rules.report_end).cast("date")
    holidays = calendar.where("is_holiday").where((F.col("calendar_date") >= first) & (F.col("calendar_date") < end)).select(
        F.col("calendar_date").alias("holiday_date"), "holiday_name", F.dayofweek("calendar_date").alias("weekday"))
    days = calendar.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(end, 1))).alias("day"))
    off = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("off"))
    ordinary_days = days.join(off, "day", "left_anti").groupBy(F.dayofweek("day").alias("weekday")).agg(F.count("day").alias("n_days"))
    rows = daily.unionByName(empty).join(off, F.col("pickup_date") == F.col("day"), "left")
    rows = rows.join(holidays, "weekday").join(ordinary_days, "weekday", "left")
    on_day, ordinary = F.col("pickup_date") == F.col("holiday_date"), F.col("off").isNull()

    def total(condition, value):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    return rows.groupBy("holiday_date", "borough_name", "holiday_name", "n_days").agg(
        total(on_day, "trips").alias("trip_count"),
        (total(on_day, "cents") / 100.0).alias("total_revenue"),
        safe_ratio(total(ordinary, "trips"), F.col("n_days")).alias("ordinary_trips"),
        safe_ratio(total(ordinary, "cents") / 100.0, F.col("n_days")).alias("ordinary_revenue"),
    ).withColumn("trip_ratio", safe_ratio("trip_count", "ordinary_trips")).drop("n_days")
