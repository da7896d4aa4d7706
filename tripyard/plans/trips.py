"""Trip models: conform the two feeds, key and deduplicate, stage, enrich,
decompose fares, flag quality and resolve versioned zones.

Each function takes and returns DataFrames and performs no action.  The
conformed trips carry the feed-only columns through the single deduplication
shuffle, so enrichment, fare components and quality flags are added as columns
rather than joined back on the trip key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import (
    band_order,
    bool_and3,
    cents,
    broadcast_if_small,
    daypart_code,
    date_key,
    hash_key,
    in_window,
    safe_ratio,
    seconds_between,
    text_of,
)
from tripyard.operators.dedup import first_per_key
from tripyard.operators.membership import first_per_rarely_repeated_key, split_by_keys
from tripyard.settings import (
    DEFAULT_RULES,
    DISTANCE_BANDS,
    DURATION_BANDS,
    FARE_BANDS,
    Rules,
)

# Output columns of the conformed trip table, in order.
CONFORMED_COLUMNS = [
    "trip_key", "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag",
    "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "total_amount", "_load_id", "_source_file",
]
# Feed-only columns carried alongside until enrichment.
EXTRA_COLUMNS = ["airport_fee", "ehail_fee", "trip_type"]

_SHARED = [
    "passenger_count", "trip_distance", "store_and_fwd_flag", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "total_amount", "_load_id", "_source_file",
]


def _feed(df: DataFrame, service_type: str, prefix: str) -> DataFrame:
    cols = {
        "service_type": F.lit(service_type),
        "vendor_id": F.col("vendorid"),
        "pickup_datetime": F.col(f"{prefix}_pickup_datetime"),
        "dropoff_datetime": F.col(f"{prefix}_dropoff_datetime"),
        "rate_code_id": F.col("ratecodeid"),
        "pickup_location_id": F.col("pulocationid"),
        "dropoff_location_id": F.col("dolocationid"),
        "airport_fee": F.col("airport_fee") if "airport_fee" in df.columns else F.lit(None).cast("double"),
        "ehail_fee": F.col("ehail_fee") if "ehail_fee" in df.columns else F.lit(None).cast("double"),
        "trip_type": F.col("trip_type") if "trip_type" in df.columns else F.lit(None).cast("bigint"),
    }
    cols.update({c: F.col(c) for c in _SHARED})
    ordered = [c for c in CONFORMED_COLUMNS if c != "trip_key"] + EXTRA_COLUMNS
    return df.select(*[cols[c].alias(c) for c in ordered])


def natural_trip_key() -> F.Column:
    """Natural key of a conformed-shape trip row: MD5 over service type, vendor,
    pickup and dropoff to the second, both zones, distance and total to the cent."""
    return hash_key(
        F.col("service_type"),
        text_of("vendor_id", T.IntegerType()),
        text_of("pickup_datetime", T.TimestampNTZType()),
        text_of("dropoff_datetime", T.TimestampNTZType()),
        text_of("pickup_location_id", T.IntegerType()),
        text_of("dropoff_location_id", T.IntegerType()),
        text_of("trip_distance", T.DoubleType()),
        text_of("total_amount", T.DoubleType()),
    )


def unify_feeds(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both raw feeds under shared names, tagged by service type and keyed; every raw row kept."""
    return (
        _feed(yellow, "yellow", "tpep")
        .unionByName(_feed(green, "green", "lpep"))
        .withColumn("trip_key", natural_trip_key())
    )


def dedup_trips(keyed: DataFrame, reread: bool = False) -> DataFrame:
    """One raw row per trip key: earliest source file, then load id, then the
    remaining conformed columns in order (NULLs first).

    With ``reread``, for trips that are written out, the feeds are read several times so that only repeated trips are shuffled."""
    rest = [c for c in CONFORMED_COLUMNS if c not in ("trip_key", "_source_file", "_load_id")]
    order = ["_source_file", "_load_id"] + rest + EXTRA_COLUMNS
    pick = first_per_rarely_repeated_key if reread else first_per_key
    return pick(keyed.select(*CONFORMED_COLUMNS, *EXTRA_COLUMNS), ["trip_key"], order)


def deduped_after(yellow: DataFrame, green: DataFrame, mark: dt.datetime) -> DataFrame:
    """The deduplicated trips picked up after ``mark``.

    The mark filters the raw rows, so both scans skip what lies before it.  That is exact, because the key holds the pickup
    time: all copies of a trip lie on the same side.
    """
    raw = unify_feeds(yellow, green)
    return dedup_trips(raw.where(F.col("pickup_datetime") > F.lit(mark).cast(T.TimestampNTZType())), reread=True)


def conformed(deduped: DataFrame) -> DataFrame:
    return deduped.select(*CONFORMED_COLUMNS)


def trip_feed_extras(deduped: DataFrame) -> DataFrame:
    return deduped.select(
        "trip_key",
        "service_type",
        F.when(F.col("service_type") == "yellow", F.col("airport_fee")).alias("airport_fee"),
        F.when(F.col("service_type") == "green", F.col("ehail_fee")).alias("ehail_fee"),
        F.when(F.col("service_type") == "green", F.col("trip_type")).alias("trip_type"),
    )


def stage_trips(trips: DataFrame) -> DataFrame:
    """Add pickup date and hour, signed whole-second duration and average speed."""
    secs = seconds_between("pickup_datetime", "dropoff_datetime")
    return (
        trips.withColumn("pickup_date", F.to_date("pickup_datetime"))
        .withColumn("pickup_hour", F.hour("pickup_datetime").cast("int"))
        .withColumn("trip_seconds", secs)
        .withColumn("avg_mph", F.try_divide(F.col("trip_distance"), F.col("trip_seconds") / F.lit(3600.0)))
    )


def billable_in_window(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return trips.where(in_window("pickup_datetime", rules.report_start, rules.report_end) & (F.col("total_amount") > 0))


def enrich(deduped: DataFrame) -> DataFrame:
    """Restore feed-only fees and label the airport-fee status; row count unchanged."""
    is_green = F.col("service_type") == "green"
    return (
        deduped.withColumn("airport_fee", F.when(~is_green, F.col("airport_fee")))
        .withColumn("ehail_fee", F.when(is_green, F.col("ehail_fee")))
        .withColumn("trip_type", F.when(is_green, F.col("trip_type")))
        .withColumn(
            "airport_fee_status",
            F.when(is_green, F.lit("not_applicable"))
            .when(F.col("airport_fee").isNull(), F.lit("missing"))
            .otherwise(F.lit("present")),
        )
    )


def _zero_filled_cents(c: str) -> F.Column:
    # Amounts are whole cents; adding them as longs keeps the residual exact.
    return F.coalesce(cents(c), F.lit(0).cast("long"))


def fare_components(trips: DataFrame, payment_methods: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Surcharges, zero-filled airport fee, unexplained residual and tip rates.

    ``airport_fee`` keeps the raw (nullable) fee; the zero-filled value is
    ``airport_fee_filled``.  The payment lookup is a bounded reference table
    and is broadcast.
    """
    pm = broadcast_if_small(
        payment_methods.select(
            F.col("payment_type_code").cast("bigint").alias("_pm_code"),
            F.col("tip_is_captured").alias("_tip_captured"),
            F.col("counts_as_revenue"),
            F.col("processor_fee_pct"),
            F.col("payment_method_name"),
            F.col("settlement_class"),
        )
    )
    z = _zero_filled_cents
    surcharge_cents = z("extra") + z("mta_tax") + z("improvement_surcharge") + z("congestion_surcharge")
    out = (
        trips.join(pm, F.col("payment_type") == F.col("_pm_code"), "left")
        .withColumn("total_surcharges", surcharge_cents / F.lit(100.0))
        .withColumn("airport_fee_filled", F.coalesce(F.col("airport_fee"), F.lit(0.0)))
        .withColumn(
            "fare_residual",
            (z("total_amount") - z("fare_amount") - z("tip_amount") - z("tolls_amount") - surcharge_cents)
            / F.lit(100.0),
        )
        .withColumn("has_unexplained_residual", F.abs(F.col("fare_residual")) > F.lit(rules.residual_tolerance))
        .withColumn("tip_rate_on_fare", F.try_divide(F.col("tip_amount"), F.col("fare_amount")))
        .withColumn("measurable_tip_rate", F.when(F.col("_tip_captured"), F.col("tip_rate_on_fare")))
        .drop("_pm_code", "_tip_captured")
    )
    return out


def attach_zones(trips: DataFrame, lookup: DataFrame, date_col: str = "pickup_date") -> DataFrame:
    """Resolve both zone roles in one broadcast lookup each (see ``dims.zone_lookup``).

    Adds the current-version verdicts ``is_unresolved_pickup_zone`` and
    ``is_unresolved_dropoff_zone`` (NULL when the zone has no current
    version), and from the version in force on ``date_col`` (both roles use
    the pickup date): ``pickup_zone_key``, ``pickup_zone_location_id``,
    ``pickup_borough``, ``pickup_zone_name``, ``dropoff_zone_key``,
    ``dropoff_zone_location_id`` and ``dropoff_borough`` - NULL when no
    version is in force.  The row count never changes.
    """
    lk = broadcast_if_small(lookup)
    d = F.col(date_col)
    out = trips
    for role, loc in (("pickup", "pickup_location_id"), ("dropoff", "dropoff_location_id")):
        side = lk.select(
            F.col("location_id").alias(f"_{role}_loc"),
            F.col("is_unresolved_zone").alias(f"is_unresolved_{role}_zone"),
            F.col("segments").alias(f"_{role}_segs"),
        )
        out = out.join(side, F.col(loc) == F.col(f"_{role}_loc"), "left")
        seg = F.try_element_at(
            F.filter(F.col(f"_{role}_segs"), lambda s: (s["seg_start"] <= d) & (d < s["seg_end"])), F.lit(1)
        )
        out = out.withColumn(f"_{role}_seg", seg)
        out = out.withColumns({
            f"{role}_zone_key": F.col(f"_{role}_seg.zone_key"),
            f"{role}_zone_location_id": F.when(F.col(f"_{role}_seg").isNotNull(), F.col(loc)),
            f"{role}_borough": F.col(f"_{role}_seg.borough_name"),
            f"{role}_zone_name": F.col(f"_{role}_seg.zone_name"),
        }).drop(f"_{role}_loc", f"_{role}_segs", f"_{role}_seg")
    return out


def quality_flags(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Thirteen quality verdicts as columns; no row is removed.

    ``trips`` must carry the staged and enriched columns and the zone
    verdicts added by ``attach_zones``.
    """
    return trips.withColumns({
        "is_billable": F.col("total_amount") > 0,
        "is_refund": F.col("total_amount") < 0,
        "is_zero_distance": F.col("trip_distance") == 0,
        "is_implausibly_short": F.col("trip_seconds") < rules.min_plausible_trip_seconds,
        "is_implausibly_fast": F.coalesce(F.col("avg_mph"), F.lit(0.0)) > rules.max_plausible_mph,
        "is_negative_duration": F.col("trip_seconds") < 0,
        "is_zero_passenger": F.col("passenger_count") == 0,
        "is_missing_passenger_count": F.col("passenger_count").isNull(),
        "is_sparse_vendor_feed": F.col("passenger_count").isNull() & F.col("congestion_surcharge").isNull()
        & F.col("store_and_fwd_flag").isNull(),
        "is_undocumented_rate_code": F.col("rate_code_id") == 99,
        "is_missing_airport_fee": F.col("airport_fee_status") == "missing",
    })


QUALITY_FLAG_COLUMNS = [
    "is_billable", "is_refund", "is_zero_distance", "is_implausibly_short", "is_implausibly_fast",
    "is_negative_duration", "is_zero_passenger", "is_missing_passenger_count", "is_sparse_vendor_feed",
    "is_unresolved_pickup_zone", "is_unresolved_dropoff_zone", "is_undocumented_rate_code",
    "is_missing_airport_fee",
]
# The junk dimension leaves out the dropoff verdict.
JUNK_FLAG_COLUMNS = [c for c in QUALITY_FLAG_COLUMNS if c != "is_unresolved_dropoff_zone"]


def trip_quality_key() -> F.Column:
    return hash_key(*[text_of(c, T.BooleanType()) for c in JUNK_FLAG_COLUMNS])


def is_clean_trip() -> F.Column:
    return bool_and3(
        F.col("is_billable"),
        ~F.col("is_zero_distance"),
        ~F.col("is_implausibly_short"),
        ~F.col("is_implausibly_fast"),
        ~F.col("is_negative_duration"),
        ~F.col("is_unresolved_pickup_zone"),
    )


def trip_bands(trips: DataFrame) -> DataFrame:
    """Distance, duration and fare band orders; a trip outside any band drops."""
    return (
        trips.withColumn("distance_band_order", band_order("trip_distance", DISTANCE_BANDS))
        .withColumn("duration_band_order", band_order(F.col("trip_seconds") / F.lit(60.0), DURATION_BANDS))
        .withColumn("fare_band_order", band_order("total_amount", FARE_BANDS))
        .where(
            F.col("distance_band_order").isNotNull()
            & F.col("duration_band_order").isNotNull()
            & F.col("fare_band_order").isNotNull()
        )
    )


def fleet_attribution(assignments: DataFrame) -> DataFrame:
    """One assignment per trip key: repeats collapse, then the smallest assignment id wins."""
    a = assignments.select("trip_key", "assignment_id", "shift_id", "driver_id", "vehicle_id")
    return first_per_key(a, ["trip_key"], ["assignment_id", "shift_id", "driver_id", "vehicle_id"])


FCT_TRIP_COLUMNS = [
    "trip_key", "service_type", "pickup_datetime", "pickup_date_key", "daypart_code", "pickup_zone_key",
    "dropoff_zone_key", "payment_type", "rate_code_id", "trip_quality_key", "shift_id", "driver_id",
    "vehicle_id", "is_fleet_attributed", "trip_distance", "trip_seconds", "fare_amount", "tip_amount",
    "total_surcharges", "airport_fee", "total_amount", "fare_residual", "measurable_tip_rate", "is_billable",
]


def fact_trip(wide: DataFrame, attribution: DataFrame) -> DataFrame:
    """The trip fact over the wide trip frame: one row per trip, every join a left join.

    The attribution side is joined on ``trip_key``; it holds at most one row
    per key, so the row count is that of the conformed trips.  The frame keeps
    the wide columns too (marts select what they need; Catalyst prunes the rest).
    """
    return fact_columns(_attributed(wide, attribution))


def _attributed(trips: DataFrame, attribution: DataFrame) -> DataFrame:
    att = attribution.select(
        F.col("trip_key").alias("_att_key"), "shift_id", "driver_id", "vehicle_id",
        F.lit(True).alias("_attributed"),
    )
    return (
        trips.join(att, F.col("trip_key") == F.col("_att_key"), "left")
        .withColumn("is_fleet_attributed", F.coalesce(F.col("_attributed"), F.lit(False)))
        .drop("_att_key", "_attributed")
    )


def attribute_stored(trips: DataFrame, attribution: DataFrame) -> DataFrame:
    """Stored trips with their fleet columns.  The fleet drives few of all trips, so only those that may be its own are joined."""
    fleet, others = split_by_keys(trips, "trip_key", attribution)
    return _attributed(fleet, attribution).unionByName(
        others.withColumn("is_fleet_attributed", F.lit(False)), allowMissingColumns=True)


def fact_columns(attributed: DataFrame) -> DataFrame:
    """The keys of the trip fact, added to wide trips with their fleet columns."""
    return (
        attributed.withColumn("pickup_date_key", date_key("pickup_date"))
        .withColumn("daypart_code", daypart_code("pickup_hour"))
        .withColumn("trip_quality_key", trip_quality_key())
    )
