"""Points of interest per taxi zone, and how demand spreads over them.

The points are reference data of a bounded size.  Trips are added up per month and zone before they meet the points,
so no trip is ever multiplied by the points of its zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import broadcast_if_small, cents, month_start

AIRPORT_CATEGORY = "AIRPORT"


def bridge_zone_poi(points: DataFrame) -> DataFrame:
    """One row per point with its share of its zone's demand weight; NULL where the zone's weights add up to 0."""
    total = F.sum("demand_weight").over(Window.partitionBy("location_id"))
    return points.select(
        "location_id", "poi_id", "poi_category", "poi_name", "demand_weight",
        F.try_divide(F.col("demand_weight").cast("double"), total.cast("double")).alias("allocation_factor"),
    )


def zone_poi_attributes(zones: DataFrame, points: DataFrame) -> DataFrame:
    """Each current zone's number of points, their weight, whether one is an airport, and the distinct categories."""
    per_zone = points.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("demand_weight").alias("weight"),
        F.max(F.col("poi_category") == AIRPORT_CATEGORY).alias("airport"),
        F.array_join(F.array_sort(F.collect_set("poi_category")), ",").alias("poi_categories"),
    )
    return zones.select("location_id").join(per_zone, "location_id", "left").select(
        "location_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("poi_count"),
        F.coalesce("weight", F.lit(0)).cast("long").alias("poi_demand_weight"),
        F.coalesce("airport", F.lit(False)).alias("has_airport_poi"),
        "poi_categories",
    )


def poi_category_demand(billable: DataFrame, bridge: DataFrame) -> DataFrame:
    """Monthly billable trips and revenue, each trip split over the points of its pickup zone by their shares.

    Trips of zones without a usable share go whole to the NULL category, so a month's rows add up to its trips.
    """
    demand = billable.groupBy(month_start("pickup_datetime").alias("trip_month"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.sum(cents("total_amount")).alias("_cents"))
    shares = (
        bridge.where(F.col("allocation_factor").isNotNull())
        .groupBy("location_id", "poi_category").agg(F.sum("allocation_factor").alias("_share"))
    )
    split = demand.join(broadcast_if_small(shares), demand["pickup_location_id"] == shares["location_id"], "left")
    share = F.coalesce("_share", F.lit(1.0))
    return split.groupBy("trip_month", "poi_category").agg(
        F.sum(F.col("_trips") * share).alias("allocated_trips"),
        (F.sum(F.col("_cents") * share) / 100.0).alias("allocated_revenue"),
    )
