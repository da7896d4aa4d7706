"""Status intervals and zone-hour occupancy kept current from the status stream.

Events arrive in any order, late, early or twice.  Each shift's events are
kept as streaming state, a set per shift in which a repeat changes nothing.
When a batch brings events for a shift, all events of that shift are emitted,
and its intervals are computed from them by the batch job's own rules.  The sink
upserts intervals by id and recomputes the zone-hour rows they fall in,
upserting those by their key.

Upserts are appends to a change log tagged with the batch id; the current
table is the latest row per key.  State and offsets live in the checkpoint,
so a restart neither loses nor repeats an event, and a replayed batch writes
the same rows again under the same batch id.  No lateness bound is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.plans import fleet, fleet_reports
from tripyard.sources.schemas import STATUS_EVENTS


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch")


def current_intervals(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark.read.parquet(f"{out_dir}/intervals_log"), ["interval_id"])


def current_zone_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark.read.parquet(f"{out_dir}/zone_hours_log"), ["interval_date", "interval_hour", "location_id"])


def run_status_stream(spark: SparkSession, events_dir: str, staged_shifts: DataFrame, current_zones: DataFrame,
                      out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Process every event file now in ``events_dir`` and stop; rerun to continue.

    Without ``files_per_batch``, a batch takes all files that are there."""
    reader = spark.readStream.schema(STATUS_EVENTS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    event = F.struct(*[c for c in STATUS_EVENTS.names if c != "shift_id"])
    per_shift = reader.parquet(events_dir).groupBy("shift_id").agg(F.collect_set(event).alias("events"))
    log_dir = f"{out_dir}/intervals_log"
    hours_dir = f"{out_dir}/zone_hours_log"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The state is read once, into a table; what follows is planned like any batch job.
        changed_dir = f"{out_dir}/changed_shifts/batch={batch_id}"
        batch.write.mode("overwrite").parquet(changed_dir)
        events = spark.read.schema(batch.schema).parquet(changed_dir).select("shift_id", F.inline("events"))
        intervals = fleet.status_intervals(fleet.stage_status_events(events), staged_shifts)
        (intervals.withColumn("_batch", F.lit(batch_id).cast("long")).hint("rebalance", "interval_date")
         .write.mode("append").partitionBy("interval_date").parquet(log_dir))
        log = spark.read.schema(intervals.schema.add("_batch", "long")).parquet(log_dir)
        touched = (log.where(F.col("_batch") == batch_id).select("interval_date", "interval_hour", "zone_id")
                   .where(F.col("zone_id").isNotNull()).distinct())
        dates = [r[0] for r in touched.select("interval_date").distinct().collect()]
        if not dates:
            return
        live = _latest(log.where(F.col("interval_date").isin(*dates)), ["interval_id"])
        live = live.join(touched, ["interval_date", "interval_hour", "zone_id"], "left_semi")
        fct = fleet.fct_status_interval(live, current_zones)
        hourly = fleet_reports.agg_zone_occupancy_hourly(fct, current_zones)
        hourly.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(hours_dir)

    query = (
        per_shift.writeStream.foreachBatch(upsert)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
