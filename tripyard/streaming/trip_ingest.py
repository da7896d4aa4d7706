"""Streaming ingest of trip feed files into the conformed trip table.

Files are read as a file stream, in arrival order.  Each batch is keyed and
deduplicated with the same rules as the batch conform job, and only keys not
yet in the target are appended.  The target
table itself is the record of emitted keys, and the stream's checkpoint holds
the file offsets, so a restart resumes after the last committed file; a batch
replayed after a failure finds its keys already present and appends nothing.
No watermark is used, so no late row is ever dropped.

The target is stored by pickup month.  A repeated trip has the same pickup
(the pickup second is part of its key), so a batch is checked only against
the months it contains - a monthly file and its stragglers - instead of the
whole history of emitted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import trips
from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.sinks import append_missing

_FEEDS = {"yellow_trips": ("yellow", "tpep"), "green_trips": ("green", "lpep")}


def ingest_trip_files(spark: SparkSession, landing_dir: str, feed: str, target_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Process every file now in ``landing_dir`` (a folder of ``feed`` files) and stop.

    Run it again after more files land, or after a stop, with the same
    ``checkpoint_dir`` and ``target_dir``: it continues where it left off.
    A delivery that comes in several files belongs in one batch, so that the
    right one of its equal trips is kept: without ``files_per_batch``, a batch
    takes all files that are there.
    """
    service, prefix = _FEEDS[feed]
    reader = spark.readStream.schema(SOURCE_SCHEMAS[feed])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def keep_one(keyed: DataFrame, reread: bool) -> DataFrame:
        return trips.conformed(trips.dedup_trips(keyed, reread))

    def append_new_keys(batch: DataFrame, batch_id: int) -> None:
        keyed = trips._feed(batch, service, prefix).withColumn("trip_key", trips.natural_trip_key())
        if not keyed.isEmpty():
            append_missing(spark, keyed, target_dir, "trip_key", "pickup_datetime", one_per_key=keep_one)

    query = (
        reader.parquet(landing_dir).writeStream.foreachBatch(append_new_keys)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
