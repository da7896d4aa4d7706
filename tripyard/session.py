"""Spark session settings the jobs expect, and where jobs may write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps,
# ANSI arithmetic (errors instead of silent overflow), adaptive execution
# (partition coalescing and skew-join splitting at runtime), and tables that are
# packed well and written to several months at once instead of sorted first.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(master: str = "local[*]", app_name: str = "tripyard",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied; shuffle partitions stay as they are unless given."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(JOB_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the session-level job settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs may write state and tables to.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors reach.  Only a local session without that setting gets a fresh
    private folder, so tests and single-machine runs work out of the box.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="tripyard-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder under the shared folder for one run of a job; whoever writes there first creates it."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a small intermediate is reused many times in one plan (ranks
    joined back to their input), so the plan does not repeat the upstream
    chain; the data survives the loss of executors because it is written to
    shared storage, not kept on them.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = shared_dir(spark)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    return df.checkpoint(eager=True)
