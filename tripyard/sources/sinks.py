"""Table sinks: full refresh, and an incremental upsert above a high-water mark.

Parquet has no delete, so the upsert rewrites the partitions (pickup
months) in which it replaces rows, with dynamic partition overwrite.  Each load is
recorded in a small load log next to the table, first as started (with the
mark it used) and then as committed.  The load after one that stopped midway
starts from that one's mark, under whatever run number, and because rows are
replaced by key it completes the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.membership import split_by_keys

EMPTY_MARK = dt.datetime(1900, 1, 1)
_LOG_SCHEMA = T.StructType([
    T.StructField("load_run", T.IntegerType()),
    T.StructField("mark", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: the table at ``path`` is replaced by ``df``, partitions that ``df`` lacks included."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_log(spark: SparkSession, log_path: str) -> list:
    if not path_exists(spark, log_path):
        return []
    return spark.read.schema(_LOG_SCHEMA).parquet(log_path).collect()


def _append_log(spark: SparkSession, log_path: str, run: int, mark: dt.datetime, status: str) -> None:
    spark.createDataFrame([(run, mark, status)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def committed_runs(spark: SparkSession, folder: str) -> set[int]:
    """The numbers of the runs that brought the tables in ``folder`` to an end."""
    return {r.load_run for r in _read_log(spark, f"{folder}/runs") if r.status == "committed"}


def commit_run(spark: SparkSession, folder: str, run: int) -> None:
    _append_log(spark, f"{folder}/runs", run, EMPTY_MARK, "committed")


def _write_months(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Writes ``df`` by month.  Each task writes the months it holds, so no row is shuffled for it."""
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def _staged(df: DataFrame, path: str, partition_col: str) -> tuple[DataFrame, list[str]]:
    """``df`` written to ``path`` and read back, and its months: everything after this reads the rows, not their lineage."""
    _write_months(df, path, partition_col)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return rows, [r[0] for r in rows.select(partition_col).distinct().collect()]


def incremental_upsert(spark: SparkSession, source: DataFrame | Callable[[dt.datetime], DataFrame], target: str, key: str, ts: str,
                       run: int, partition_col: str = "pickup_month", partition_expr: F.Column | None = None) -> int:
    """Load ``source`` rows with ``ts`` strictly later than the target's latest
    ``ts`` (1900-01-01 when empty), replacing target rows with the same ``key``.

    A ``source`` that is a function gets that mark and returns at least the rows after it, so it can filter before it
    joins or deduplicates and read one new day instead of all history.  Rows are tagged ``load_run = run``.  Keys are looked up
    only in the partitions that receive rows; of these, the ones that hold such a key are rewritten and the others get new
    files.  Returns the number of partitions written (0 when nothing is new).  A rerun of a committed run changes nothing.  Runs
    recorded as started but not committed are made good by this one, which loads from the earliest of their marks.
    """
    log_path = f"{target.rstrip('/')}__loads"
    staging = f"{target.rstrip('/')}__staging/run={run}"
    log = _read_log(spark, log_path)
    committed = {r.load_run for r in log if r.status == "committed"}
    if run in committed:
        return 0
    stopped = {r.load_run: r.mark for r in log if r.load_run not in committed}
    have_target = path_exists(spark, target)
    if stopped:
        mark = min(stopped.values())
    else:
        mark = EMPTY_MARK
        if have_target:
            latest = spark.read.parquet(target).agg(F.max(ts)).first()[0]
            mark = latest or EMPTY_MARK
    if run not in stopped:
        _append_log(spark, log_path, run, mark, "started")

    part = partition_expr if partition_expr is not None else F.date_format(F.col(ts), "yyyy-MM")
    above = source(mark) if callable(source) else source
    new, months = _staged(above.where(F.col(ts) > F.lit(mark).cast(T.TimestampNTZType())).withColumn("load_run", F.lit(run))
                          .withColumn(partition_col, part), f"{staging}/new", partition_col)
    if months:
        rewritten = []
        if have_target:
            existing = spark.read.parquet(target).where(F.col(partition_col).isin(*months))
            replaced = existing.join(new.select(key), key, "left_semi").select(partition_col).distinct()
            rewritten = [r[0] for r in replaced.collect()]
        if rewritten:
            in_rewritten = F.col(partition_col).isin(*rewritten)
            kept = existing.where(in_rewritten).join(new.select(key), key, "left_anti")
            # Materialise the merge before touching the target, so the overwrite never reads the files it replaces.
            merged, _ = _staged(kept.unionByName(new.where(in_rewritten)), f"{staging}/merged", partition_col)
            _write_months(merged, target, partition_col)
            new = new.where(~in_rewritten)
        if len(rewritten) < len(months):
            _write_months(new, target, partition_col, "append")
    for finished in sorted({run, *stopped}):
        _append_log(spark, log_path, finished, mark, "committed")
    return len(months)


def append_missing(spark: SparkSession, source: DataFrame, target: str, key: str, ts: str, run: int | None = None,
                   partition_col: str = "pickup_month", one_per_key: Callable[[DataFrame, bool], DataFrame] | None = None) -> None:
    """Add the ``source`` rows whose ``key`` the target lacks, whatever their ``ts``, tagged ``load_run = run`` if there is a run.

    It picks up rows that arrived behind the high-water mark of ``incremental_upsert``.  Only the months that ``source`` has
    rows in are searched for its keys, so ``source`` should be what newly arrived.  Rows already in the target stay as they are
    and their files are not touched, so a rerun adds nothing, and the run after one that stopped midway adds what is
    still missing.  ``source`` is read several times, first for its keys alone.  It holds each key once, or ``one_per_key``
    picks the row to keep and is told whether the rows it gets are cheap to read again.  Keys are not NULL, and equal keys have equal months.
    """
    month = F.date_format(F.col(ts), "yyyy-MM")
    new, missing = source, None
    try:
        if path_exists(spark, target):
            months = [r[0] for r in source.select(month.alias(partition_col)).distinct().collect()]
            held = spark.read.parquet(target).where(F.col(partition_col).isin(*months))
            missing = source.select(key).join(held.select(key), key, "left_anti").persist()
            if missing.isEmpty():
                return
            new = split_by_keys(source, key, missing)[0].join(missing, key, "left_semi")
        if one_per_key is not None:
            new = one_per_key(new, missing is None)
        if run is not None:
            new = new.withColumn("load_run", F.lit(run))
        _write_months(new.withColumn(partition_col, month), target, partition_col, "append")
    finally:
        if missing is not None:
            missing.unpersist()
