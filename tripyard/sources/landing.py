"""Landing raw feeds as bronze tables, with an optional seeded sample."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.schemas import SOURCE_SCHEMAS
from tripyard.sources.sinks import path_exists
from tripyard.sources.tables import require_files, validate_schema

# Pickup column of each trip feed.
PICKUP_COLUMN = {"yellow_trips": "tpep_pickup_datetime", "green_trips": "lpep_pickup_datetime"}
SERVICE_TYPE = {"yellow_trips": "yellow", "green_trips": "green"}
# Files whose columns are looked up at the same time.
FOOTERS_AT_ONCE = 16


def read_feed(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read a raw feed location, or some of its files, with the declared schema.

    An empty location is an error, and so is any single file with a missing,
    extra or differently typed column; the error names the file.  Only footers
    are read for this.
    """
    if isinstance(path, str):
        require_files(path)
    declared = SOURCE_SCHEMAS[name]
    feed = spark.read.schema(declared).parquet(*([path] if isinstance(path, str) else path))

    def check(file: str) -> None:
        validate_schema(spark.read.parquet(file).schema, declared, f"{name}, {file}", exact=True)

    with ThreadPool(FOOTERS_AT_ONCE) as pool:
        pool.map(check, feed.inputFiles())
    return feed


def sample_rows(df: DataFrame, fraction: float | None, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli,
    seeded: the same seed, input and partitioning keep the same rows).  With
    ``fraction`` None the frame is returned whole: sampling is off unless asked for."""
    if fraction is None:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def land_feed(df: DataFrame, target: str) -> None:
    """Write a feed unchanged (all raw and lineage columns), replacing any earlier landing."""
    df.write.mode("overwrite").parquet(target)


_FILES = "file string, length long, modified long, landing int"


def land_new_files(spark: SparkSession, path: str, name: str, target: str, run: int) -> DataFrame:
    """Land the files at ``path`` that no earlier run has landed, and return their rows.

    The rows are added to ``target`` as the partition ``landing=run``, which a repeated run writes anew.  Which file was landed by which run is
    kept beside the table; a file that was replaced since counts as new.  Only new files are opened and checked.
    """
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed, found = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(location, True), []
    while listed.hasNext():
        f = listed.next()
        if f.getPath().getName()[0] not in "._":
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    if not found:
        raise FileNotFoundError(f"no files at {path}")
    log, landed = f"{target}__files", set()
    if path_exists(spark, log):
        landed = {(r.file, r.length, r.modified) for r in spark.read.schema(_FILES).parquet(log).where(F.col("landing") < run).collect()}
    new = [f for f in found if f not in landed]
    if not new:
        return spark.createDataFrame([], SOURCE_SCHEMAS[name])
    rows = read_feed(spark, [f for f, _, _ in new], name).withColumn("landing", F.lit(run))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing").parquet(target)
    spark.createDataFrame([(*f, run) for f in new], _FILES).coalesce(1).write.mode("append").parquet(log)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{target}/landing={run}")


def landing_manifest(bronze: DataFrame, name: str) -> DataFrame:
    """One row per landed file: rows, load id (greatest), least and greatest pickup."""
    pickup = PICKUP_COLUMN[name]
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("_load_id").alias("load_id"),
        F.min(pickup).alias("min_pickup"),
        F.max(pickup).alias("max_pickup"),
    ).select(F.lit(SERVICE_TYPE[name]).alias("service_type"), "_source_file", "row_count", "load_id", "min_pickup", "max_pickup")


def land_trip_feeds(spark: SparkSession, feeds: dict[str, str], bronze_dir: str,
                    sample_fraction: float | None = None, seed: int = 0) -> DataFrame:
    """Land each trip feed (``{table name: source location}``) into
    ``bronze_dir/<name>`` and return the manifest read back from the landed
    tables, so it describes what was actually written."""
    manifests = []
    for name, path in feeds.items():
        target = f"{bronze_dir.rstrip('/')}/{name}"
        land_feed(sample_rows(read_feed(spark, path, name), sample_fraction, seed), target)
        landed = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(target)
        manifests.append(landing_manifest(landed, name))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def with_lineage(df: DataFrame, load_id: str) -> DataFrame:
    """Adds the load id, the source file's base name and the load time, each only where the source has none."""
    lineage = {
        "_load_id": F.lit(load_id),
        "_source_file": F.element_at(F.split(F.input_file_name(), "/"), -1),
        "_loaded_at": F.current_timestamp().cast("timestamp_ntz"),
    }
    return df.withColumns({name: value for name, value in lineage.items() if name not in df.columns})


def land_masters(spark: SparkSession, sources: dict[str, str], bronze_dir: str, load_id: str) -> DataFrame:
    """Land each master or fleet source (``{table name: location}``) unchanged into ``bronze_dir/<name>``.

    Every file is checked against the declared schema first; all sources are checked before any is written.  The
    manifest has one row per source, counted from the landed table: rows, distinct values of the first column, and
    declared columns.
    """
    checked = {name: read_feed(spark, path, name) for name, path in sources.items()}
    manifest = []
    for name, df in checked.items():
        target = f"{bronze_dir.rstrip('/')}/{name}"
        land_feed(with_lineage(df, load_id), target)
        manifest.append(spark.read.parquet(target).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(df.columns[0]).alias("distinct_ids"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_ids", F.lit(len(df.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, manifest)
