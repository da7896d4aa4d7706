"""Connected components of a distributed list of links, and helpers to run Python over texts and keep results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import new_run_dir


TEXTS_PER_BATCH = 1000


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand at most ``TEXTS_PER_BATCH`` rows at a time to Python.

    Whole texts can be long; Spark's default of 10,000 of them at once takes much of a worker's memory.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXTS_PER_BATCH:
        conf.set(key, str(TEXTS_PER_BATCH))
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: computed once, and safe if executors are lost."""
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``; longs).

    Every round links each node's larger neighbours to its smallest one, then each node and its smaller neighbours to
    the smallest.  All components end as stars around their smallest node; the number of rounds grows with the
    logarithm of the longest chain.  Links stay distributed; the driver only sees whether a round changed any.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        new = written(small.where("a <> b").distinct(), "links")
        # A star forest is a fixed point: no node is both a leaf and a centre, and no leaf has two centres.
        centres = new.select(F.col("b").alias("a")).distinct()
        leaves = new.groupBy("a").count()
        if not leaves.where("count > 1").limit(1).count() and not leaves.join(centres, "a", "left_semi").limit(1).count():
            stars = new.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        edges = new
