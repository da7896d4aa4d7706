"""Shuffles rows uniformly into shards whose sizes differ by one row at most.

The shuffle follows a communication matrix.  Rows are written once in a random order within each input partition.
How many rows each partition sends to each shard is then drawn from the multivariate hypergeometric distribution:
exactly the counts that a uniform permutation of all rows would give, with exact shard sizes.  A partition's random
order decides which rows go where, the rows are exchanged, and each shard is permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import new_run_dir

# Rows that one task permutes together within a shard.
BUCKET_ROWS = 20_000


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, picked: int) -> int:
    """How many of ``picked`` items out of ``good + bad`` are good, for any population size.

    The probabilities follow from that of the likeliest count by their ratios, to 12 standard deviations around it.
    """
    total = good + bad
    low, high = max(0, picked - bad), min(good, picked)
    if low == high:
        return low
    mode = min(high, max(low, (picked + 1) * (good + 1) // (total + 2)))
    width = 20 + int(12 * (picked * (good / total) * (bad / total)) ** 0.5)
    k = np.arange(max(low, mode - width), min(high, mode + width) + 1, dtype=float)
    step = np.log((good - k[:-1]) * (picked - k[:-1])) - np.log(k[1:] * (bad - picked + k[1:]))
    log_p = np.concatenate(([0.0], np.cumsum(step)))
    chances = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[np.searchsorted(chances, draw.random() * chances[-1], side="right")])


def communication_matrix(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard; shard totals differ by one at most."""
    draw, total = np.random.default_rng(seed), sum(counts)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    rows = []
    for need in counts:
        row, pool = [], sum(free)
        for places in free:
            sent = _hypergeometric(draw, places, pool - places, need)
            row.append(sent)
            pool, need = pool - places, need - sent
        free = [places - sent for places, sent in zip(free, row)]
        rows.append(row)
    return rows


def shuffle_into_shards(rows: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Every row is placed, nulls and repeated rows included; shard sizes differ by one at most, and with fewer rows than
    shards some shards stay empty.  An empty table gives an empty result.  Input columns named ``shard`` or ``slot``
    are replaced; all others are kept.  The driver handles one count per input partition and shard.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    path = new_run_dir(spark, "shards") + "/rows"
    named = rows.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    (named.withColumn("_draw", F.rand(seed)).withColumn("_from", F.spark_partition_id())
     .sortWithinPartitions("_draw").withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
     .drop("_draw").write.option("compression", "zstd").parquet(path))
    placed = spark.read.parquet(path)

    counts = sorted((r["_from"], r["count"]) for r in placed.groupBy("_from").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = [(part, [int(x) for x in np.cumsum(row)]) for (part, _), row in zip(counts, matrix)]
    ends_table = spark.createDataFrame(ends, "_from int, _ends array<long>")
    sent = placed.join(F.broadcast(ends_table), "_from").withColumn(
        "shard", F.size(F.filter("_ends", lambda end: end <= F.col("_at")))).drop("_ends")

    # The second permutation: rows fall into random buckets of a shard, and each bucket is sorted by a random number.
    total = sum(n for _, n in counts)
    buckets = max(1, total // (shards * BUCKET_ROWS))
    mixed = F.xxhash64("_from", "_at", F.lit(seed))
    sent = sent.withColumn("_bucket", F.pmod(mixed, F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sent.groupBy("shard", "_bucket").count()
    starts = sizes.select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_bucket").orderBy(F.xxhash64("_at", "_from", F.lit(seed + 1)), "_from", "_at")
    done = sent.withColumn("_rank", F.row_number().over(inside)).join(starts, ["shard", "_bucket"])
    return done.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], "shard",
                       (F.col("_start") + F.col("_rank") - 1).alias("slot"))
