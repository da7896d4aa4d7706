"""Repeatable key-based sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import md5_long


def hash_sample(df: DataFrame, key: str, salt: str, pct: int, buckets: int) -> DataFrame:
    """Keep rows whose key hashes into the first ``pct`` of 100 slots, and give
    each kept row one of ``buckets`` buckets.

    The hash is the integer of the first 15 hex digits of MD5(salt '|' key),
    so the choice depends only on the key and is the same on every run and
    engine.  A pure projection and filter: no shuffle.
    """
    h = md5_long(F.concat(F.lit(f"{salt}|"), F.col(key)))
    return (
        df.withColumn("hash_value", h)
        .where(F.pmod(F.col("hash_value"), F.lit(100)) < pct)
        # Integral division: the hash has 60 bits, beyond a double's exact range.
        .withColumn("bucket", F.expr(f"CAST(pmod(hash_value div 100, {int(buckets)}) AS INT)"))
    )
