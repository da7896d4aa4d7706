"""Find the few rows of a large frame that share a key with others, without shuffling the rest.

The keys looked for are hashed into bitmaps of a fixed total size, which every task gets.  A row whose bit is not set has
certainly none of these keys; only the others have to be shuffled and compared exactly.  With many keys more bits are set and
more rows take the exact way, so results never depend on the bitmaps.  Frames are read more than once: they should be cheap to
read again, as stored tables and raw feeds are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.dedup import first_per_key

_SLOTS = 1 << 27  # 16 MB of bitmaps
_BITMAP = 1 << 15  # bits that bitmap_construct_agg fills


def _slot(hashed: F.Column) -> F.Column:
    return hashed.bitwiseAND(F.lit(_SLOTS - 1))


def _split(df: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key hash may be in ``hashes`` (column ``_hash``), and those whose hash is not."""
    bitmaps = hashes.select(_slot(F.col("_hash")).alias("_s")).groupBy(F.shiftright("_s", 15).alias("_block")).agg(
        F.bitmap_construct_agg(F.col("_s").bitwiseAND(F.lit(_BITMAP - 1))).alias("_bits"))
    marked = df.withColumn("_slot", _slot(F.xxhash64(*keys))).join(F.broadcast(bitmaps), F.shiftright("_slot", 15) == F.col("_block"), "left")
    position = F.col("_slot").bitwiseAND(F.lit(_BITMAP - 1)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, position.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)


def split_by_keys(df: DataFrame, key: str, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may occur in ``others``, and those whose ``key`` certainly does not."""
    return _split(df, [key], others.select(F.xxhash64(key).alias("_hash")))


def split_by_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``keys`` may occur more than once, and those that are certainly alone."""
    hashes = df.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return _split(df, keys, hashes)


def first_per_rarely_repeated_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows of ``first_per_key``, for frames in which most keys occur once: only repeated ones are compared."""
    repeated, alone = split_by_repeats(df, keys)
    return alone.unionByName(first_per_key(repeated, keys, order))


def count_repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row ``repeated``: how many keys without a NULL occur more than once."""
    filled = df.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    per_key = split_by_repeats(filled, keys)[0].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("repeated"))
