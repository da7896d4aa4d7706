"""Ranks over large partitions without sorting a partition in one task.

A window ``rank() OVER (PARTITION BY p ORDER BY v)`` sorts each partition in a
single task, and with no partition the whole input.  Here the rank of a row is
computed as 1 + the number of rows ordered before it, in pieces:

1. rows are reduced to (partition, value, count) - equal values collapse in a
   partially aggregated group-by, so a value shared by a third of the rows is
   one row from here on;
2. each partition's values are cut into range buckets at approximate
   quantiles (a mergeable sketch), so buckets hold similar numbers of values;
3. per (partition, bucket) totals give each bucket its offset - the rows in
   earlier buckets - through a window over at most ``buckets`` rows;
4. inside a bucket, a window adds the rows of earlier values.

The results equal Spark's ``rank``, ``row_number``, ``ntile`` and
``percent_rank``; the bucket cut only decides how the work is split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import broadcast_if_small


def attach(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL keys as equal; keep the left columns plus the right's others.

    The right side's keys are renamed first, so frames derived from the same
    input never meet as an ambiguous self-join."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def _positions(units: DataFrame, part: list[str], order: list[str], buckets: int) -> DataFrame:
    """Add ``_before``: the summed ``_c`` of rows ordered before each unit in its
    partition, ordering by ``order`` ascending with NULLs last (first column
    NULLs form the final bucket).  ``units`` carries a count ``_c`` per row."""
    lead = order[0]
    probs = [i / buckets for i in range(1, buckets)]
    keys = part or ["_all"]
    if not part:
        units = units.withColumn("_all", F.lit(1))
    edges = broadcast_if_small(
        units.where(F.col(lead).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(lead, probs, 10000).alias("_edges"))
    )
    with_edges = attach(units, edges, keys, "left")
    bucket = F.when(F.col(lead).isNull(), F.lit(buckets)).otherwise(
        F.coalesce(F.size(F.filter(F.col("_edges"), lambda e: e < F.col(lead))), F.lit(0))
    )
    b = with_edges.withColumn("_b", bucket).drop("_edges")
    totals = b.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bt"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_bt").over(Window.partitionBy(*keys))
    ).drop("_bt")
    inside = Window.partitionBy(*keys, "_b").orderBy(*[F.col(c).asc_nulls_last() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    out = (
        attach(b, offsets, keys + ["_b"])
        .withColumn("_before", F.col("_off") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
        .drop("_off", "_b")
    )
    return out.drop("_all") if not part else out


def rank_table(df: DataFrame, ids: list[str], part: list[str], value: str, descending: bool, out: str,
               buckets: int = 64) -> DataFrame:
    """``rank()`` of ``value`` within ``part`` (ties share a rank, gaps follow,
    NULLs last) as a table of ``ids`` + ``out`` + ``<out>_n`` (partition size).

    ``ids`` must identify rows of ``df``; callers join the table back on them.
    """
    key = F.col(value) if not descending else -F.col(value)
    keyed = df.select(*dict.fromkeys(ids + part), key.alias("_sv"))
    units = keyed.groupBy(*part, "_sv").agg(F.count(F.lit(1)).alias("_c"))
    pos = _positions(units, part, ["_sv"], buckets)
    ranked = pos.select(*part, "_sv", (F.col("_before") + 1).cast("int").alias(out), F.col("_n").alias(f"{out}_n"))
    return attach(keyed, ranked, part + ["_sv"]).select(*ids, out, f"{out}_n")


def row_number_table(df: DataFrame, ids: list[str], part: list[str], value: str, tie: list[str], out: str,
                     buckets: int = 64) -> DataFrame:
    """``row_number()`` ordering by ``value`` ascending (NULLs last) then by the
    ``tie`` columns (which must make rows unique within a partition), as a table
    of ``ids`` + ``out`` + ``<out>_n``."""
    cols = list(dict.fromkeys(ids + part + [value] + tie))
    units = df.select(*cols).withColumn("_c", F.lit(1).cast("long"))
    pos = _positions(units, part, [value, *tie], buckets)
    return pos.select(*ids, (F.col("_before") + 1).alias(out), F.col("_n").alias(f"{out}_n"))


def rank_by(df: DataFrame, part: list[str], value: str, descending: bool, out: str, ids: list[str],
            buckets: int = 64) -> DataFrame:
    """``df`` with ``out`` (rank, see ``rank_table``) and ``<out>_n`` added."""
    return attach(df, rank_table(df, ids, part, value, descending, out, buckets), ids)


def row_number_by(df: DataFrame, part: list[str], value: str, tie: list[str], out: str, ids: list[str],
                  buckets: int = 64) -> DataFrame:
    """``df`` with ``out`` (row number, see ``row_number_table``) and ``<out>_n`` added."""
    return attach(df, row_number_table(df, ids, part, value, tie, out, buckets), ids)


def tile_of(row_number: str, n: str, tiles: int) -> F.Column:
    """``ntile(tiles)`` from a row number and the partition size: tiles as equal
    as possible, earlier tiles one row larger."""
    r, total = F.col(row_number), F.col(n)
    base = F.floor(total / tiles)
    rem = total - base * tiles
    big = rem * (base + 1)
    return F.when(r <= big, F.floor((r - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((r - big - 1) / base) + 1
    ).cast("int")


def percent_rank_of(rank: str, n: str) -> F.Column:
    """``percent_rank``: (rank - 1) / (n - 1), 0 for a single-row partition."""
    return F.when(F.col(n) > 1, (F.col(rank) - 1) / (F.col(n) - 1)).otherwise(F.lit(0.0))
