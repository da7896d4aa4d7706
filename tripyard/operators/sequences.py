"""Ordered-sequence operators: previous row, overlap removal and sessions.

A key's rows (say a vehicle's trips) are ordered by time.  Rather than sort a
key's whole history in one window partition, which puts a busy key in a
single task, the work is split by (key, bucket) where the bucket is a coarse,
order-preserving part of the ordering (the pickup day).  What a bucket needs
from before it - the last row of the previous non-empty bucket, or how many
sessions began earlier - is carried over from a one-row-per-bucket summary.
That summary has one row per key and day, so its per-key windows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import seconds_between
from tripyard.operators.dedup import first_per_key


def with_previous(df: DataFrame, key: str, bucket: str, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``cols``: the value on the row
    immediately before this one in ``key`` ordered by ``order``.

    ``bucket`` must never decrease along ``order`` within a key.  The first row
    of a key has NULL previous values.
    """
    last = first_per_key(df.select(key, bucket, *order, *cols), [key, bucket], order, largest=True)
    per_key = Window.partitionBy(key).orderBy(bucket)
    carried = last.select(
        F.col(key).alias("_ck"), F.col(bucket).alias("_cb"),
        *[F.lag(c).over(per_key).alias(f"_carry_{c}") for c in cols],
    )
    in_bucket = Window.partitionBy(key, bucket).orderBy(*order)
    joined = df.join(carried, (F.col(key) == F.col("_ck")) & (F.col(bucket) == F.col("_cb")), "left")
    first = F.row_number().over(in_bucket) == 1
    for c in cols:
        joined = joined.withColumn(f"prev_{c}", F.when(first, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(in_bucket)))
    return joined.drop("_ck", "_cb", *[f"_carry_{c}" for c in cols])


def with_next(df: DataFrame, key: str, bucket: str, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each column in ``cols``: the value on the row
    immediately after this one in ``key`` ordered by ``order``.

    The mirror of ``with_previous``: the last row of a bucket takes its next
    values from the first row of the key's following non-empty bucket.
    ``bucket`` must never decrease along ``order`` within a key; a NULL
    bucket sorts first, like NULLs in ``order``.  The last row of a key has
    NULL next values.
    """
    first = first_per_key(df.select(key, bucket, *order, *cols), [key, bucket], order)
    per_key = Window.partitionBy(key).orderBy(bucket)
    carried = first.select(
        F.col(key).alias("_ck"), F.col(bucket).alias("_cb"),
        *[F.lead(c).over(per_key).alias(f"_carry_{c}") for c in cols],
    )
    in_bucket = Window.partitionBy(key, bucket).orderBy(*order)
    joined = df.join(carried, (F.col(key) == F.col("_ck")) & F.col(bucket).eqNullSafe(F.col("_cb")), "left")
    last = F.lead(F.lit(1)).over(in_bucket).isNull()
    for c in cols:
        joined = joined.withColumn(f"next_{c}", F.when(last, F.col(f"_carry_{c}")).otherwise(F.lead(c).over(in_bucket)))
    return joined.drop("_ck", "_cb", *[f"_carry_{c}" for c in cols])


def drop_overlaps(df: DataFrame, key: str, bucket: str, order: list[str], start: str, end: str) -> DataFrame:
    """Drop a row that starts strictly before the immediately preceding row
    (dropped or not) ends.  Touching rows and each key's first row stay."""
    prev = with_previous(df, key, bucket, order, [end])
    return prev.where(F.col(f"prev_{end}").isNull() | ~(F.col(start) < F.col(f"prev_{end}"))).drop(f"prev_{end}")


def sessionize(df: DataFrame, key: str, bucket: str, order: list[str], start: str, end: str,
               gap_seconds: int, out: str = "session_seq") -> DataFrame:
    """Number sessions per key from 1: a row opens a new session when its
    ``start`` is more than ``gap_seconds`` after the previous row's ``end``.

    Session numbers are a running count of session starts, computed as the
    starts in earlier buckets (a prefix sum over the per-bucket summary) plus
    a running count inside the bucket.
    """
    prev = with_previous(df, key, bucket, order, [end])
    gap = seconds_between(F.col(f"prev_{end}"), F.col(start))
    flagged = prev.withColumn("_opens", F.when(F.col(f"prev_{end}").isNull() | (gap > gap_seconds), 1).otherwise(0))
    per_bucket = flagged.groupBy(F.col(key).alias("_sk"), F.col(bucket).alias("_sb")).agg(F.sum("_opens").alias("_n"))
    before = Window.partitionBy("_sk").orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    running = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.join(offsets.drop("_n"), (F.col(key) == F.col("_sk")) & (F.col(bucket) == F.col("_sb")), "left")
        .withColumn(out, (F.col("_offset") + F.sum("_opens").over(running)).cast("int"))
        .drop("_sk", "_sb", "_offset", "_opens", f"prev_{end}")
    )


def day_span(start, end) -> F.Column:
    """Every calendar day touched by the span between two timestamps, in either order."""
    lo = F.to_date(F.least(start, end))
    hi = F.to_date(F.greatest(start, end))
    return F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))


def contained_in(rows: DataFrame, intervals: DataFrame, key: str, row_start: str, row_end: str,
                 iv_start: str, iv_end: str) -> DataFrame:
    """Pair each row with every interval of the same key that contains it:
    ``iv_start <= row_start`` and ``row_end <= iv_end``, bounds inclusive.

    Joined on (key, calendar day) instead of the key alone, so a row meets
    only the intervals active on its days rather than its key's whole
    history.  Intervals are exploded to the days their span touches.  A row
    that runs forward needs only its start day (a containing interval covers
    it); a row whose end precedes its start is exploded to its span, which a
    containing interval must overlap.  Each pair is kept on the first day the
    two spans share, so it is reported exactly once without a dedup shuffle.
    ``rows`` and ``intervals`` must not share column names other than ``key``.
    """
    rs, re_, is_, ie = F.col(row_start), F.col(row_end), F.col(iv_start), F.col(iv_end)
    row_days = F.when(rs <= re_, F.array(F.to_date(rs))).otherwise(day_span(rs, re_))
    r = rows.withColumn("_day", F.explode(row_days))
    i = intervals.withColumn("_day", F.explode(day_span(is_, ie)))
    first_shared = F.greatest(F.to_date(F.least(rs, re_)), F.to_date(F.least(is_, ie)))
    return (
        r.join(i, [key, "_day"])
        .where((is_ <= rs) & (re_ <= ie) & (F.col("_day") == first_shared))
        .drop("_day")
    )
