"""Column expressions shared by the jobs.

All helpers return ``Column`` objects built from Spark's own functions, so the
work stays inside the JVM and within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.settings import DAYPARTS, PEAK_HOURS

# Text written for a NULL part of a hash key, so (1, NULL) and (NULL, 1) differ.
NULL_TOKEN = "\\N"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def date_key(d) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_sunday0(d) -> Column:
    """Day of week with Sunday as 0 through Saturday as 6."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def month_start(d) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(d)), "month")


def week_start_monday(d) -> Column:
    """The Monday on or before a date."""
    d = F.to_date(col(d))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def daypart_code(hour) -> Column:
    """Daypart code of an hour of day (0-23)."""
    h = col(hour)
    expr = None
    for code, hours in DAYPARTS:
        cond = h.isin(*hours)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def is_peak_hour(hour) -> Column:
    h = col(hour)
    return F.when(h.isNull(), F.lit(None).cast("boolean")).otherwise(h.isin(*PEAK_HOURS))


def in_window(ts, start, end) -> Column:
    """Half-open time filter start <= ts < end, comparing the raw timestamp so it is pushed down."""
    return (col(ts) >= F.lit(start).cast(T.TimestampNTZType())) & (col(ts) < F.lit(end).cast(T.TimestampNTZType()))


def text_of(c, dtype: T.DataType) -> Column:
    """Canonical text of a value: integers in digits, doubles with two decimals,
    timestamps 'yyyy-MM-dd HH:mm:ss', dates 'yyyy-MM-dd', booleans 'true'/'false',
    strings unchanged.  NULL stays NULL."""
    c = col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.try_cast(T.DecimalType(38, 2)).cast("string")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def hash_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', a NULL part written as NULL_TOKEN."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit(NULL_TOKEN)) for p in parts]))


def md5_long(text: Column, digits: int = 15) -> Column:
    """Non-negative long whose hex digits are the first ``digits`` of md5(text).

    Portable across engines, unlike each engine's own hash function.
    """
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("long")


def bool_and3(*conds: Column) -> Column:
    """Three-valued AND: false if any is false, NULL if undecided, else true."""
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def band_order(value, bands) -> Column:
    """Order of the half-open band [min, max) holding ``value``; NULL outside every band.

    ``bands`` is a sequence of (order, min, max).  Evaluated as a CASE
    expression, so placing rows in bands needs no join.
    """
    v = col(value)
    expr = None
    for order, lo, hi in bands:
        cond = (v >= F.lit(lo)) & (v < F.lit(hi))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def broadcast_if_small(df, max_bytes: int = 64 * 1024 * 1024):
    """Hint a broadcast only when Catalyst's size estimate of ``df`` is under ``max_bytes``.

    The estimate comes from file sizes propagated through the analyzed plan
    (an upper bound for filters and projections), so no job runs.  Above the
    bound the frame is returned unhinted and the planner falls back to a
    shuffle join.
    """
    try:
        size = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df


def cents(c) -> Column:
    """An amount in whole hundredths (cents, or hundredths of a mile) as a long."""
    return F.round(col(c) * 100).cast("long")


def exact_sum(c) -> Column:
    """Sum of a two-decimal amount, computed exactly in hundredths (order-independent)."""
    return F.sum(cents(c)) / F.lit(100.0)


def exact_avg(c) -> Column:
    """Mean of a two-decimal amount over its non-NULL values, from the exact sum."""
    return F.try_divide(F.sum(cents(c)).cast("double"), F.count(col(c)) * F.lit(100.0))
