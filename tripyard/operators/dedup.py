"""Keep one row per key by a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], largest: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are smallest
    (ascending, NULLs first, compared left to right), or largest with ``largest``.

    Expressed as ``min`` over a struct of the order columns followed by the
    remaining columns, which is an aggregation with a map-side partial step:
    copies of a key collapse inside each input partition before the shuffle,
    so even a key repeated across a third of the input never reaches one task
    whole.  Columns not named in ``order`` break remaining ties in frame order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    return (
        df.groupBy(*keys)
        .agg((F.max(packed) if largest else F.min(packed)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )
