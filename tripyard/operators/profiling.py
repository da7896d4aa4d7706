"""Column profiling, top values and join evidence as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import text_of
from tripyard.operators.stats import top_k_per_group


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, NULL count and share, exact distinct count and
    min / max as text.

    NULL counts, minima and maxima come from one plain aggregation over the
    typed columns.  Distinct counts come from a narrow unpivot to (column,
    exact value text) pairs, deduplicated by a partially aggregated group-by
    and then counted per column - rather than one aggregate with a distinct
    count per column, which would replicate every full row once per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [
            F.count(c).alias(f"_nn{i}"),
            text_of(F.min(c), f.dataType).alias(f"_min{i}"),
            text_of(F.max(c), f.dataType).alias(f"_max{i}"),
        ]
    one = df.agg(*aggs)
    basic = one.select(F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ])))
    # Spark's own cast to text is exact (shortest round-trip form for doubles),
    # so distinct texts are distinct values.
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(f.name).cast("string").alias("_v")) for i, f in enumerate(fields)
    ])).alias("p")).select("p._i", "p._v").where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count"))
    out = basic.join(distinct, "_i", "left")
    return out.select(
        "column_name", "data_type", "row_count", "null_count",
        F.try_divide(F.col("null_count") * 100.0, F.col("row_count")).alias("null_pct"),
        F.coalesce(F.col("distinct_count"), F.lit(0).cast("bigint")).alias("distinct_count"),
        "min_value", "max_value",
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value_text, value_count) for every value of each column, NULL included.

    Rows are unpivoted to (column, value text) pairs and counted with a
    partially aggregated group-by, so a value repeated across much of the
    table is pre-counted inside each partition."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text_of(c, df.schema[c].dataType).alias("value_text"))
        for c in columns
    ])).alias("p")
    return (
        df.select(pairs)
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value_text").alias("value_text"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def top_values(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` commonest values of each non-temporal, non-constant column with count and share.

    Ordered by count descending, then value text ascending with NULL first.
    The cut is made in two stages (per column slice, then per column), so a
    column with millions of distinct values never sits whole in one window."""
    columns = [f.name for f in df.schema.fields
               if not isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    counts = value_counts(df, columns)
    # Each column's counts sum to the table's row count (NULL is a value), so
    # the share's denominator comes from the same grouped counts.
    per_column = counts.groupBy(F.col("column_name").alias("_cn")).agg(
        F.count(F.lit(1)).alias("_values"), F.sum("value_count").alias("_rows"),
    )
    varied = counts.join(per_column.where(F.col("_values") > 1), F.col("column_name") == F.col("_cn")).drop("_cn", "_values")
    order = [F.col("value_count").desc(), F.col("value_text").asc_nulls_first()]
    top = top_k_per_group(
        varied, ["column_name"], order, n,
        bucket_of=F.pmod(F.xxhash64(F.col("value_text")), F.lit(64)), rank_col="value_rank",
    )
    return top.select(
        "column_name", F.col("value_rank").cast("int").alias("value_rank"), "value_text", "value_count",
        (F.col("value_count") / F.col("_rows")).alias("share"),
    )


def join_evidence(left: DataFrame, lkey: str, right: DataFrame, rkey: str) -> DataFrame:
    """One row measuring an equi-join before running it: matches, misses and fan-out.

    Each side is reduced to a count per key first; the evidence is then read
    off a full join of the two count tables, so no joined rows are produced."""
    lc = left.groupBy(F.col(lkey).alias("k")).agg(F.count(F.lit(1)).alias("l"))
    rc = right.groupBy(F.col(rkey).alias("k")).agg(F.count(F.lit(1)).alias("r"))
    j = lc.where(F.col("k").isNotNull()).join(rc.where(F.col("k").isNotNull()), "k", "full")
    left_stats = lc.agg(
        F.sum("l").alias("left_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("l"))), F.lit(0).cast("bigint")).alias("left_null_keys"),
        F.count("k").alias("left_distinct_keys"),
    )
    right_stats = rc.agg(
        F.sum("r").alias("right_rows"),
        F.count("k").alias("right_distinct_keys"),
        F.max("r").alias("max_right_group"),
    )
    both = j.agg(
        F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0).cast("bigint")).alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("r").isNotNull(), F.col("l"))), F.lit(0).cast("bigint")).alias("matched_rows"),
        F.count_if(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("distinct_keys_after_join"),
    )
    out = left_stats.crossJoin(right_stats).crossJoin(both)
    left_rows = F.coalesce(F.col("left_rows"), F.lit(0).cast("bigint"))
    return out.select(
        left_rows.alias("left_rows"), "left_null_keys", "left_distinct_keys", "joined_rows", "matched_rows",
        (left_rows - F.col("matched_rows")).alias("unmatched_rows"),
        "distinct_keys_after_join",
        F.coalesce(F.col("max_right_group"), F.lit(0).cast("bigint")).alias("max_right_group"),
        F.coalesce(F.col("right_rows"), F.lit(0).cast("bigint")).alias("right_rows"),
        "right_distinct_keys",
        F.try_divide(F.col("joined_rows").cast("double"), left_rows.cast("double")).alias("fan_out"),
        F.coalesce(F.try_divide((left_rows - F.col("matched_rows")).cast("double"), left_rows.cast("double")), F.lit(0.0)).alias("unmatched_rate"),
    )
