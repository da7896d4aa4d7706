"""Data tests as DataFrame operators.

Row-returning checks return the violating rows, so an empty result passes and
a failing one shows exactly what is wrong.  Verdict checks return one row.
Every check is a distributed aggregation or join; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import seconds_between, text_of
from tripyard.operators.membership import split_by_keys


def _text(df: DataFrame, c: str) -> F.Column:
    return text_of(c, df.schema[c].dataType)


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once: (value text, occurrences)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(_text(df, col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, col: str, key_col: str, where: F.Column | None = None) -> DataFrame:
    """One row per row holding NULL in ``col`` (repeats included), named by ``key_col``."""
    t = df if where is None else df.where(where)
    return t.where(F.col(col).isNull()).select(_text(df, key_col).alias("row_key"))


def unaccepted_values(df: DataFrame, col: str, accepted: list) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact comparison) with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
        .groupBy(_text(df, col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL foreign keys without a parent, with the child rows holding each.

    Children are counted per key before the anti-join, so the join sees one
    row per distinct key.  Of the parents, only those that a child may name
    are shuffled."""
    per_key = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("child_rows"))
    if child.schema[col].dataType == parent.schema[field].dataType:  # equal keys of different types have different hashes
        parent = split_by_keys(parent.select(field), field, child.select(F.col(col).alias(field)))[0]
    parents = parent.select(F.col(field).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    orphans = per_key.join(parents, F.col("_k") == F.col("_p"), "left_anti")
    return orphans.select(text_of("_k", child.schema[col].dataType).alias("value"), "child_rows")


def repeated_combinations(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def freshness(df: DataFrame, ts: str, now: dt.datetime, warn_hours: float, error_hours: float) -> DataFrame:
    """Age of the newest load and a pass / warn / error verdict (one row)."""
    age = seconds_between(F.col("max_loaded_at"), F.lit(now).cast(T.TimestampNTZType())) / 3600.0
    return (
        df.agg(F.max(ts).alias("max_loaded_at"))
        .withColumn("age_hours", age)
        .withColumn(
            "status",
            F.when(F.col("age_hours") > error_hours, F.lit("error"))
            .when(F.col("age_hours") > warn_hours, F.lit("warn"))
            .otherwise(F.lit("pass")),
        )
    )


def row_count_match(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target row counts and whether they agree (one row)."""
    a = source.agg(F.count(F.lit(1)).alias("source_rows"))
    b = target.agg(F.count(F.lit(1)).alias("target_rows"))
    return a.crossJoin(b).withColumn("passes", F.col("source_rows") == F.col("target_rows"))


def overlapping_versions(versions: DataFrame, key: str, valid_from: str, valid_to: str) -> DataFrame:
    """Versions ending after the next version of the same key begins; gaps and touching pass.

    Meant for dimension tables, whose per-key history is short."""
    w = Window.partitionBy(key).orderBy(valid_from)
    return (
        versions.withColumn("next_valid_from_date", F.lead(valid_from).over(w))
        .where(F.col(valid_to) > F.col("next_valid_from_date"))
        .select(key, valid_from, valid_to, "next_valid_from_date")
    )


def violation_limit(df: DataFrame, predicate: F.Column, limit: int) -> DataFrame:
    return df.agg(F.count_if(predicate).alias("violation_count")).select(
        "violation_count", F.lit(limit).cast("bigint").alias("violation_limit"),
        (F.col("violation_count") <= limit).alias("passes"),
    )


def rollup_mismatches(coarse: DataFrame, fine_rolled: DataFrame, keys: list[str], measures: list[str],
                      tolerance: float) -> DataFrame:
    """Groups where a re-aggregated measure differs by more than ``tolerance``,
    or the group exists on one side only.  ``fine_rolled`` is the fine table
    already aggregated to the coarse grain."""
    c = coarse.select(*keys, *[F.col(m).alias(f"_c_{m}") for m in measures], F.lit(True).alias("_in_c"))
    f = fine_rolled.select(*keys, *[F.col(m).alias(f"_f_{m}") for m in measures], F.lit(True).alias("_in_f"))
    j = c.join(f, keys, "full")
    differs = None
    for m in measures:
        d = F.abs(F.coalesce(F.col(f"_c_{m}"), F.lit(0.0)) - F.coalesce(F.col(f"_f_{m}"), F.lit(0.0))) > tolerance
        differs = d if differs is None else (differs | d)
    issue = (
        F.when(F.col("_in_c").isNull(), F.lit("missing_monthly"))
        .when(F.col("_in_f").isNull(), F.lit("missing_hourly"))
        .when(differs, F.lit("mismatch"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(*keys, "issue")
