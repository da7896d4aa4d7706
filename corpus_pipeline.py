"""Turns raw documents into packed training sequences, one operator per stage.

Each stage reads what the one before it kept, from Parquet.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.decontamination import find_benchmark_items
from tripyard.llm.near_copies import keep_one_per_group
from tripyard.llm.packing import pack_documents
from tripyard.llm.repeats import remove_repeats
from tripyard.llm.toxicity import learn_toxicity, score_toxicity
from tripyard.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, by a grammar learned from the folder's ``labels``."""
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, *model).where("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_per_group(docs, percent=80, shingle=5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words that an earlier document has; ``n_chars`` follows the text."""
    left = remove_repeats(docs, window=50)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", length).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the folder's ``benchmark``."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = found.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining texts in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; each result is written and read again."""
    rows = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
