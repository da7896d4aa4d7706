"""One function of (spark, data_dir) per operator: applies it to all of a folder's ``documents`` or ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.decontamination import find_benchmark_items
from tripyard.llm.fingerprints import fingerprint_texts, likeness, radius_for, with_next_text, within_radius
from tripyard.llm.licenses import scan_licenses
from tripyard.llm.main_text import extract_main_text
from tripyard.llm.near_copies import near_copy_groups
from tripyard.llm.packing import pack_documents
from tripyard.llm.repeats import remove_repeats
from tripyard.llm.sharding import shuffle_into_shards
from tripyard.llm.token_files import token_digests, write_tokens
from tripyard.llm.toxicity import learn_toxicity, score_toxicity
from tripyard.session import checkpointed, new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards of equal row counts."""
    placed = shuffle_into_shards(documents(spark, data_dir).select("doc_id", "text"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to Parquet and reports each document's ids as read back."""
    path = new_run_dir(spark, "tokens") + "/ids"
    write_tokens(documents(spark, data_dir), path)
    return token_digests(spark, path)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan_licenses(documents(spark, data_dir))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell a half-edited copy of each document from the document that follows it.

    ``n_close`` counts, for each document whose id is divisible by 100, the other documents whose fingerprints are as
    close as those of texts that share four fifths of their word pairs.
    """
    rows = with_next_text(documents(spark, data_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(floor(length(text) / 2)))"),
                      F.substring("next_text", F.lit(1), half))
    rows = rows.select("range", "place", "next_range", "next_place", "doc_id", F.length("text").cast("long").alias("n_chars"),
                       F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
                       F.explode(F.array(F.struct(F.lit(0).alias("edit"), F.col("text").alias("text")),
                                         F.struct(F.lit(1).alias("edit"), edited.alias("text")))).alias("v"))
    keys = ["range", "place", "next_range", "next_place", "doc_id", "n_chars", "edited_sha256", "edit"]
    prints = checkpointed(fingerprint_texts(rows.select("*", "v.edit", "v.text").drop("v"), keys))
    own, changed = prints.where("edit = 0").drop("edit"), prints.where("edit = 1")
    changed = changed.select("range", "place", F.col("fingerprint").alias("edited_fingerprint"))
    after = own.select(F.col("range").alias("next_range"), F.col("place").alias("next_place"),
                       F.col("fingerprint").alias("next_fingerprint"))
    asked = own.where("doc_id % 100 = 0")
    copies = own.groupBy(F.col("fingerprint").alias("match")).count()
    close = (within_radius(asked, own, radius_for(0.8)).join(copies, "match").groupBy(F.col("query").alias("fingerprint"))
             .agg((F.sum("count") - 1).alias("n_close")))
    return (own.join(changed, ["range", "place"]).join(after, ["next_range", "next_place"])
            .join(close, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    F.when(F.col("doc_id") % 100 == 0, F.col("n_close")).alias("n_close")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, *learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copy_groups(documents(spark, data_dir), percent=90, shingle=3)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 50 words that an earlier document has are removed."""
    left = remove_repeats(documents(spark, data_dir).select("doc_id", "text"), window=50)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, word for word or reworded."""
    return find_benchmark_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page of the folder's ``pages``."""
    found = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
