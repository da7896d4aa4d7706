"""Token ids as Parquet files in document order, made for selective reads.

One row holds one document.  The ids are a list column with dictionary encoding; the small columns beside them are
delta encoded.  Row groups and pages are kept small and carry page indexes, so a reader that wants some documents, or
only the lengths, skips the rest.  The files are in ascending ``doc_id`` order by ``part`` and by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.components import small_batches
from tripyard.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, part int, row long, n_tokens int, ids array<int>"

# Writer settings: 32 MB row groups, 256 KB pages, delta encoding for the columns that only grow or are small.
WRITER = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#row": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encodes each text of ``docs`` (``doc_id``, ``text``), adds ``end_id``, and writes the ids to folder ``path``.

    A null or empty text is its end id alone; an empty table gives files without rows.  Repeated ids stay, ordered
    by text; a null ``doc_id`` comes first.  Columns other than the two are ignored, whatever their names.
    """
    file = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = encoder(file).encode, np.array([end_id], "<u4").tobytes()
        part, row = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                b = whole.slice(at, 256)
                data = [t + end for t in encode(b.column(1))]
                sizes = np.array([len(t) // 4 for t in data], np.int32)
                values = pa.array(np.frombuffer(b"".join(data), "<i4"))
                edges = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                n = len(data)
                yield pa.RecordBatch.from_arrays([
                    b.column(0), pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n)),
                    pa.array(sizes), pa.ListArray.from_arrays(edges, values),
                ], names=["doc_id", "part", "row", "n_tokens", "ids"])
                row += n

    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The text's hash lets a document id that is repeated very often spread over several files.
    order = ["doc_id", F.xxhash64("text")]
    (texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SCHEMA)
     .write.options(**WRITER).parquet(path))


def _with_starts(narrow: DataFrame, rows: DataFrame) -> DataFrame:
    """``narrow``, one row per document, with ``start``: the number of ids of all documents before it in the files' ``rows``.

    Totals per file are added up first, then rows within a file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # one row per file
    files = files.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inner = narrow.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return inner.join(files, "part").select(*narrow.columns, (F.col("_base") + F.col("_inside")).alias("start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files with ``start``, the number of ids of all documents before each; it needs the lengths only."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    starts = _with_starts(rows.select("part", "row", "n_tokens"), rows).drop("n_tokens")
    return rows.join(starts, ["part", "row"])


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: ``start``, ``n_tokens`` and the crc32 of its ids as read back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for b in batches:
            lists = b.column(4)
            ids = np.asarray(lists.values).astype("<u4", copy=False)
            edges = np.asarray(lists.offsets).tolist()
            crcs = [zlib.crc32(ids[x:y]) for x, y in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([*b.columns[:4], pa.array(crcs, pa.int64())],
                                             names=["doc_id", "part", "row", "n_tokens", "ids_crc32"])

    rows = spark.read.schema(SCHEMA).parquet(path)
    # The ids are read once and left behind, so what is put in order is narrow.
    digests = rows.select("doc_id", "part", "row", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, part int, row long, n_tokens int, ids_crc32 long")
    return _with_starts(digests, rows).select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
