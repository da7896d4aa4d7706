"""WARC files of web pages, and an audit that locates damaged records by comparing hash trees of two replicas.

A tree's leaves are the hashes of a file's records.  The records of one range of offsets, in order, hash into a node,
neighbouring ranges into a wider one, and so on up to one node per file and one root.  Two replicas are compared from
their roots down, and only the branches that differ are followed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import written

RECORDS = "file string, offset long, length long, digest binary"
RECORDS_PER_FILE = 2000

# A node covers so many bytes of a file; the next one up covers as many times more.
RANGE_BYTES, FAN_OUT, LEVELS = 1 << 16, 16, 3

_START = b"WARC/1.1\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: (\d{1,12})\r\n")


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (``url``, ``html``) as gzipped WARC resource records to folder ``path``.

    A null page has an empty block and a null url an empty target.  Repeated rows are separate records.
    """
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]", "%0A")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(url, html).cast("binary"), 256)
    uuid = F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html)
    # A record ends with two line ends, which the text writer puts after each row.
    (pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


def split_records(data: bytes) -> Iterator[tuple[int, int]]:
    """(offset, length) of each record.  Where a damaged header gives no usable length, the next record's start ends it."""
    at = 0
    while at < len(data):
        head = data.find(b"\r\n\r\n", at)
        size = _LENGTH.search(data, at, head + 2) if head >= 0 else None
        end = head + 8 + int(size[1]) if size else -1
        if not (0 < end <= len(data) and data[end - 4:end] == b"\r\n\r\n" and data[end:end + len(_START)] in (_START, b"")):
            following = data.find(b"\r\n\r\n" + _START, at + 1)
            end = following + 4 if following >= 0 else len(data)
        yield at, end - at
        at = end


def record_hashes(spark: SparkSession, path: str, received=None) -> DataFrame:
    """``file``, ``offset``, ``length`` and sha-256 ``digest`` of every record of the gzipped WARC files in ``path``.

    ``received`` may change a file's bytes as they arrive, as a faulty store or network would: (name, bytes) -> bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for b in batches:
            for name, content in zip(b.column(0), b.column(1)):
                data = gzip.decompress(content.as_buffer())
                if received:
                    data = received(name.as_py(), data)
                spots = list(split_records(data))
                view = memoryview(data)
                yield pa.RecordBatch.from_arrays([
                    pa.array([name.as_py()] * len(spots), pa.string()), pa.array([a for a, _ in spots], pa.int64()), pa.array([n for _, n in spots], pa.int64()),
                    pa.array([hashlib.sha256(view[a:a + n]).digest() for a, n in spots], pa.binary())], names=["file", "offset", "length", "digest"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(run, RECORDS)


def _digest(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Hashes each group's digests in order; a group holds one range's records or one node's children."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(order, "digest"))), lambda x: F.concat(F.hex(x[order]), F.lit(":"), F.hex(x["digest"])))
    return rows.groupBy(*keys).agg(F.unhex(F.sha2(F.array_join(ordered, ",").cast("binary"), 256)).alias("digest"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The tree's levels from the records up: records, ranges of offsets, wider ranges, and files (node 0)."""
    levels = [records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))]
    below = levels[0]
    for level in range(LEVELS):
        nodes = _digest(below, ["file", "node"], "offset" if not level else "child")
        up = F.lit(0).cast("long") if level >= LEVELS - 2 else F.floor(F.col("child") / FAN_OUT)
        below = nodes.withColumnRenamed("node", "child").withColumn("node", up)
        levels.append(below)
    return levels


def find_damage(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """The records (``file``, ``offset``, ``length``) in which two replicas differ, with ``damage``.

    Both sides come from ``record_hashes``.  ``damage`` is ``changed``, ``missing`` (only the trusted side has a record there)
    or ``added``.  After a change of length, a file's later records are reported at their new offsets.  Equal replicas, two
    empty ones included, give an empty result.
    """
    a, b = hash_tree(written(trusted, "fixity")), hash_tree(written(replica, "fixity"))
    differ = None  # the nodes above that differ; at the top, all files
    for level in range(LEVELS, -1, -1):
        key = "offset" if not level else "child"
        sides = []
        for side in (a[level], b[level]):
            if differ is not None:
                side = side.join(differ, ["file", "node"], "left_semi")
            sides.append(side)
        old = sides[0].select("file", key, "digest", *(["length"] if not level else []))
        new = sides[1].select("file", key, F.col("digest").alias("_digest"), *([F.col("length").alias("_length")] if not level else []))
        both = old.join(new, ["file", key], "full").where(~F.col("digest").eqNullSafe(F.col("_digest")))
        if level:
            differ = written(both.select("file", F.col("child").alias("node")).distinct(), "fixity")
    damage = F.when(F.col("_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return both.select("file", "offset", F.coalesce("length", "_length").alias("length"), damage.alias("damage"))
