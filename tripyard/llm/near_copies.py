"""Finds all pairs of texts whose sets of word shingles overlap by a Jaccard share, through several global token orders.

A global hash cuts all possible shingles into slices.  For each slice there is one global order that ranks the slice's
shingles first; a text's prefix under that order is what it has of the slice.  Two sets that overlap enough differ in
few shingles, fewer than there are slices, so their prefixes are equal under a known number of orders.  A text stays a
candidate only if it shares its prefix under that many orders, and is grouped only with texts that it meets often.  No
linked pair is lost, and as a prefix is compared whole, common lines and phrases alone do not make candidates.

Candidates that share prefixes are gathered into groups, and each group is compared exactly, in blocks of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import components, small_batches, written
from tripyard.llm.words import hashed_words, mix

BLOCK = 256  # texts of a group that are compared at a time

_SIGNATURES = "doc_id long, n_shingles long, set_id long, orders int, needed int, prefixes array<long>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.  A text with fewer words than ``size`` has one, all its words."""
    for part in hashed_words(texts, lower=True):
        h = part.hashes
        n = max(0, len(h) - size + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(size):
            runs = mix(runs + h[i:i + n])
        for a, b in zip(part.first.tolist(), part.first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                short = np.full(1, b - a, np.uint64)
                for x in h[a:b]:
                    short = mix(short + x)
                yield short[:b - a]


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of the whole set."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _differences(smaller: int, percent: int) -> int:
    """How many shingles two linked sets can differ in, the smaller one having so many."""
    return smaller * (100 - percent) // percent


def _orders(n: int, percent: int) -> int:
    """The number of orders for pairs whose smaller set has ``n`` shingles: a power of two.

    It is a quarter above the differences at least, so that a candidate has to share many prefixes.  Were one enough,
    common lines would chain unrelated texts into one huge group.
    """
    return 1 << (_differences(n, percent) * 5 // 4 + 1).bit_length()


def _prefixes(shingles: np.ndarray, orders: int) -> tuple[np.ndarray, int]:
    """The set's non-empty prefixes as hashes, and the number of empty ones."""
    slices = (shingles >> np.uint64(65 - orders.bit_length())).astype(np.int64)
    first = np.flatnonzero(np.diff(slices, prepend=-1))
    sums = np.add.reduceat(mix(shingles), first)
    return mix(sums + mix((slices[first] + (orders << 32)).astype(np.uint64))).view(np.int64), orders - len(first)


def _signatures(percent: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in batches:
            rows = []
            for doc, s in zip(b.column(0).to_pylist(), shingle_sets(b.column(1), size)):
                n = len(s)
                key = _set_id(s) if n else None
                if doc is None or n * (100 - percent) < percent or key in seen:
                    rows.append((doc, n, key, 0, 0, None))  # only equal sets can be linked, or this set has been cut
                    continue
                seen.add(key)
                # As the larger set of a pair, the text can meet sets down to `percent` of its size.
                for i, orders in enumerate(sorted({_orders(n, percent), _orders(-(-n * percent // 100), percent)})):
                    prefixes, empty = _prefixes(s, orders)
                    smaller = max(m for m in range(-(-n * percent // 100), n + 1) if _orders(m, percent) == orders)
                    needed = orders - _differences(smaller, percent) - empty
                    if needed < 1:  # all that a pair shares may be empty prefixes
                        prefixes = np.append(prefixes, np.int64(orders))
                    rows.append((doc if not i else None, n if not i else None, key, orders, max(1, needed), prefixes))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "n_shingles", "set_id", "orders", "needed", "prefixes"])

    return run


def _linked(sets: list[np.ndarray], left: int, percent: int) -> list[tuple[int, int]]:
    """The linked pairs among ``sets``; with ``left``, only pairs of one of the first ``left`` and one of the others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.bincount(token)
    shared = counts[token] > 1
    owner, token = owner[shared], (np.cumsum(counts > 1) - 1)[token[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    width = max(64, (1 << 22) // len(sets))
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, (low, low + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    i, j = np.nonzero(np.triu(linked, 1))
    keep = (i < left) & (j >= left) if left else np.ones(len(i), bool)
    return list(zip(i[keep].tolist(), j[keep].tolist()))


def _compare(percent: int, size: int):
    """Reads rows sorted by (group, low, high); writes the links within each such block pair that are not implied."""

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        sets, ids, blocks = [], [], []
        texts = pa.array([r[5] for r in rows], pa.large_string())
        for r, s in sorted(zip(rows, shingle_sets(texts, size)), key=lambda x: x[0][3:5]):
            if _set_id(s) == r[4] and (not ids or ids[-1] != r[4]):  # not another text of a repeated doc_id
                sets.append(s), ids.append(r[4]), blocks.append(r[3])
        if len(sets) < 2:
            return []
        left = blocks.count(rows[0][1]) if rows[0][1] != rows[0][2] else 0
        root = list(range(len(sets)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        out = []
        for i, j in _linked(sets, left, percent):
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                out.append((ids[i], ids[j]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        found: list[tuple[int, int]] = []
        batch = lambda: pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
        for b in batches:
            for row in zip(*[c.to_pylist() for c in b.columns]):
                if held and held[0][:3] != row[:3]:
                    found += links(held)
                    held = []
                held.append(row)
            yield batch()
            found.clear()
        found += links(held) if held else []
        yield batch()

    return run


def near_copy_groups(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` per row of ``docs`` (``doc_id``, ``text``).

    Two texts link when their sets of ``shingle``-word shingles have a Jaccard similarity of ``percent`` / 100 or more;
    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own included.  Letters A to Z count as
    lower case.  A null or empty text, or a null ``doc_id``, links with nothing.  Repeated rows link like copies.  An
    empty table gives an empty result.  Columns other than the two are ignored, whatever their names.
    """
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = written(texts.mapInArrow(_signatures(percent, shingle), _SIGNATURES), "signatures")
    members = rows.where("n_shingles is not null").select("doc_id", "n_shingles", "set_id")
    firsts = members.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))

    # Texts that share enough prefixes with others, and for each shared prefix the smallest set that has it.
    prefixes = rows.where("prefixes is not null").select("set_id", "orders", "needed", F.explode("prefixes").alias("prefix"))
    same = Window.partitionBy("prefix")
    shared = prefixes.withColumn("least", F.min("set_id").over(same)).withColumn("most", F.max("set_id").over(same)).where("least <> most")
    # A partner shares all needed prefixes, so both sides can do without just under half of them and still keep one in
    # common.  The rarest meetings go: they are mostly chance, and would chain unrelated groups.
    met = shared.groupBy("set_id", "orders", "needed", "least").agg(F.count_distinct("prefix").alias("n"))
    own = Window.partitionBy("set_id", "orders")
    so_far = F.sum("n").over(own.orderBy("n", "least").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    candidates = met.withColumn("so_far", so_far).withColumn("all", F.sum("n").over(own)).where("all >= needed and so_far > floor((needed - 1) / 2)")
    pairs = written(candidates.select(F.col("set_id").alias("a"), F.col("least").alias("b")).distinct(), "candidates")
    groups = components(pairs)

    # Each group is cut into blocks, and every pair of its blocks is compared once.
    numbered = (pairs.select(F.col("a").alias("node")).distinct().join(groups, "node")
                .withColumn("block", F.floor((F.row_number().over(Window.partitionBy("component").orderBy("node")) - 1) / BLOCK).cast("int"))
                .withColumn("blocks", F.max("block").over(Window.partitionBy("component"))))
    chosen = numbered.join(firsts.withColumnRenamed("set_id", "node"), "node").select(
        F.col("first").alias("doc_id"), "component", "block", "node", F.explode(F.sequence(F.lit(0), F.col("blocks"))).alias("other"))
    blocks = chosen.join(texts, "doc_id").select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                                                "block", "node", "text")
    keys = ["component", "low", "high"]
    links = blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(percent, shingle), "a long, b long")
    joined = components(links).withColumnRenamed("node", "set_id")

    named = firsts.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select("set_id", "component_id")
    return members.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies (see ``near_copy_groups``).

    Rows without a ``doc_id`` or without words stay, as they link with nothing.  Of rows that repeat both an id and
    its text one stays.  All columns are kept.
    """
    groups = near_copy_groups(docs, percent, shingle)
    leaving = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_leaving")).distinct()
    left = docs.join(leaving, docs["doc_id"] == leaving["_leaving"], "left_anti")
    # Rows without an id are no repeats of each other, so each gets a mark of its own.
    marks = {"_text_id": F.xxhash64("text"), "_no_id": F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())}
    return left.withColumns(marks).dropDuplicates(["doc_id", *marks]).drop(*marks)
