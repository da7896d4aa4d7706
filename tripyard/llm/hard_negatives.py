"""Mines hard negatives: for an anchor and each of its positives, the best-scoring rows of other labels.

All rows are dealt into blocks of a bounded size, and every block of anchors meets every block of rows.  Inside a block
the search is Fagin's threshold algorithm.  Each dimension has its rows sorted by value, and an anchor reads these lists from
the end that its own sign favours.  Rows that it meets are scored in whole numbers.  The best score that an unseen row
could still reach falls with every step, and once it lies below what each window already holds, the anchor is done.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import written

BLOCK_ROWS = 1 << 13
FIRST_DEPTH = 16  # entries read from each list before the first look at the threshold; each further look reads four times as many


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Whole-number vectors as rows; a shorter vector counts as 0 where it ends."""
    lists = vectors.combine_chunks()
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    out = np.zeros((len(lists), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


class SortedLists:
    """A block of rows with one list per dimension, sorted by value."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        by_id = np.argsort(ids)
        self.rows, self.ids, self.labels = rows[by_id], ids[by_id], labels[by_id]
        self.order = np.argsort(self.rows, axis=0)
        self.values = np.take_along_axis(self.rows, self.order, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """The ``k`` best (score, id) of allowed rows in each window (lowest, highest score), ties by smaller id."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        floor, depth = min(low for low, _ in windows), 0
        held = np.zeros(0, np.int64)  # rows met so far that some window may take, by id
        while True:
            depth, last = min(n, 4 * depth or FIRST_DEPTH), depth
            new = np.zeros(n, bool)
            new[self.order[n - depth:n - last, up]] = True
            new[self.order[last:depth, down]] = True
            if depth == n:
                new[:] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            scores[new] = self.rows[new] @ anchor
            held = np.sort(np.concatenate((held, new[allowed[new] & (scores[new] >= floor)])))
            found = []
            for low, high in windows:
                rows = held[(scores[held] >= low) & (scores[held] <= high)]
                found.append(rows[np.argsort(-scores[rows], kind="stable")[:k]])
            threshold = self.values[n - depth, up] @ anchor[up] + self.values[depth - 1, down] @ anchor[down]
            if depth == n or met.all() or all(threshold < (scores[rows[-1]] if len(rows) == k else low)
                                              for rows, (low, _) in zip(found, windows)):
                return [[(int(scores[i]), int(self.ids[i])) for i in rows] for rows in found]


_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _search(positives: int, negatives: int, percent: int):
    """For anchors without bounds, their best rows of the same label; else the best of other labels below each bound."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            dims = max(int(np.max(t.column("vector").combine_chunks().value_lengths().to_numpy())) for t in (anchors, rows))
            block = SortedLists(_matrix(rows.column("vector"), dims), *(rows.column(c).to_numpy() for c in ("vec_id", "label")))
            vectors = _matrix(anchors.column("vector"), dims)
            for anchor, own, label, bounds in zip(vectors, *(anchors.column(c).to_pylist() for c in ("vec_id", "label", "bounds"))):
                if bounds is None:
                    allowed = (block.labels == label) & (block.ids != own)
                    out += [(own, None, score, i) for score, i in block.best(anchor, allowed, [(_LOWEST, _HIGHEST)], positives)[0]]
                else:
                    windows = [(-(-percent * b // 100), b) for b in bounds]
                    for bound, best in zip(bounds, block.best(anchor, block.labels != label, windows, negatives)):
                        out += [(own, bound, score, i) for score, i in best]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "bound", "score", "found_id"), columns)})

    return run


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; further columns are ignored.  ``anchors`` has the ``vec_id`` of the rows
    to mine for.  Components are multiplied by ``scale`` and rounded down; a score is the inner product of two such rows, exact
    while it fits in 64 bits.  Higher scores come first, ties by smaller ``vec_id``.  An anchor's positives are its best
    ``positives`` other rows of the same label.  Negatives score at least ``percent`` hundredths of the positive's score and at
    most that score.

    Rows with a null id, label, vector or component, or an infinite or undefined component, take no part.  Rows that repeat a
    ``vec_id`` count once: the least by label, then by vector.  Anchors that are no such row, have no positive or no negative
    are left out, so an empty table gives an empty one.
    """
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~wrong)
    whole = F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")
    usable = usable.select("vec_id", F.struct("label", whole).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = written(usable.select("vec_id", "row.label", "row.vector"), "vectors")
    asked = written(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    blocks, parts = (max(1, math.ceil(df.count() / block_rows)) for df in (rows, asked))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Every row in its own block, once for each block of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own)
        spread = df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))
        return spread.repartition(blocks * parts, "block", "part")

    candidates = dealt(rows, "block", blocks, "part", parts).groupBy("block", "part")

    def search(queries: DataFrame) -> DataFrame:
        return dealt(queries, "part", parts, "block", blocks).groupBy("block", "part").cogroup(candidates).applyInArrow(
            _search(positives, negatives, percent), "anchor_id long, bound long, score long, found_id long")

    def ranked(df: DataFrame, keys: list[str], most: int) -> DataFrame:
        best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
        return df.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)

    near = ranked(search(asked.withColumn("bounds", F.lit(None).cast("array<long>"))), ["anchor_id"], positives)
    near = written(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bounds = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("bounds"))
    far = ranked(search(asked.join(bounds, "vec_id")), ["anchor_id", "bound"], negatives)
    return near.join(far.withColumnRenamed("bound", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
