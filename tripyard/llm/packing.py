"""Packs documents into fixed-size token sequences by Karmarkar-Karp multiway differencing.

A document is its ids plus an end id.  Documents longer than a sequence are cut: their leading full sequences
stand alone and the rest is cut into small grains.  Each batch of whole documents and grains is then divided into
near-equal sequences by largest differencing: every piece starts as a partial partition of its own, and the two
partial partitions with the largest imbalance merge again and again, the fullest slots of one meeting the emptiest of
the other.  If a sequence ends up above the capacity, the batch is divided anew into more sequences.

Packing runs inside the scan's own partitions, so no token is shuffled and a lost task repeats only its own split.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import small_batches
from tripyard.llm.tokens import encoder, tokenizer_path

SEQUENCES_AT_ONCE = 100  # a batch fills so many at least, so that its last one's padding hardly counts

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], slots: int) -> list[list[int]]:
    """Divides the items with these sizes into at most ``slots`` lists of item numbers with near-equal sums."""
    if slots <= 1:
        return [list(range(len(sizes)))]
    # A partial partition: (-imbalance, tie-break, [(sum above its emptiest slot, items)] from full to empty).
    heap = [(-s, i, [(s, (i,))]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        over = len(a) + len(b) - slots
        if over <= 0:
            merged = a + b
        else:
            # Only the `over` emptiest slots of both sides have to share.
            keep_a, keep_b = len(a) - over, len(b) - over
            shared = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[keep_a:], reversed(b[keep_b:]))]
            merged = a[:keep_a] + b[:keep_b] + shared
        merged.sort(key=itemgetter(0), reverse=True)
        low = merged[-1][0] if len(merged) == slots else 0
        if low:
            merged = [(s - low, items) for s, items in merged]
        heapq.heappush(heap, (-merged[0][0], made, merged))
        made += 1
    return [list(items) for _, items in heap[0][2]]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few near-equal sequences as differencing finds; each holds at most ``capacity`` (no size is above it)."""
    total = sum(sizes)
    slots = -(-total // capacity)
    while True:
        parts = difference(sizes, slots)
        worst = max(sum(sizes[i] for i in part) for part in parts)
        if worst <= capacity:
            return parts
        slots += max(1, slots * (worst - capacity) // (4 * capacity))


def _cut(n: int, capacity: int, grain: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: itself, or full sequences and then grains."""
    if n <= capacity:
        return [(0, n)]
    full = n - n % capacity
    return [(s, capacity) for s in range(0, full, capacity)] + [(s, min(grain, n - s)) for s in range(full, n, grain)]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1,
                   grain: int = 64, batch: int = 256) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``), each with its ids and its place in a sequence.

    Every id of every document lies in exactly one piece.  ``offset`` is gapless from 0 within a ``sequence_id``; a
    reader pads each sequence to ``capacity``.  ``ids`` are little-endian unsigned 32-bit integers.

    A null or empty text is one piece holding the end id.  Repeated rows are packed once each.  An empty table gives
    no piece.  Columns other than the two are ignored, whatever their names.  Ties are broken by input order.

    At least ``batch`` documents that fill ``SEQUENCES_AT_ONCE`` sequences are balanced together, or 32 MB of ids, which
    bounds a task's memory.
    """
    path = tokenizer_path(tokenizer)

    def flush(ids: list[int | None], tokens: list[bytes], sequence: int) -> tuple[pa.RecordBatch, int]:
        rows: list[tuple] = []
        loose: list[tuple[int, int, int]] = []
        for d, data in enumerate(tokens):
            for start, length in _cut(len(data) // 4, capacity, grain):
                if length == capacity:
                    rows.append((d, start, length, sequence, 0))
                    sequence += 1
                else:
                    loose.append((d, start, length))
        if loose:
            for part in pack([x[2] for x in loose], capacity):
                offset = 0
                for i in part:
                    rows.append((*loose[i], sequence, offset))
                    offset += loose[i][2]
                sequence += 1
        column = lambda i: pa.array([r[i] for r in rows], pa.int64())
        return pa.RecordBatch.from_arrays([
            pa.array([ids[r[0]] for r in rows], pa.int64()), column(1), column(2),
            pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n, _, _ in rows], pa.binary()),
            pa.array([len(tokens[r[0]]) // 4 for r in rows], pa.int64()), column(3), column(4),
        ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids: list[int | None] = []
        tokens: list[bytes] = []
        held = 0
        for b in batches:
            for i, (doc, data) in enumerate(zip(b.column(0).to_pylist(), encode(b.column(1))), 1):
                ids.append(doc)
                tokens.append(data + end)
                held += len(tokens[-1])
                if i % 64 and i < b.num_rows:
                    continue
                if len(ids) >= batch and held >= 4 * capacity * SEQUENCES_AT_ONCE or held > 32 << 20:
                    out, sequence = flush(ids, tokens, sequence)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield flush(ids, tokens, sequence)[0]

    return small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
