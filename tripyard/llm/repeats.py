"""Removes passages that an earlier document already has, word for word.

A passage is a window of so many consecutive words.  Each window has an anchor, the short word run
in it with the smallest hash; equal windows have equal anchors wherever they stand.  Neighbouring windows around one
anchor form a stretch of text, less than twice a window long.  Most stretches are settled by their hashes: their anchor stands in one document only, or an earlier document
has the very same stretch.  Stretches that share an anchor but differ, as at the edges of a copied passage, are gathered
into shards by anchor.  Each shard builds an FM-index of its stretches and streams them against it, which finds for each
window the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import small_batches, written
from tripyard.llm.fm_index import FmIndex
from tripyard.llm.words import hashed_words, mix, range_hashes

ANCHOR_WORDS = 8
SHARD_WORDS = 1 << 18  # words of whole anchors that one index holds

_STRETCHES = "doc_id long, text_id long, anchor long, stretch long, start int, windows int"


def _smallest_in_range(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest, and first of equal, value among each ``width`` neighbours."""
    at, span = np.arange(len(values), dtype=np.int32), 1
    better = lambda a, b: np.where(values[a] <= values[b], a, b)
    while 2 * span <= width:
        at = better(at[:-span], at[span:])
        span *= 2
    rest = width - span
    return better(at[:len(at) - rest], at[rest:]) if rest else at


def _stretches(window: int):
    gram = min(ANCHOR_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs, ids = np.asarray(b.column(0)), np.asarray(b.column(1))
            for part in hashed_words(b.column(2)):
                h, first = part.hashes, part.first
                if len(h) < window:
                    continue
                at = np.arange(len(h) - gram + 1)
                grams = range_hashes(h, at, at + gram)
                anchors = _smallest_in_range(grams, window - gram + 1)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(anchors)]
                inside = np.arange(len(anchors)) + window <= first[row + 1]
                new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])))
                begin = np.flatnonzero(new & inside)
                after = np.append(np.flatnonzero(new)[1:], len(anchors))[np.searchsorted(np.flatnonzero(new), begin)]
                end = np.minimum(after, first[row[begin] + 1] - window + 1)
                stretch = range_hashes(h, begin, end + window - 1)
                rows = row[begin] + part.rows.start
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[rows]), pa.array(ids[rows]), pa.array(grams[anchors[begin]].view(np.int64)), pa.array(stretch.view(np.int64)),
                    pa.array((begin - first[row[begin]]).astype(np.int32)), pa.array((end - begin).astype(np.int32)),
                ], names=["doc_id", "text_id", "anchor", "stretch", "start", "windows"])

    return run


def _cut_out(window: int):
    """Reads (anchors, stretches, owners, starts, windows per document, text); writes each stretch's word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            wanted = b.column(1).to_pylist()
            for part in hashed_words(b.column(2)):
                out = []
                for row in range(part.rows.start, part.rows.stop):
                    first = part.first[row - part.rows.start]
                    for w in wanted[row]:
                        a = first + w["start"]
                        out.append((w["anchor"], w["stretch"], b.column(0)[row].as_py(),
                                    part.hashes[a:a + w["windows"] + window - 1].tobytes()))
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["anchor", "stretch", "owner", "words"])

    return run


def _search(window: int):
    """Reads stretches sorted by anchor; writes the ranges of their windows that a smaller owner has."""

    def ranges(held: list[tuple]) -> pa.RecordBatch:
        words = [np.frombuffer(r[3], np.uint64) for r in held]
        lengths = np.array([len(w) for w in words])
        _, symbols = np.unique(np.concatenate(words), return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(ends[-1] + 1, np.int64)
        text[np.delete(np.arange(len(text)), ends)] = symbols + 1
        owners = np.array([r[2] for r in held])
        # A stretch's anchor is part of what its windows share, so matches stay within the anchor.
        index = FmIndex(text, np.repeat(owners, lengths + 1), window)
        found = [(s[o < owners[s]], p[o < owners[s]]) for s, p, o in index.earliest(text, ends, lengths, window)]
        which = np.concatenate([s for s, _ in found]) if found else np.zeros(0, int)
        place = np.concatenate([p for _, p in found]) if found else np.zeros(0, int)
        order = np.lexsort((place, which))
        which, place = which[order], place[order]
        new = np.ones(len(which), bool)
        new[1:] = (which[1:] != which[:-1]) | (place[1:] != place[:-1] + 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(which)) - 1 if len(begin) else begin
        of = which[begin]
        return pa.RecordBatch.from_arrays([
            pa.array([held[i][0] for i in of], pa.int64()), pa.array([held[i][1] for i in of], pa.int64()),
            pa.array(place[begin].astype(np.int32)), pa.array((place[end] + window).astype(np.int32)),
        ], names=["anchor", "stretch", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for b in batches:
            for row in zip(*[c.to_pylist() for c in b.columns]):
                if size > SHARD_WORDS and held[-1][0] != row[0]:
                    yield ranges(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 8
        if held:
            yield ranges(held)

    return run


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``text_id`` and ``ranges`` (word numbers, end exclusive) of the passages to remove.

    ``docs`` has ``doc_id``, ``text_id`` and ``text``; rows without an entry keep all their words.
    """
    spots = written(docs.where("doc_id is not null").select("doc_id", "text_id", "text").mapInArrow(_stretches(window), _STRETCHES), "stretches")
    anchors = spots.groupBy("anchor").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"), F.min("stretch").alias("_c"),
                                          F.max("stretch").alias("_d")).where("_a <> _b")
    shared = written(spots.join(anchors.select("anchor", (F.col("_c") != F.col("_d")).alias("varied")), "anchor"), "shared")
    owners = shared.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("owner"))
    owned = shared.join(owners, ["anchor", "stretch"])
    whole = owned.where("doc_id > owner").select("doc_id", "text_id", F.col("start").alias("low"),
                                                 (F.col("start") + F.col("windows") + window - 1).alias("high"))
    varied = owned.where("varied and doc_id = owner")
    once = varied.groupBy("anchor", "stretch", "owner", "windows").agg(F.min(F.struct("text_id", "start")).alias("at"))
    wanted = once.groupBy(F.col("owner").alias("doc_id"), F.col("at.text_id").alias("text_id")).agg(
        F.collect_list(F.struct("anchor", "stretch", F.col("at.start").alias("start"), "windows")).alias("wanted"))
    cut = docs.select("doc_id", "text_id", "text").join(wanted, ["doc_id", "text_id"]).select("doc_id", "wanted", "text").mapInArrow(
        _cut_out(window), "anchor long, stretch long, owner long, words binary")
    # A repeated row cuts out its stretches again; that changes no result.
    found = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search(window), "anchor long, stretch long, low int, high int").distinct()
    partly = varied.join(found, ["anchor", "stretch"]).select("doc_id", "text_id", (F.col("start") + F.col("low")).alias("low"),
                                                              (F.col("start") + F.col("high")).alias("high"))
    return written(whole.unionByName(partly).groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")), "ranges")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words of any passage of ``window`` words that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space.  Passages are judged on the input, not on what is left.  A text
    that loses words becomes its other words, joined by one space; other texts stay as they are.  ``n_words`` and
    ``n_removed`` (long) are added and replace input columns of these names; all other columns are kept.

    A null text stays null and has no words; a null ``doc_id`` loses nothing and counts as no earlier document.  Repeated
    rows lose the same words.  An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    doc_id, text = (next(c for c in kept if c.lower() == name) for name in ("doc_id", "text"))
    named = small_batches(docs).select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_id"),
                        F.col(f"`{text}`").cast("string").alias("text"),
                        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept) if c not in (doc_id, text)])
    ranges = repeated_ranges(named.select("doc_id", "text_id", "text"), window)
    joined = named.join(ranges, ["doc_id", "text_id"], "left").drop("text_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, counts, removed = [], [], []
            for t, spans in zip(b.column("text").to_pylist(), b.column("ranges").to_pylist()):
                words = (t or "").encode().split()
                counts.append(len(words))
                if spans:
                    left, at = [], 0
                    for low, high in sorted((s["low"], s["high"]) for s in spans):
                        left += words[at:low]
                        at = max(at, high)
                    left += words[at:]
                    t = b" ".join(left).decode()
                    removed.append(len(words) - len(left))
                else:
                    removed.append(0)
                texts.append(t)
            fields = {n: b.column(n) for n in b.schema.names if n != "ranges"} | {
                "text": pa.array(texts, b.schema.field("text").type), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(fields)

    from pyspark.sql.types import LongType, StructType

    schema = StructType([f for f in joined.schema.fields if f.name != "ranges"]).add("n_words", LongType()).add("n_removed", LongType())
    done = joined.mapInArrow(run, schema)
    back = {doc_id: "doc_id", text: "text"}
    return done.select(*[F.col(back.get(c, f"c{i}")).alias(c) for i, c in enumerate(kept)], "n_words", "n_removed")
