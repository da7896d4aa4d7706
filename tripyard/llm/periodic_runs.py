"""Finds runs, stretches of text that repeat with a fixed period, and collapses them to their first period.

A run of period ``p`` matches itself ``p`` words on.  For every octave of periods, ``size`` to ``2 * size - 1``, a text is cut
into overlapping tiles, one around each boundary at a multiple of ``size``; every run of such a period crosses one.  A
tile is solved by itself: its Z-function says how far the text behind the boundary matches again a period later, and the
same backwards.  The fragments found are merged within strips of tiles, dealt out by document and period, and stitched
into whole runs, so a text of any length costs its length times the number of octaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tripyard.llm.components import small_batches, written
from tripyard.llm.words import hashed_words, mix

STRIP_WORDS = 1 << 16  # fragments that start in one strip are merged before they are dealt out

_FRAGMENTS = ArrayType(StructType([StructField(name, IntegerType()) for name in ("period", "start", "end")]))
_RUNS = "array<struct<start: int, period: int, length: int>>"


def _doubled_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each position on, up to half the longest text."""
    levels = [words]
    while 2 ** len(levels) <= longest:
        last, half = levels[-1], 2 ** (len(levels) - 1)
        if len(last) <= half:
            break
        levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))
    return levels


def _matches(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, top: int, back: bool) -> np.ndarray:
    """How many words from ``at`` on (or before it) equal those a period later; at most twice the size of level ``top``."""
    found = np.zeros(len(at), np.int64)
    for k in range(min(top, len(levels) - 1), -1, -1):
        a = at - found - 2**k if back else at + found
        inside = (a >= 0) & (a + period < len(levels[k]))
        a = np.where(inside, a, 0)
        found += (inside & (levels[k][a] == levels[k][np.where(inside, a + period, 0)])).astype(np.int64) << k
    return found


def fragments(words: np.ndarray, first: np.ndarray, strip: int = STRIP_WORDS) -> tuple[np.ndarray, ...]:
    """Text number, period, start and end of repeating stretches; ``first`` has each text's first word, and the end.

    A stretch is at least two periods long.  One that reaches over several strips comes in overlapping pieces.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(words)) - first[text]
    # A mark that occurs once stands between texts, so that no match runs from one into the next.
    spaced = mix(np.arange(1, len(words) + len(sizes) + 2, dtype=np.uint64))
    place = np.arange(len(words)) + text + 1
    spaced[place] = words
    longest = int(sizes.max(initial=0))
    levels = _doubled_hashes(spaced, longest // 2)
    found, octave = [], 0
    while 2 ** (octave + 1) <= longest:
        size = 2**octave
        later = np.flatnonzero(inner >= size)
        period = size + inner[later] % size
        at = place[later] - period
        same = spaced[at] == spaced[at + period]
        later, at, period = later[same], at[same], period[same]
        after = _matches(levels, at, period, octave, back=False)
        before = _matches(levels, at, period, octave, back=True)
        # The tile before has all of a stretch that starts before its boundary and ends before this tile's half.
        keep = (before + after >= period) & ~((before >= size) & (after < size))
        doc = text[later[keep]]
        begin = at[keep] - before[keep] - first[doc] - doc - 1
        found.append(np.stack((doc, period[keep], (begin + before[keep]) // strip, begin, begin + (before + after)[keep])))
        octave += 1
    doc, period, part, start, end = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    order = np.lexsort((start, part, period, doc))
    doc, period, part, start, end = (x[order] for x in (doc, period, part, start, end))
    if len(doc):
        group = np.cumsum(np.concatenate(([0], (np.diff(doc) != 0) | (np.diff(period) != 0) | (np.diff(part) != 0))))
        reach = np.maximum.accumulate(end + group * (longest + 1)) - group * (longest + 1)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(group) != 0) | (start[1:] > reach[:-1]))))
        doc, period, start = doc[new], period[new], start[new]
        end = np.maximum.reduceat(end, new) + period
        # Equal stretches of several periods are runs of the smallest one; this shows only where all of a text is at hand.
        order = np.lexsort((period, end, start, doc))
        doc, period, start, end = (x[order] for x in (doc, period, start, end))
        new = np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0))) | (sizes[doc] > strip)
        doc, period, start, end = doc[new], period[new], start[new], end[new]
    return doc, period, start, end


def _solve_tiles(min_length: int, strip: int):
    """Reads rows whose last column is the text; writes its words joined by one space, their number and fragments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, counts, offsets, columns = b.column(b.num_columns - 1), [], [np.zeros(1, np.int64)], []
            for part in hashed_words(texts):
                sizes = np.diff(part.first)
                doc, period, start, end = fragments(part.hashes, part.first, strip)
                keep = (end - start >= min_length) | (sizes[doc] > strip)
                counts.append(sizes)
                offsets.append(offsets[-1][-1] + np.cumsum(np.bincount(doc[keep], minlength=len(sizes))))
                columns.append(np.stack((period, start, end))[:, keep])
            values = np.concatenate(columns, axis=1).astype(np.int32) if columns else np.zeros((3, 0), np.int32)
            pieces = pa.StructArray.from_arrays([pa.array(v) for v in values], names=["period", "start", "end"])
            joined = [None if t is None else b" ".join(t.encode().split()).decode() for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *b.columns[:-1], pa.array(joined, pa.string()),
                pa.array(np.concatenate(counts) if counts else np.zeros(0), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), pieces),
            ], names=["row", "doc", "text", "n_words", "fragments"])

    return run


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes out the words of each run after its first period."""
    for b in batches:
        texts = []
        for text, runs in zip(b.column("text").to_pylist(), b.column("runs").to_pylist()):
            if runs:
                words = np.array(text.split(" "), object)
                keep = np.ones(len(words), bool)
                for r in runs:
                    keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                text = " ".join(words[keep])
            texts.append(text)
        yield b.set_column(b.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def stitch(pieces: DataFrame, min_length: int) -> DataFrame:
    """Whole runs (``row``, ``runs`` by start and period) from fragments (``row``, ``period``, ``start``, ``end``).

    Two fragments of one period belong together when they share a period's length of words.
    """
    by_period = Window.partitionBy("row", "period").orderBy("start", "end")
    reach = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > F.col("reach") - F.col("period"), F.lit(True)).cast("int")
    whole = (pieces.withColumn("reach", reach).withColumn("run", F.sum(new).over(by_period))
             .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .where(F.col("end") - F.col("start") >= F.greatest(F.lit(min_length), 2 * F.col("period"))))
    return (whole.groupBy("row", "start", (F.col("end") - F.col("start")).alias("length")).agg(F.min("period").alias("period"))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))


def collapse_runs(docs: DataFrame, min_length: int = 12, strip: int = STRIP_WORDS) -> DataFrame:
    """``docs`` with every run of its ``text`` cut down to the run's first period.

    Words are separated by ASCII white space, and those left are joined by one space.  A run is a stretch of at least
    ``min_length`` words and two periods that cannot grow; ``runs`` lists them by start and period, numbered from word 0
    of the given text, and ``n_words`` counts its words.  A null text stays null; it and an empty one have no words and an
    empty list.  Every row is handled by itself, whatever its other columns hold, so repeated rows stay and give equal
    results, and an empty table gives an empty one.  Columns named ``runs`` and ``n_words`` are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "runs", "n_words")]
    doc = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    rows = small_batches(docs).select(F.monotonically_increasing_id().alias("row"), doc.alias("doc"), F.col("text").cast("string").alias("text"))
    schema = StructType([*rows.schema, StructField("n_words", LongType()), StructField("fragments", _FRAGMENTS)])
    solved = written(rows.mapInArrow(_solve_tiles(min_length, strip), schema), "tiles")
    some = F.size("fragments") > 0
    runs = stitch(solved.where(some).select("row", F.inline("fragments")), min_length)
    none = F.array().cast(_RUNS)
    repeating = solved.where(some).drop("fragments").join(runs, "row", "left").withColumn("runs", F.coalesce("runs", none))
    parts = [solved.where(~some).drop("fragments").withColumn("runs", none), repeating.mapInArrow(_collapse, repeating.schema)]
    return parts[0].unionByName(parts[1]).select(*[F.col("doc")[c].alias(c) for c in others], "text", "n_words", "runs")
