"""Finds benchmark items in documents, also when reworded, by latent semantic retrieval.

Items are TF-IDF vectors over their own words, weighted by how many documents of the whole corpus have each word.  A
randomised singular value decomposition, added up by Spark over the items' partitions, gives a latent space.  A space
holds no more passages than it has dimensions, so that it keeps each of them whole.  Items are cut into passages that fit
into a window.  Windows of every document are projected into all spaces, which tells how much of each passage's weight
they hold: all of it for a word-for-word copy, whatever stands around it and however short the item is.  Each candidate is then checked on the words
themselves: the longest common subsequence of the item and the text around the window, for the whole item and for its
last part, where a benchmark keeps its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import small_batches
from tripyard.llm.words import hashed_words

PASSAGES_AT_ONCE = 4000  # about as many are searched for in one pass over the documents, in several latent spaces
DIMENSIONS = 256  # and the most passages, of one latent space
WINDOW, STEP = 32, 8  # words
PASSAGE = WINDOW - STEP + 1  # words that stand whole in some window wherever they begin

_PAIRS = "doc_id long, item_id long, similarity double, overlap double, answer_overlap double, first_word long, n_words long"


class Vocabulary:
    """The distinct words of the items, found by their hash through a table of the hash's upper bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.bits = np.uint64(64 - max(16, (16 * len(self.hashes)).bit_length()))
        upper = self.hashes >> self.bits
        self.low = np.searchsorted(upper, np.arange(int(1 << (64 - int(self.bits))) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's number, or -1."""
        cell = (words >> self.bits).astype(np.int64)
        found = np.full(len(words), -1, np.int32)
        maybe = np.flatnonzero(self.low[cell] < self.low[cell + 1])
        at = np.searchsorted(self.hashes, words[maybe])
        same = self.hashes[np.minimum(at, len(self.hashes) - 1)] == words[maybe]
        found[maybe[same]] = at[same]
        return found


class Space(NamedTuple):
    rows: np.ndarray  # by word number: the word's row in the basis; the last one is for words that no item has
    basis: np.ndarray  # row x dimension, times the word's weight; the last row, all zeros, is for words that the space lacks
    passages: np.ndarray  # dimension x passage, of length 1
    lengths: np.ndarray  # by passage: the length of its weighted word counts
    least: float  # the least sum of squared weights of a passage's words
    numbers: np.ndarray  # by passage: its item's number among all items of this pass


def _word_lists(texts: pa.Array) -> list[np.ndarray]:
    return [p.hashes[a:b] for p in hashed_words(texts, bare=True) for a, b in zip(p.first, p.first[1:])]


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[int, np.ndarray]:
    """The number of documents, and how many of them have each word of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(len(vocabulary.hashes), np.int64), 0
        for b in batches:
            n += b.num_rows
            for part in hashed_words(b.column(0), bare=True):
                found = vocabulary.find(part.hashes)
                row = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))[found >= 0]
                pairs = np.unique(row * len(counts) + found[found >= 0])
                counts += np.bincount(pairs % len(counts), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.flatnonzero(counts), -1)), pa.array(np.append(counts[counts > 0], n))], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary.hashes) + 1, np.int64)
    for r in rows:
        counts[r["word"]] = r["n"]
    return int(counts[-1]), counts[:-1]


def _vectors(word_rows: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted word counts scaled to length 1, and their lengths before that."""
    out = np.zeros((len(word_rows), len(weights)), np.float32)
    for vector, rows in zip(out, word_rows):
        np.add.at(vector, rows, 1)
    out *= weights
    lengths = np.linalg.norm(out, axis=1)
    return out / lengths[:, None], lengths


def latent_basis(passages: DataFrame, weights: np.ndarray, dimensions: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    ``passages`` has one binary column, each passage's words as int32 positions in ``weights``.  Each round, every partition
    multiplies its own rows with the current subspace; the driver adds up the few products.
    """
    subspace = np.random.default_rng(5).standard_normal((len(weights), dimensions)).astype(np.float32)
    for _ in range(rounds + 1):
        subspace = np.linalg.qr(subspace)[0].astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch], basis=subspace) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = _vectors([np.frombuffer(w, np.int32) for w in b.column(0).to_pylist()], weights)[0]
                yield pa.RecordBatch.from_arrays([pa.array([(rows.T @ (rows @ basis)).tobytes()], pa.binary())], names=["product"])

        parts = passages.coalesce(4).mapInArrow(multiply, "product binary").toLocalIterator()
        subspace = sum(np.frombuffer(r["product"], np.float32).reshape(subspace.shape) for r in parts)
    return np.linalg.qr(subspace)[0].astype(np.float32)


def latent_space(spark: SparkSession, passages: list[np.ndarray], numbers: np.ndarray, idf: np.ndarray) -> Space:
    """The space of ``passages``, each an array of word numbers; it has a dimension for each, so it keeps them whole."""
    known = np.unique(np.concatenate(passages))
    rows = np.full(len(idf), len(known), np.int32)
    rows[known] = np.arange(len(known))
    word_rows, weights = [rows[w] for w in passages], idf[known]
    table = spark.createDataFrame([(w.tobytes(),) for w in word_rows], "words binary")
    basis = latent_basis(table, weights, min(len(passages), len(known)))
    vectors, lengths = _vectors(word_rows, weights)
    latent = vectors @ basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    least = min(float((weights[w].astype(np.float64) ** 2).sum()) for w in word_rows)
    return Space(rows, np.vstack((basis * weights[:, None], np.zeros((1, basis.shape[1]), np.float32))), latent.T.copy(), lengths, least, numbers)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, with the positions of ``a`` as bits of one integer."""
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for w in b.tolist():
        match = row & places.get(w, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _best_stretch(target: np.ndarray, text: np.ndarray, begin: int, end: int) -> tuple[float, float, int, int]:
    """The shares of ``target`` and of its last quarter that stand in order in a stretch of at most four times its length."""
    n, best = len(target), (-1.0, -1.0, 0, 0)
    answer = target[-max(1, n // 4):]
    for low in range(begin, max(begin + 1, end - 3 * n), n):
        around = text[low:min(end, low + 4 * n)]
        whole = common_subsequence(target, around) / n
        if whole >= best[0]:
            best = max(best, (whole, common_subsequence(answer, around) / len(answer), -low, len(around)))
    return best[0], best[1], -best[2], best[3]


def _search(vocabulary: Vocabulary, idf: np.ndarray, spaces: list[Space], ids: list[int], targets: list[np.ndarray],
            least_share: float, overlap: float):
    squares = idf.astype(np.float64) ** 2
    steps = WINDOW // STEP

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs, found = b.column(0).to_pylist(), {}
            for part in hashed_words(b.column(1), bare=True):
                words = vocabulary.find(part.hashes)
                total = np.concatenate(([0], np.cumsum(squares[words])))
                sizes = np.diff(part.first)
                count = np.where(sizes > 0, np.maximum(0, -(-(sizes - WINDOW) // STEP)) + 1, 0)
                row = np.repeat(np.arange(len(sizes)), count)
                low = part.first[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
                high = np.minimum(low + WINDOW, part.first[row + 1])
                energy = total[high] - total[low]
                # Every text is followed by a window of nothing, so that its last windows do not reach into the next text.
                text = np.repeat(np.arange(len(sizes)), sizes)
                apart, padded = np.arange(len(words)) + WINDOW * text, np.full(len(words) + WINDOW * len(sizes), -1, np.int32)
                padded[apart] = words
                for space in spaces:
                    at_row = space.rows[words]
                    inside = np.concatenate(([0], np.cumsum(np.where(at_row < len(space.basis) - 1, squares[words], 0))))
                    # A window with less weight than this holds too little of every passage.
                    hopeful = np.flatnonzero(inside[high] - inside[low] >= least_share**2 * space.least * 0.999)
                    for at in range(0, len(hopeful), 4096):
                        some = hopeful[at:at + 4096]
                        # Neighbouring windows share steps of words; each step is projected once.
                        begins, step = np.unique((low + WINDOW * row)[some][:, None] + STEP * np.arange(steps), return_inverse=True)
                        latent = space.basis[space.rows[padded[begins[:, None] + np.arange(STEP)]]].sum(axis=1)[step.reshape(-1, steps)].sum(axis=1)
                        common = latent @ space.passages
                        for i, column in zip(*np.nonzero(common >= least_share * space.lengths)):
                            r, item = row[some[i]], space.numbers[column]
                            target = targets[item]
                            whole, last, begin, size = _best_stretch(target, part.hashes, max(part.first[r], low[some[i]] - len(target)),
                                                                     min(part.first[r + 1], high[some[i]] + len(target)))
                            if whole >= overlap and (last >= overlap or whole >= (1 + overlap) / 2):
                                key, score = (part.rows.start + int(r), int(item)), float(min(1, common[i, column] / np.sqrt(energy[some[i]])))
                                if key not in found or found[key][1:] < (whole, score):
                                    found[key] = (int(begin - part.first[r]), whole, score, last, size)
            rows = [(docs[r], ids[i], score, whole, last, start, n) for (r, i), (start, whole, score, last, n) in found.items()]
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[f.split()[0] for f in _PAIRS.split(", ")])

    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.7, least_share: float = 0.35) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) that documents (``doc_id``, ``text``) contain.

    One row per document and item: the latent ``similarity``, the shares of the item's and of its last quarter's words
    that stand in order (``overlap``, ``answer_overlap``), and the text region (``first_word``, ``n_words``) searched.
    An item counts if both shares reach ``overlap``, or if hardly any of its words is missing.  Only items are compared of
    which a window holds ``least_share`` of some passage's weight.

    Case and punctuation do not matter.  Null or empty texts, on either side, match nothing.  Repeated documents or items
    are each reported; a null id is reported as null.  An empty table on either side gives an empty result.  Other columns
    are ignored, whatever their names.  A benchmark of any size is searched for in blocks of items.
    """
    spark = docs.sparkSession
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"))
    passages = F.floor(F.greatest(F.size(F.split("text", r"[^\p{L}\p{N}]+")), F.lit(0)) / PASSAGE) + 1
    blocks = max(1, -(-(items.agg(F.sum(passages)).first()[0] or 0) // PASSAGES_AT_ONCE))
    out = spark.createDataFrame([], _PAIRS)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = chosen.collect()  # about PASSAGES_AT_ONCE passages
        lists = _word_lists(pa.array([r["text"] for r in rows], pa.large_string()))
        kept = [(r["item_id"], w) for r, w in zip(rows, lists) if len(w)]
        if not kept:
            continue
        ids, targets = [i for i, _ in kept], [w for _, w in kept]
        vocabulary = Vocabulary(np.concatenate(targets))
        n, frequencies = document_frequencies(texts, vocabulary)
        idf = np.log((n + 1) / (np.append(frequencies, 0) + 0.5)).clip(0.01).astype(np.float32)
        passages = [(i, p) for i, w in enumerate(targets) for p in np.array_split(vocabulary.find(w), -(-len(w) // PASSAGE))]
        # Passages of like weight share a space, so that a light one does not let every window pass for the others.
        passages.sort(key=lambda p: float((idf[p[1]].astype(np.float64) ** 2).sum()))
        spaces = [latent_space(spark, [p for _, p in some], np.array([i for i, _ in some]), idf)
                  for some in (passages[at:at + DIMENSIONS] for at in range(0, len(passages), DIMENSIONS))]
        out = out.unionByName(texts.mapInArrow(_search(vocabulary, idf, spaces, ids, targets, least_share, overlap), _PAIRS))
    return out
