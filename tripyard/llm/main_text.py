"""Extracts the main text of web pages with a graphical model over their trees of elements.

Every node of a page is in one of three states: none of its text is main text, all of it is, or some of it is.  What a node
looks like speaks for a state, and so does the state of its parent.  Sum-product messages, first up and then down the tree, give
the exact chance of each node's states given the whole page.  The weights are those under which labelled pages are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripyard.llm.components import small_batches
from tripyard.llm.labelled_pages import PAGES
from tripyard.llm.page_trees import FEATURES, Forest, read_pages

NONE, ALL, SOME = range(3)
PAGES_AT_ONCE = 200
# Looks that many nodes of one part share; heavy weights on them would let a long thread of comments outvote its own name.
COMMON = [f for f in FEATURES if f in ("any", "text", "<p>", "<li>", "<td>", "<other>", "sentence") or f.startswith(("words", "in <")) or f.endswith("link")]

Model = tuple[np.ndarray, np.ndarray]  # weights by feature and state; potentials by kind of child (element, text), parent and child


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def _shares(x: np.ndarray) -> np.ndarray:
    """Chances from logarithms, over all axes but the first."""
    x = np.exp(x - x.max(axis=tuple(range(1, x.ndim)), keepdims=True))
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def chances(forest: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The chance of every node's states, and of every node's state together with its parent's (0 for roots)."""
    weights, potentials = model
    n = len(forest.parent)
    leaf = np.array([t is not None for t in forest.texts], np.int64)
    below = np.add.reduceat(weights[forest.features], forest.first_feature)  # evidence at and under a node
    below[leaf == 1, SOME] = -1e9
    levels = [np.flatnonzero(forest.depth == d) for d in range(1, forest.depth.max() + 1)]
    message = np.zeros((n, 3))
    for nodes in reversed(levels):
        message[nodes] = _total(potentials[leaf[nodes]] + below[nodes, None, :], 2)
        np.add.at(below, forest.parent[nodes], message[nodes])
    above, pairs = np.zeros((n, 3)), np.zeros((n, 3, 3))
    for nodes in levels:
        parent = forest.parent[nodes]
        joint = (above[parent] + below[parent] - message[nodes])[:, :, None] + potentials[leaf[nodes]]
        above[nodes] = _total(joint, 1)
        pairs[nodes] = _shares(joint + below[nodes, None, :])
    return _shares(above + below), pairs


def _labelled_states(forest: Forest) -> np.ndarray:
    """The states that the marks of labelled pages state: a text follows the nearest mark above it."""
    n = len(forest.parent)
    main, texts, main_texts = np.zeros(n, bool), np.zeros(n), np.zeros(n)
    for i, (parent, mark) in enumerate(zip(forest.parent, forest.marks)):
        main[i] = mark == "yes" if mark else parent >= 0 and main[parent]
    for i in range(n - 1, -1, -1):
        if forest.texts[i] is not None:
            texts[i], main_texts[i] = 1, main[i]
        if forest.parent[i] >= 0:
            texts[forest.parent[i]] += texts[i]
            main_texts[forest.parent[i]] += main_texts[i]
    return np.where(texts == 0, np.where(main, ALL, NONE), np.where(main_texts == 0, NONE, np.where(main_texts == texts, ALL, SOME)))


@lru_cache
def learn_pages(pages: Sequence[str] = tuple(PAGES), steps: int = 300, penalty: float = 0.05, look_penalty: float = 10.0) -> Model:
    """The likeliest model of labelled pages, whose ``data-main`` attributes say what is main text; large weights cost."""
    forest = read_pages(list(pages))
    states = np.eye(3)[_labelled_states(forest)]
    leaf = np.array([t is not None for t in forest.texts])
    child = forest.parent >= 0
    looks = np.zeros((len(states), len(FEATURES)))
    looks[np.repeat(np.arange(len(states)), np.diff([*forest.first_feature, len(forest.features)])), forest.features] = 1
    seen_pairs = np.where(child[:, None, None], states[forest.parent][:, :, None] * states[:, None, :], 0)
    model = np.zeros((len(FEATURES), 3)), np.zeros((2, 3, 3))
    penalties = np.where(np.isin(FEATURES, COMMON), look_penalty, penalty)[:, None], penalty
    speed = [np.zeros_like(part) for part in model]
    size = [np.zeros_like(part) for part in model]
    for step in range(1, steps + 1):
        found, pairs = chances(forest, model)
        more = seen_pairs - pairs
        slopes = looks.T @ (states - found), np.stack([more[~leaf & child].sum(0), more[leaf].sum(0)])
        for part, slope, cost, v, s in zip(model, slopes, penalties, speed, size):
            slope -= cost * part
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            part += 0.1 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """The blocks of main text of each page, one on a line."""
    out = []
    for at in range(0, len(pages), PAGES_AT_ONCE):
        forest = read_pages(pages[at:at + PAGES_AT_ONCE])
        main = chances(forest, model)[0][:, ALL] >= 0.5
        blocks = [[] for _ in pages[at:at + PAGES_AT_ONCE]]
        for page, text, wanted in zip(forest.page.tolist(), forest.texts, main.tolist()):
            if wanted and text is not None:
                blocks[page].append(text)
        out += ["\n".join(b) for b in blocks]
    return out


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``pages`` with the main text of its column ``html`` as ``text``, one block on a line.

    Main text is the article: no menus, headers, footers, side columns, notices, adverts, forms or comments.  Character references
    are decoded, and white space within a block becomes one space.  A page that is null, empty or has no main text gives an
    empty text.  Every page is read whole and by itself, so repeated rows stay and an empty table gives an empty one; a column
    named ``text`` is replaced.  ``model`` comes from ``learn_pages``; without one, the labelled pages of this library teach it.
    """
    model = model or learn_pages()
    rows = small_batches(pages.drop("text").withColumn("html", F.col("html").cast("string")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = main_texts(b.column("html").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=[*b.schema.names, "text"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("text", StringType())]))
