"""Scores texts for toxicity with a weighted finite-state grammar of clauses.

Words are read as symbols: insult, threat, target, negation, reported speech or other.  Small transducers rewrite an
insult or threat by what stands before it in its clause: negated, reported, or aimed at somebody.  They are composed
into one transducer, which reads each clause once.  A text's score comes from how often each kind of match occurs.

The words start from short lists and grow with word beginnings that labelled texts mark as toxic, so insults of any
language are found without listing them.  The weights of the kinds of match are fitted to the same labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import small_batches

# Common insults and threats in English, German, French and Spanish.
INSULTS = """idiot moron loser scum trash stupid worthless pathetic disgusting clown dumb jerk imbecile coward
dummkopf trottel abschaum versager connard abruti minable pourriture imbécil estúpido basura inútil""".split()
THREATS = """kill murder strangle umbringen erschlagen tuer égorger matarte asesinar""".split()

# Words around a match that change what it means.
CONTEXT = {
    "t": "you your he she they him her them du ihr dich euch er sie tu vous il elle toi tú usted él ella eres".split(),
    "n": "not never no isn't aren't nicht kein keine nie ne pas jamais non nunca jamás".split(),
    "r": "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split(),
}

# What the composed transducer writes for an insult or threat: plain, aimed, negated or reported.
KINDS = "padq"

MAX_LABELLED = 10_000  # labelled texts that the words and weights are learned from
MAX_TERMS = 4_000  # candidate word beginnings compared with each other
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


class Transducer:
    """Reads symbols and writes one symbol for each.  ``arcs`` maps (state, symbol) to (next state, written symbol);
    a symbol without an arc is copied and leads to the state's default."""

    def __init__(self, arcs: dict, default: dict):
        self.arcs, self.default = arcs, default

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol)) or (self.default.get(state, state), symbol)

    def __rshift__(self, other: Transducer) -> Composed:
        return Composed(self, other)


class Composed(Transducer):
    """Two transducers as one: the second reads what the first writes.  Product states are made when first met."""

    def __init__(self, first: Transducer, second: Transducer):
        super().__init__({}, {})
        self.first, self.second = first, second

    def step(self, state, symbol: str):
        arc = self.arcs.get((state, symbol))
        if arc is None:
            a, b = state or (0, 0)
            a, middle = self.first.step(a, symbol)
            b, written = self.second.step(b, middle)
            arc = self.arcs[state, symbol] = ((a, b), written)
        return arc


def _reach(opener: str, matched: dict[str, str], words: int) -> Transducer:
    """Rewrites matches that follow ``opener`` within so many words."""
    arcs = {(s, opener): (words, opener) for s in range(words + 1)}
    arcs |= {(s, a): (s - 1, b) for s in range(1, words + 1) for a, b in matched.items()}
    return Transducer(arcs, {s: s - 1 for s in range(1, words + 1)})


def clause_grammar() -> Transducer:
    """Negation reaches 3 words, a target 6, reported speech to the end of its clause (40 words)."""
    return _reach("n", {"p": "d"}, 3) >> _reach("r", {"p": "q"}, 40) >> _reach("t", {"p": "a"}, 6)


class Grammar:
    """Counts the kinds of match in a text.  ``terms`` are word beginnings, or whole words where they end in ``$``."""

    def __init__(self, terms: list[str]):
        self.grammar = clause_grammar()
        self.context = {w: symbol for symbol, words in CONTEXT.items() for w in words}
        self.automaton = ahocorasick.Automaton()
        for t in terms:
            stem, whole = t.rstrip("$"), t.endswith("$")
            self.automaton.add_word(stem, (len(stem), whole and self.automaton.get(stem, (0, True))[1]))
        if terms:
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[int]:
        """The places in lower-case ``text`` where a matched word starts."""
        found = []
        for end, (size, whole) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end + 1 - size
            if (not start or not text[start - 1].isalpha()) and not (whole and text[end + 1:end + 2].isalpha()):
                found.append(start)
        return found

    def count(self, text: str | None) -> list[int]:
        text = (text or "").lower()
        counts, starts, done = Counter(), set(self.matches(text)), -1
        for place in sorted(starts):
            if place < done:
                continue  # its clause has been read
            begin = max((m.end() for m in _CLAUSE_END.finditer(text, max(0, place - 400), place)), default=max(0, place - 400))
            ends = _CLAUSE_END.search(text, place)
            begin, done = max(begin, done), ends.start() if ends else len(text)
            state = None
            for word in _WORD.finditer(text, begin, done):
                symbol = "p" if word.start() in starts else self.context.get(word[0], "o")
                state, written = self.grammar.step(state, symbol)
                counts[written] += 1
        return [counts[k] for k in KINDS]


def _features(counts: np.ndarray) -> np.ndarray:
    """Whether anything matched, and the number of matches of each kind on a log scale."""
    return np.column_stack([(counts.sum(axis=1) > 0).astype(float), np.log1p(counts)])


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a ridge towards mild positive weights; the first weight is the bias."""
    x = np.column_stack([np.ones(len(x)), x])
    prior = np.array([-3.0, 4.0] + [0.5] * (x.shape[1] - 2))
    w, ridge = prior.copy(), np.array([0.01] + [0.5] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * (w - prior))
        w += np.clip(step, -2, 2)
    return w


def _terms(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {w + "$" for w in words if len(w) > 2} | {w[:n] for n in (4, 5, 6) for w in words if len(w) >= n}


def _choose(rows: list[tuple[int, list[int]]], n_terms: int) -> list[int]:
    """Terms that explain the toxic texts: each time the one that covers most texts not covered yet.

    A copied toxic text makes all its words look toxic; once its insult is chosen they cover nothing new.
    """
    clean = np.zeros(n_terms)
    for toxic, terms in rows:
        if not toxic:
            clean[terms] += 1
    left, chosen = [np.array(terms, int) for toxic, terms in rows if toxic and terms], []
    while left:
        gain = np.bincount(np.concatenate(left), minlength=n_terms) - 4 * clean
        best = int(gain.argmax())
        if gain[best] < 4:
            break
        chosen.append(best)
        left = [terms for terms in left if best not in terms]
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[str], list[float]]:
    """The grammar's words and weights from ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    Learns from at most about ``max_labelled`` labelled texts, chosen by a hash of their id.  Without usable labels
    the listed words and mild weights hold.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = small_batches(docs).select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for b in batches:
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                seen[int(toxic > 0)].update(_terms(text))
        terms = list(seen[0].keys() | seen[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *[pa.array([seen[k][t] for t in part], pa.int64()) for k in (1, 0)]],
                                             names=["term", "toxic", "clean"])

    counted = rows.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = counted.where("toxic >= 4 and toxic > 4 * clean").orderBy(F.desc(F.col("toxic") - 4 * F.col("clean")), "term")
    terms = [r["term"] for r in strong.limit(MAX_TERMS).collect()]
    index = {t: i for i, t in enumerate(terms)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[index[t] for t in _terms(x).intersection(index)] for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "terms"])

    sample = [(r["toxic"], r["terms"]) for r in rows.mapInArrow(held, "toxic int, terms array<int>").collect()]
    words = [w + "$" for w in INSULTS + THREATS] + [terms[i] for i in _choose(sample, len(terms))]
    counts = rows.mapInArrow(_counting(words, ["toxic"]), "toxic int, counts array<int>").collect()
    x = np.array([r["counts"] for r in counts], float).reshape(-1, len(KINDS))
    return words, _fit(_features(x), np.array([float(r["toxic"] > 0) for r in counts])).tolist()


def _counting(words: list[str], keep: list[str]):
    """Reads batches of (kept columns, text) and writes the kept columns and the text's counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(words)
        for b in batches:
            counts = [grammar.count(t) for t in b.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns[:len(keep)], pa.array(counts, pa.list_(pa.int32()))], names=[*keep, "counts"])

    return run


def score_toxicity(docs: DataFrame, words: list[str], weights: list[float]) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1: how likely a text is toxic by the learned ``words`` and ``weights``.

    Whole texts are read.  A null or empty text has no match and gets the lowest score.  Repeated rows are scored alike;
    an empty table gives an empty result.  An input column named ``toxicity`` is replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c.lower() != "toxicity"]
    text = next(c for c in kept if c.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, w = Grammar(words), np.array(weights)
        for b in batches:
            if b.num_rows:
                counts = np.array([grammar.count(t) for t in b.column(kept.index(text)).to_pylist()], float)
                p = 1 / (1 + np.exp(-np.clip(w[0] + _features(counts) @ w[1:], -30, 30)))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(p)], names=[*b.schema.names, "toxicity"])

    from pyspark.sql.types import DoubleType, StructType

    source = small_batches(docs).select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(run, StructType([*source.schema.fields]).add("toxicity", DoubleType()))
