"""Runs in texts against a brute-force search over all periods."""

from __future__ import annotations

import random

import pytest

from tripyard.llm.periodic_runs import collapse_runs


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of every maximal run, tried period by period."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(least, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += i == start
    return sorted((start, p, length) for (start, length), p in found.items())


def repetitive_texts() -> list[str | None]:
    r = random.Random(11)
    texts = [None, "", " \t ", "a", "a " * 300, "ab c\x0b" * 50, "é x " * 40 + "é", "é x " * 40 + "x"]
    for n in range(250):
        block = [r.choice("abc"[:r.randint(1, 3)]) for _ in range(r.randint(1, 40))]
        words = [r.choice("abcdef") for _ in range(r.randint(0, 60))] + block * r.randint(1, 9) + [r.choice("ab") for _ in range(r.randint(0, 30))]
        if n % 3 == 0:
            words[r.randrange(len(words))] = "z"
        texts.append(r.choice([" ", "\n ", "\t"]).join(words))
    return texts + texts[:20]


@pytest.mark.parametrize("strip", [8, 64, 1 << 16])
def test_finds_every_run(spark, strip):
    texts = repetitive_texts()
    rows = [(i % 200, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string, period int").repartition(3)
    out = collapse_runs(docs, 12, strip)
    assert out.columns == ["doc_id", "period", "text", "n_words", "runs"]
    got = {r["period"]: r for r in out.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ") if w]
        runs = all_runs(words, 12)
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["n_words"] == len(words)
        gone = {k for start, p, length in runs for k in range(start + p, start + length)}
        assert got[i]["text"] == (None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone))


def test_empty_table_and_rows_without_other_columns(spark):
    docs = spark.createDataFrame([("a b " * 9,), (None,)], "text string")
    assert sorted(r["n_words"] for r in collapse_runs(docs).collect()) == [0, 18]
    assert collapse_runs(docs.where("false")).count() == 0
