"""Licence scan, shard shuffle and fingerprints on small rows, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tripyard.llm.fingerprints import fingerprint_texts, radius_for, with_next_text, within_radius
from tripyard.llm.licenses import NAMES, scan_licenses
from tripyard.llm.sharding import communication_matrix, shuffle_into_shards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_license_places(spark):
    texts = ["Released under the MIT License. mit\nlicense", "CC-BY 4.0 and the GNU general, Public LICENSE", "", None, "apache licenses", "mİt license",
             "Licensed under the very Apache License, Version 2.0", "word " * 5000 + "cc by", "Released under the MIT License. mit\nlicense"]
    rows = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        hits = [(at, label) for phrase, label in NAMES.items() for q in [phrase.split()] for at in range(len(words)) if words[at:at + len(q)] == q]
        r = rows[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(hits))
        assert (r["first_word"], r["last_word"]) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in hits}))
    assert rows[2]["score"] == 0 and rows[0]["score"] == 1
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_are_even_and_whole(spark):
    rows = [(i % 7 if i % 3 else None, "same" if i % 2 else None, i) for i in range(101)]
    out = shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string, Shard int").repartition(5), shards=4).collect()
    sizes = Counter(r["shard"] for r in out)
    assert sorted(sizes.values()) == [25, 25, 25, 26]
    assert sorted((r["shard"], r["slot"]) for r in out) == [(s, i) for s in range(4) for i in range(sizes[s])]
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(r[:2] for r in rows)
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long")).count() == 0


def test_matrix_is_hypergeometric():
    """Totals are exact, and a cell has the mean and variance of a uniform shuffle."""
    cells = []
    for seed in range(3000):
        matrix = np.array(communication_matrix([30, 50, 20], 4, seed))
        assert matrix.sum(axis=0).tolist() == [25] * 4 and matrix.sum(axis=1).tolist() == [30, 50, 20]
        cells.append(matrix[1, 2])
    assert abs(np.mean(cells) - 12.5) < 0.2
    assert abs(np.var(cells) - 25 * 0.5 * 0.5 * 75 / 99) < 0.5
    assert np.array(communication_matrix([10**10, 10**10], 2, 1)).sum(axis=0).tolist() == [10**10] * 2


def test_next_text_follows_descending_ids(spark):
    rows = [(i * 3, f"text {i}") for i in range(57)]
    out = {r["doc_id"]: r["next_text"] for r in with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert out == {d: texts[d - 3] if d else texts[168] for d in texts}
    one = with_next_text(spark.createDataFrame([(5, None)], "doc_id long, text string")).collect()
    assert [(r["text"], r["next_text"]) for r in one] == [("", "")]


def test_fingerprints_and_radius(spark):
    texts = ["a b c d e f g h", "a b c d e f g h", None, "", "z y x w v"]
    prints = {r["k"]: r["fingerprint"] for r in fingerprint_texts(spark.createDataFrame(list(enumerate(texts)), "k long, text string"), ["k"]).collect()}
    assert prints[0] == prints[1] != prints[4] and prints[2] == prints[3] == "0" * 32
    random = np.random.default_rng(1)
    base = [int.from_bytes(random.bytes(16), "big") for _ in range(20)]
    close = [x ^ sum(1 << int(b) for b in random.choice(128, n, replace=False)) for x in base for n in (1, 3, 4)]
    both = [f"{x:032x}" for x in base + close]
    found = {(r["query"], r["match"]) for spare in (1, 2) for r in within_radius(
        *[spark.createDataFrame([(x,) for x in both], "fingerprint string")] * 2, radius=3, spare=spare).collect()}
    assert found == {(a, b) for a in both for b in both if (int(a, 16) ^ int(b, 16)).bit_count() <= 3}


def test_near_copies_are_within_the_radius_of_their_similarity(spark):
    random = np.random.default_rng(3)
    pairs = lambda words: set(zip(words, words[1:]))
    rows, similar = [], []
    for k in range(100):
        words = [f"w{i}" for i in random.integers(0, 5000, 250)]
        edited = list(words)
        for at in random.choice(250, 14, replace=False):
            edited[at] = "edit"
        similar.append(len(pairs(words) & pairs(edited)) / len(pairs(words) | pairs(edited)))
        rows += [(k, " ".join(words)), (k + 100, " ".join(edited))]
    assert 0.78 < np.mean(similar) < 0.82
    prints = fingerprint_texts(spark.createDataFrame(rows, "k long, text string"), ["k"]).localCheckpoint()
    by_key = {r["k"]: r["fingerprint"] for r in prints.collect()}
    radius = radius_for(0.8)
    found = {(r["query"], r["match"]): r["bits"] for r in within_radius(prints.where("k < 100"), prints, radius).collect()}
    bits = {(by_key[a], by_key[b]): (int(by_key[a], 16) ^ int(by_key[b], 16)).bit_count() for a in range(100) for b in range(200)}
    assert found == {pair: n for pair, n in bits.items() if n <= radius}
    assert sum((by_key[k], by_key[k + 100]) in found for k in range(100)) >= 95
    assert sum(n <= 3 for (a, b), n in bits.items() if a != b) < 5
    assert len(found) <= 200
