"""Near copies, repeated passages, components and benchmark leaks against brute force on made-up texts."""

from __future__ import annotations

import random

import pytest

from tripyard.llm.components import components
from tripyard.llm.decontamination import common_subsequence, find_benchmark_items
from tripyard.llm.near_copies import keep_one_per_group, near_copy_groups
from tripyard.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def made_up_texts(seed: int) -> list[tuple]:
    """Texts with exact and edited copies, shared passages, periodic text and odd rows."""
    r = random.Random(seed)
    text = lambda n: [f"w{r.randint(0, 400)}" for _ in range(n)]
    out: list[list[str]] = []
    passage = text(70)
    for _ in range(12):
        base = text(r.randint(1, 160))
        out += [base, list(base)]
        for _ in range(3):
            edited = list(base)
            for _ in range(r.randint(1, 4)):
                edited[r.randrange(len(edited))] = "edit"
            out.append(edited)
        out.append(text(20) + passage[r.randint(0, 15):] + text(9))
    out += [["again", "and"] * 60, ["and", "again"] * 45, text(5000)]
    r.shuffle(out)
    rows = [(7 * i, r.choice([" ", "\n", "  "]).join(w), "x") for i, w in enumerate(out)]
    return [*rows, (-1, None, "x"), (-2, "", "x"), (-3, " \t", "x"), (None, rows[0][1], "x"), rows[5]]


def linked_components(rows, percent, size):
    sets = {}
    for d, t, _ in rows:
        w = (t or "").lower().split()
        if d is not None:
            sets[d] = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    least = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {d: (len(s), least[d]) for d, s in sets.items()}


@pytest.mark.parametrize("percent,size", [(90, 3), (80, 5)])
def test_near_copies_equal_brute_force(spark, percent, size):
    rows = made_up_texts(percent)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_copy_groups(docs, percent, size).collect()
    assert len(found) == len(rows)
    want = linked_components(rows, percent, size)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == want
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    kept = keep_one_per_group(docs, percent, size).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted({c for _, c in want.values()})


def test_removed_passages_equal_brute_force(spark):
    rows = made_up_texts(5)
    seen, want = {}, {}
    for d, t, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (t or "").split()
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), d) < d:
                gone.update(range(i, i + 50))
        want[d] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), 50).collect()
    assert len(found) == len(rows)
    assert sum(n for _, n, _ in want.values()) > 500
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_words"], r["n_removed"], (r["text"] or "").split()) == want[r["doc_id"]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_copy_groups(empty).count() == remove_repeats(empty).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(empty, items).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (201, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_benchmark_items_are_found(spark):
    r = random.Random(2)
    text = lambda n: " ".join(f"w{r.randint(0, 3000)}" for _ in range(n))
    items = [(i, text(r.randint(12, 60)).capitalize() + ".") for i in range(30)] + [(90, None), (91, "")]
    reworded = items[3][1].split()
    reworded[4:6] = ["other"]
    docs = [(i, text(200) + " " + items[i][1].upper() + "\n" + text(100)) for i in range(3)]
    docs += [(3, text(90) + " " + " ".join(reworded) + " " + text(50)), (4, items[4][1]), (5, text(400)), (6, None), (7, ""), (8, "short")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((x["doc_id"], x["item_id"]) for x in found.collect()) == [(i, i) for i in range(5)]


def test_common_subsequence():
    import numpy as np

    assert common_subsequence(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 3, 2, 4])) == 3
    assert common_subsequence(np.array([1]), np.array([], int)) == 0


def test_every_exact_leak_of_a_large_benchmark_is_found(spark):
    r = random.Random(4)
    text = lambda n: " ".join(f"w{r.randint(0, 30000)}" for _ in range(n))
    items = [(i, text(r.randint(15, 59))) for i in range(2000)]
    docs = [(i, text(60) + " " + items[i][1] + " " + text(60)) for i in range(0, 2000, 20)]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((x["doc_id"], x["item_id"]) for x in found.collect()) == [(i, i) for i, _ in docs]


def test_exact_leaks_of_short_and_long_items_are_found(spark):
    r = random.Random(6)
    text = lambda n, most=30000: " ".join(f"w{r.randint(0, most)}" for _ in range(n))
    items = [(i, text(n, 300)) for i, n in enumerate([3, 5, 8, 8, 11, 14, 26, 60, 200, 350, 500, 500])]
    docs = [(i, text(61 + i) + " " + t + " " + text(60)) for i, t in items]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((x["doc_id"], x["item_id"]) for x in found.collect()) == [(i, i) for i, _ in docs]


def test_rows_without_an_id_all_stay(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (None, text), (None, None), (None, None), (1, text), (1, text), (2, text), (3, None), (3, None)]
    left = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in spark.createDataFrame(
        [(None, text), (None, text), (None, None), (None, None), (1, text), (3, None)], "doc_id long, text string").collect())
