"""Mined hard negatives against a scan of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tripyard.llm.hard_negatives import mine_hard_negatives


def scanned(rows, anchors, positives, negatives, percent):
    """The same rows found by scoring every anchor with everything."""
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, row), row)
    out = set()
    for a in anchors & set(usable):
        label, vector = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in usable.items() if i != a)
        for minus, p, _ in [s for s in scores if s[2]][:positives]:
            fit = [s for s in scores if not s[2] and percent * -minus <= 100 * -s[0] <= 100 * -minus]
            out |= {(a, p, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_a_scan_of_all_pairs(spark, spread):
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, r.randrange(3), [x + r.gauss(0, spread) for x in r.choice(centres)]) for i in range(400)]
    rows += [(i, 1, rows[7][2]) for i in range(400, 430)]  # ties
    rows += [(500, None, [1.0] * 6), (501, 1, None), (502, 1, [None] * 6), (503, 1, [math.nan] * 6), (504, 1, [math.inf] * 6),
             (None, 1, [1.0] * 6), (505, 2, []), (506, 2, [2.0]), (507, 0, [0.0] * 6), rows[3], rows[3], (9, 2, rows[8][2])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<float>, Score string")
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in vectors.collect()]  # as rounded to floats
    asked = {*range(0, 60, 3), 407, 500, 501, 505, 507, 9999}
    anchors = spark.createDataFrame([(i,) for i in [*asked, 3, 3, None]], "vec_id long")
    found = mine_hard_negatives(vectors, anchors, positives=4, negatives=3, percent=70, block_rows=50).collect()
    assert len(found) == len(set(found)) and {tuple(f) for f in found} == scanned(rows, asked, 4, 3, 70)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert mine_hard_negatives(vectors, vectors).count() == 0
    assert mine_hard_negatives(vectors.where("false"), vectors).count() == 0
