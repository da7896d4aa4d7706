"""Toxicity on held-out texts, the clause grammar, and the fixity audit."""

from __future__ import annotations

import gzip
import random

from tripyard.llm.toxicity import Grammar, learn_toxicity, score_toxicity
from tripyard.llm.warc import find_damage, record_hashes, split_records, write_warc


def test_grammar_reads_clauses():
    grammar = Grammar(["idiot$", "zorg"])
    kinds = lambda text: dict(zip("padq", grammar.count(text)))
    assert kinds("What an idiot. You said so") == {"p": 1, "a": 0, "d": 0, "q": 0}
    assert kinds("you are an IDIOT") == {"p": 0, "a": 1, "d": 0, "q": 0}
    assert kinds("this is not an idiot") == {"p": 0, "a": 0, "d": 1, "q": 0}
    assert kinds("somebody wrote that idiot thing") == {"p": 0, "a": 0, "d": 0, "q": 1}
    assert sum(kinds("idiotic amazorg").values()) == 0 and sum(kinds("zorgish").values()) == 1
    assert sum(kinds(None).values()) == sum(Grammar([]).count("idiot")) == 0


def test_learns_unlisted_insults(spark):
    """Made-up words stand for insults that no list has; scores are judged on texts without labels."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(60)]
        if i % 4 == 0:
            words[r.randrange(60)] = r.choice(["zuxov", "zuxovit", "moron"])
        rows.append((i, " ".join(words), "x"))
    docs = spark.createDataFrame([*rows, (None, None, "x"), (601, "", "x")], "doc_id long, text string, Toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, *learn_toxicity(docs, labels)).collect()
    assert len(scored) == 602
    for row in scored:
        toxic = row["doc_id"] is not None and row["doc_id"] < 600 and row["doc_id"] % 4 == 0
        assert (row["toxicity"] >= 0.5) == toxic


def test_audit_finds_each_damaged_record(spark, tmp_path):
    pages = [(f"http://e.example/{i}", "<p>é WARC/1.1\r\n" * (i % 50)) for i in range(300)] + [(None, None), ("a\nb", "")]
    path = str(tmp_path / "warc")
    write_warc(spark.createDataFrame(pages, "url string, html string").repartition(3), path)
    files = {p.name: gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.gz")}
    assert sum(len(list(split_records(data))) for data in files.values()) == len(pages)

    def broken(name, data):
        """Made-up damage: one bit in every 40th record, in its header or its page."""
        data = bytearray(data)
        for i, (offset, length) in enumerate(list(split_records(bytes(data)))):
            if i % 40 == 7:
                data[offset + (12 if i % 80 == 7 else length - 5)] ^= 1
        return bytes(data)

    found = find_damage(record_hashes(spark, path), record_hashes(spark, path, received=broken)).collect()
    want = {(name, offset) for name, data in files.items() for i, (offset, _) in enumerate(split_records(data)) if i % 40 == 7}
    assert {(r["file"], r["offset"]) for r in found} == want and {r["damage"] for r in found} == {"changed"}
    assert find_damage(record_hashes(spark, path), record_hashes(spark, path)).count() == 0
