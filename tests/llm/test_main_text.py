"""Main text of web pages: accuracy on pages that the model has not seen, exact marginals, and odd pages."""

from __future__ import annotations

import html
import itertools
import re

import duckdb
import numpy as np

from tripyard.llm.labelled_pages import PAGES
from tripyard.llm.main_text import ALL, SOME, _labelled_states, chances, extract_main_text, learn_pages, main_texts
from tripyard.llm.page_trees import read_pages


def test_learns_pages_it_has_not_seen():
    right = total = 0
    for i, page in enumerate(PAGES):
        forest = read_pages([page])
        found = chances(forest, learn_pages(tuple(PAGES[:i] + PAGES[i + 1:])))[0][:, ALL] >= 0.5
        leaf = np.array([t is not None for t in forest.texts])
        right += ((_labelled_states(forest) == ALL) == found)[leaf].sum()
        total += leaf.sum()
    assert total > 200 and right / total >= 0.95


def test_marginals_equal_a_sum_over_all_states():
    forest = read_pages(["<div class=ad>a b<p>Hello there.</div><article>x"])
    weights, potentials = model = learn_pages()
    n = len(forest.parent)
    assert n <= 8
    scores = np.add.reduceat(weights[forest.features], forest.first_feature)
    want = np.zeros((n, 3))
    for states in itertools.product(range(3), repeat=n):
        if any(s == SOME and t is not None for s, t in zip(states, forest.texts)):
            continue
        log = sum(scores[i, s] for i, s in enumerate(states))
        log += sum(potentials[int(forest.texts[i] is not None), states[p], states[i]] for i, p in enumerate(forest.parent) if p >= 0)
        for i, s in enumerate(states):
            want[i, s] += np.exp(log)
    assert np.allclose(chances(forest, model)[0], want / want.sum(1, keepdims=True))


def test_finds_exactly_the_articles(spark, sf001):
    """The pages of the test tables hold their main text in an article element with plain paragraphs."""
    pages = duckdb.sql(f"select page_id, html from '{sf001}/pages.parquet'").fetchall()
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.read.parquet(f"{sf001}/pages.parquet")).collect()}
    assert len(got) == len(pages)
    for page_id, source in pages:
        article = re.search(r"<article>(.*?)(</article>|$)", source, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert got[page_id] == "\n".join(b for b in blocks if b)


def test_badly_formed_pages(spark):
    """Made-up pages with errors that browsers forgive."""
    pages = [
        None, "", "   ", "<p", "<p class='x", "<!-- never closed", "<article><h1>A &lt;b&gt; &amp; c</h1><p>one<br>two &nbsp; three<p title=it's>Fine &#233;. <a href='x",
        "<article><script>if (a < b) '</p>'</script><p>The end is here.</p></span></div></article>" + "<div>" * 3000 + "x",
        "<ARTICLE><P>Loud words are words.</P><UL><LI>first<LI>second</UL></ARTICLE>",
    ]
    rows = [(i, p, "kept", "gone") for i, p in enumerate(pages + pages)]
    docs = spark.createDataFrame(rows, "page_id long, html string, words string, Text string")
    out = extract_main_text(docs)
    assert out.columns == ["page_id", "html", "words", "text"]
    got = {r["page_id"]: r["text"] for r in out.collect()}
    assert [got[i] for i in range(6)] == [""] * 6
    assert got[6] == "A <b> & c\none two three\nFine é."
    assert got[7].startswith("The end is here.")
    assert got[8] == "Loud words are words.\nfirst\nsecond"
    assert all(got[i] == got[i + len(pages)] for i in range(len(pages)))
    assert extract_main_text(docs.where("false")).count() == 0 and main_texts([], learn_pages()) == []
