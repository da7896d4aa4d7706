"""Finds licence names and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the positions of the same pair in a small set of
templates.  A match votes for its offset diagonal, the text position minus the template position.  A template that
stands in the text word for word collects all its votes on one diagonal; inserted or missing words move the rest to a
neighbouring diagonal, so diagonals close to each other are merged before the span is verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Licence names that must stand word for word.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common licence notices; most of the words must stand, in order.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "creative commons attribution 4 0 international license": "cc-by-4.0",
    "subject to the terms of the mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
}

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The only letter outside ASCII whose lower case is an ASCII letter, and another letter to stand for it.
KELVIN_SIGN, OTHER_LETTER = "\u212a", "\u00e9"


def _template_pairs(docs: DataFrame, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: its hash, its position and what the template stands for."""
    rows = [(label, exact, i, len(words) - 1, a, b)
            for group, exact in ((names, True), (notices, False)) for phrase, label in group.items()
            for words in [phrase.split()] for i, (a, b) in enumerate(zip(words, words[1:]))]
    table = docs.sparkSession.createDataFrame(
        rows, "label string, exact boolean, at int, pairs int, first string, second string")
    return table.select("label", "exact", "at", "pairs", F.xxhash64("first", "second").alias("pair"))


def scan_licenses(docs: DataFrame, names: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  slack: int = 2, coverage: float = 0.85) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its word count and the licences it names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover places where a phrase of ``names`` (two words
    at least) stands word for word.  ``labels`` adds the ``notices`` of which a share of ``coverage`` of the word
    pairs stands on diagonals at most ``slack`` words apart.  ``score`` is the largest such share of any template.

    A null or empty text has no words, no labels and score 0.  Repeated rows are reported once each.  An empty table
    gives an empty result.  Columns other than the two are ignored, whatever their names.
    """
    text = F.lower(F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(KELVIN_SIGN), F.lit(OTHER_LETTER)))
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
        "row", "doc_id", F.array_remove(F.split("text", SEPARATORS), "").alias("words"))
    places = words.select("row", "doc_id", F.size("words").alias("n_words"), "words",
                          F.posexplode_outer("words").alias("pos", "word"))
    pairs = places.select("row", "doc_id", "n_words", "pos",
                          F.xxhash64("word", F.get("words", F.col("pos") + 1)).alias("pair"))
    templates = F.broadcast(_template_pairs(docs, names or NAMES, notices or NOTICES))
    votes = (pairs.join(templates, "pair", "left")
             .groupBy("row", "doc_id", "n_words", "label", "exact", "pairs", (F.col("pos") - F.col("at")).alias("start"))
             .agg(F.count("label").alias("votes")))

    by_start = Window.partitionBy("row", "label", "exact", "pairs").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(by_start) > slack)
    spans = (votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("_span", F.sum("_new").over(by_start))
             .groupBy("row", "doc_id", "n_words", "label", "exact", "pairs", "_span")
             .agg(F.sum("votes").alias("votes"), F.min("start").alias("start")))
    share = F.least(F.lit(1.0), F.coalesce(F.col("votes") / F.col("pairs"), F.lit(0.0)))
    base = F.col("exact") & (F.col("votes") == F.col("pairs"))
    found = base | (~F.col("exact") & (share >= coverage))
    join = lambda labels: F.array_join(F.array_sort(labels), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        join(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        join(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.max(share).alias("score"),
    ).select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
             "base_labels", "labels", "score")
