"""SimHash fingerprints of texts, and a search for fingerprints within a Hamming radius.

Each pair of neighbouring words is a term.  Its hash votes on every bit of the fingerprint, for 1 or against it, with a
weight that grows with the term's length, since long terms are rarer.  Texts that share terms share bits, so the share
of equal bits estimates the cosine between the texts' term vectors.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 2  # 64 bits each

# Two counters share one 64-bit sum: bit i and bit i + 32 of a hash are counted in its lower and upper half.
_TWO_BITS = (1 << 32) | 1


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text", lanes: int = LANES) -> DataFrame:
    """One row per ``keys`` (which must identify rows) with ``fingerprint``, 16 hex digits per lane.

    A null or empty text votes on nothing; its fingerprint is all zeros.  Equal texts have equal fingerprints.
    """
    words = texts.select(*keys, F.array_remove(F.split(F.col(text), r"[\s\p{Punct}]+"), "").alias("_words"))
    terms = words.select(*keys, "_words", F.posexplode_outer("_words").alias("_at", "_word"))
    following = F.get("_words", F.col("_at") + 1)
    size = F.length("_word") + F.coalesce(F.length(following), F.lit(0))
    terms = terms.select(*keys, F.xxhash64("_word", following).alias("_h0"),
                         F.when(F.col("_word").isNull(), 0).otherwise(F.least(1 + F.floor(size / 8), F.lit(4))).cast("long").alias("_w"))
    for lane in range(1, lanes):
        terms = terms.withColumn(f"_h{lane}", F.xxhash64("_h0", F.lit(lane)))
    counted = [F.sum(F.shiftrightunsigned(f"_h{lane}", i).bitwiseAND(F.lit(_TWO_BITS)) * F.col("_w")).alias(f"_s{lane}_{i}")
               for lane in range(lanes) for i in range(32)]
    votes = terms.groupBy(*keys).agg(F.sum("_w").alias("_all"), *counted)

    def lane_bits(lane: int) -> Column:
        bits = []
        for i in range(32):
            both = F.col(f"_s{lane}_{i}")
            for count, at in ((both.bitwiseAND(F.lit(0xFFFFFFFF)), i), (F.shiftrightunsigned(both, 32), i + 32)):
                bits.append(F.when(2 * count > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0)))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    digits = [F.lower(F.lpad(F.hex(lane_bits(lane)), 16, "0")) for lane in range(lanes)]
    return votes.select(*keys, F.concat(*digits).alias("fingerprint"))


def _lanes(fingerprint: Column, lanes: int) -> list[Column]:
    """The fingerprint's 32-bit parts as integers."""
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(2 * lanes)]


def differing_bits(a: Column, b: Column, lanes: int = LANES) -> Column:
    return reduce(lambda x, y: x + y, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_lanes(a, lanes), _lanes(b, lanes))])


def likeness(a: Column, b: Column, lanes: int = LANES) -> Column:
    """The estimated cosine between two texts' term vectors, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * differing_bits(a, b, lanes) / (64.0 * lanes)))


def radius_for(similarity: float, lanes: int = LANES) -> int:
    """The radius that holds about 98 % of the texts which share ``similarity`` of their distinct terms with a text.

    Two texts of like length that share the part s of all their terms have the cosine 2s / (1 + s).  Each bit differs with a
    chance of its angle over pi; two standard deviations are added to the expected number of bits.
    """
    bits, chance = 64 * lanes, math.acos(2 * similarity / (1 + similarity)) / math.pi
    return math.ceil(bits * chance + 2 * math.sqrt(bits * chance * (1 - chance)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 1,
                  lanes: int = LANES) -> DataFrame:
    """For each distinct fingerprint of ``queries``: every distinct one of ``fingerprints`` at most ``radius`` bits away.

    The digits are cut into ``radius + spare`` blocks.  Two fingerprints within the radius agree on ``spare`` whole
    blocks at least, so one table per choice of ``spare`` blocks, keyed by those blocks, finds all of them.  More
    ``spare`` blocks make longer keys and more tables, for larger collections.  Returns ``query``, ``match``, ``bits``.

    A wide radius leaves keys so short that the tables would pair a large part of all fingerprints.  Then ``queries`` are sent to
    all executors and compared with every fingerprint, which takes two bit counts a pair and makes no rows but matches.
    """
    n, digits = radius + spare, 16 * lanes
    if math.comb(n, spare) * n > 2 ** (4 * digits * spare // n):
        return _compare_all(queries, fingerprints, radius, lanes)
    edges = [digits * i // n for i in range(n + 1)]
    block = lambda i: F.substring("fingerprint", edges[i] + 1, edges[i + 1] - edges[i])
    tables = F.explode(F.array(*[F.concat(F.lit(f"{k}:"), *[block(i) for i in chosen])
                                 for k, chosen in enumerate(combinations(range(n), spare))]))
    side = lambda df, name: df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), tables.alias("_key"))
    bits = differing_bits(F.col("query"), F.col("match"), lanes)
    return (side(queries, "query").join(side(fingerprints, "match"), "_key").select("query", "match", bits.alias("bits"))
            .where(F.col("bits") <= radius).distinct())


def _compare_all(queries: DataFrame, fingerprints: DataFrame, radius: int, lanes: int) -> DataFrame:
    def side(df: DataFrame, name: str) -> DataFrame:
        parts = _lanes(F.col("fingerprint"), lanes)
        longs = [F.shiftleft(parts[2 * i], 32).bitwiseOR(parts[2 * i + 1]).alias(f"_{name}{i}") for i in range(lanes)]
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), *longs)

    bits = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"_query{i}").bitwiseXOR(F.col(f"_match{i}"))) for i in range(lanes)])
    return (side(fingerprints, "match").join(F.broadcast(side(queries, "query")), bits <= radius)
            .select("query", "match", bits.alias("bits")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the text that follows in descending ``doc_id`` order; the first follows the last.

    Rows are cut into ranges of ids at approximate quantiles and ordered within a range; the first row of each range is
    also placed at the end of the range before it.  ``range`` and ``place`` identify a row, ``next_range`` and
    ``next_place`` the one after it.  Equal ids are ordered by text, null ids come last, a null text counts as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    edges = F.array(*[F.lit(e).cast("long") for e in sorted(set(edges))]).cast("array<long>")
    in_range = F.coalesce(F.size(F.filter(edges, lambda e: e < F.col("doc_id"))), F.lit(-1))
    rows = rows.withColumn("range", in_range)

    # One row per range: its first row, to be placed after the last row of the range above it.
    firsts = rows.groupBy("range").agg(F.max("doc_id").alias("first"))
    down = Window.orderBy(F.desc("range"))
    above = F.coalesce(F.lag("range").over(down), F.min("range").over(Window.partitionBy()))
    firsts = firsts.select(F.col("range").alias("next_range"), "first", above.alias("above"))
    same = (rows["range"] == firsts["next_range"]) & rows["doc_id"].eqNullSafe(firsts["first"])
    heads = rows.join(F.broadcast(firsts), same).groupBy("above", "next_range").agg(F.min("text").alias("text"))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    both = rows.select("range", "doc_id", "text", F.lit(0).alias("guest"), F.col("range").alias("home")).unionByName(
        heads.select(F.col("above").alias("range"), F.lit(None).cast("long").alias("doc_id"), "text",
                     F.lit(1).alias("guest"), F.col("next_range").alias("home")))
    placed = both.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"),
                         F.lead("guest").over(order).alias("_leaves"), F.lead("home").over(order).alias("next_range"))
    return placed.where("guest = 0").select(
        "doc_id", "text", "next_text", "range", "place", "next_range",
        F.when(F.col("_leaves") == 1, F.lit(1)).otherwise(F.col("place") + 1).alias("next_place"))
