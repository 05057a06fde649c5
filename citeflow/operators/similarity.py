"""Near-duplicate titles by exact Jaccard similarity with prefix filtering.

Comparing every pair of titles is quadratic.  Prefix filtering finds exactly
the pairs at or above a Jaccard threshold ``t`` without that: order each
title's distinct words by a global order (rarest first, ties by the word).
Two sets with Jaccard >= t share at least ``ceil(t * n)`` words, ``n`` being
the size of either, so the first ``k`` words that they share lie within the
first ``n - ceil(t * n) + k`` words of both.  Titles therefore meet under every
combination of ``k`` such words.  A single word would be shared by ever more
titles as the archive grows; few share three.

Where titles meet, their sizes and a bitmap of their words rule out nearly all
pairs that are not similar, before anything is written.  The exact similarity of
the others is computed from the two word arrays.  Equal sets stand as one until
the end, so copies are only spelled out in the result.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.validate import title_words
from citeflow.session import materialise

#: Words that two sets must share to meet, and the size from which one is enough: long sets have too many combinations.
SHARED_WORDS, LONG_SET = 3, 30


def prefix_length(n, threshold: Fraction, shared: int = 1):
    """``n - ceil(t n) + shared`` computed exactly with integers."""
    num, den = threshold.numerator, threshold.denominator
    return n - F.floor((n * num + den - 1) / den).cast("int") + shared


def combinations(words: Column, size: int, taken: tuple[Column, ...] = ()) -> Column:
    """Hashes of all ordered choices of ``size`` items of an array."""
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(*taken, word))
    return F.flatten(
        F.transform(words, lambda word, i: combinations(F.slice(words, i + 2, F.size(words)), size - 1, (*taken, word)))
    )


def _meeting_keys(sets: DataFrame, t: Fraction, shared: int) -> DataFrame:
    """(key, long, id, n, bits): where each set meets those that may be similar.

    ``long`` keys are for pairs of which one set has more than LONG_SET words.
    """
    exploded = sets.select("id", "n", "bits", F.explode("words").alias("word"))
    frequency = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ordered = exploded.join(frequency, "word").groupBy("id", "n", "bits").agg(
        F.array_sort(F.collect_list(F.struct("df", "word")))["word"].alias("ordered")
    )

    def keys(size: int) -> Column:
        return F.explode(combinations(F.slice("ordered", 1, prefix_length(F.col("n"), t, size)), size)).alias("key")

    short = ordered.filter(F.col("n") <= LONG_SET).select(keys(shared), F.lit(False).alias("long"), "id", "n", "bits")
    long = ordered.filter(F.col("n") * t.denominator > LONG_SET * t.numerator)
    return short.unionByName(long.select(keys(1), F.lit(True).alias("long"), "id", "n", "bits"))


def _similar_sets(sets: DataFrame, t: Fraction, min_words: int) -> DataFrame:
    """(a, b, jaccard) for different sets; ``sets`` has id, words, n and bits."""
    num, den = t.numerator, t.denominator
    keys = _meeting_keys(sets, t, max(1, min(SHARED_WORDS, -(-min_words * num // den))))
    # Merged, since the keys are many more than their source's size suggests, too many to send to every task.
    left, right = keys.alias("l").hint("merge"), keys.alias("r")
    n_l, n_r = F.col("l.n"), F.col("r.n")
    differing = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits")))
    may_be_similar = (
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.long") == F.col("r.long"))
        & (F.col("l.id") < F.col("r.id"))
        & (F.col("l.long") == (F.greatest(n_l, n_r) > LONG_SET))
        & (n_r * den >= n_l * num)
        & (n_l * den >= n_r * num)
        & ((n_l + n_r - differing) * (num + den) >= (n_l + n_r) * 2 * num)
    )
    candidates = left.join(right, may_be_similar).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    wa = sets.select(F.col("id").alias("a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("id").alias("b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    scored = candidates.join(wa, "a").join(wb, "b").select(
        "a", "b", inter.alias("inter"), (F.size("wa") + F.size("wb") - inter).alias("union")
    )
    kept = scored.filter(F.col("inter") * den >= F.col("union") * num)
    return kept.select("a", "b", (F.col("inter") / F.col("union")).cast("double").alias("jaccard"))


def similar_pairs(docs: DataFrame, id_col: str, words_col: str, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs (a < b) of documents whose distinct-word sets have Jaccard
    similarity >= ``threshold``; both sets need ``min_words`` words."""
    t = Fraction(threshold).limit_denominator(1000)
    rows = docs.select(F.col(id_col).alias("id"), F.array_sort(words_col).alias("words"))
    rows = materialise(rows.filter((F.size("words") >= min_words) & F.col("id").isNotNull()), "word_sets")
    # Each word flips one bit, so the bits that differ are at most the words that do.
    flip = F.expr("aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(word), 64) AS int)))")
    sets = rows.groupBy("words").agg(F.min("id").alias("id"))
    sets = materialise(sets.select("id", "words", F.size("words").alias("n"), flip.alias("bits")), "distinct_word_sets")
    members = materialise(rows.join(sets.select("words", F.col("id").alias("set")), "words").select("set", "id"), "members")

    one, two = members.select(F.col("set").alias("a"), F.col("id").alias("one")), members.select(F.col("set").alias("b"), F.col("id").alias("two"))
    equal = one.join(two, (F.col("a") == F.col("b")) & (F.col("one") < F.col("two"))).select("one", "two", F.lit(1.0).alias("jaccard"))
    pairs = _similar_sets(sets, t, min_words).join(one, "a").join(two, "b").select("one", "two", "jaccard").unionByName(equal)
    return pairs.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"), "jaccard")


def near_duplicate_titles(latest: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of papers whose latest titles share most of their words."""
    docs = latest.select("pmid", title_words(F.col("title")).alias("words"))
    pairs = similar_pairs(docs, "pmid", "words", threshold)
    return pairs.select(F.col("a").alias("pmid_a"), F.col("b").alias("pmid_b"), "jaccard")
