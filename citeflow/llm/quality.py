"""Rule-based quality filter: measures of a text and a table of thresholds.

Everything is one projection of built-in expressions over whole texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.text import body, documents, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "by", "for", "from", "in", "is", "of", "on", "that", "the", "this", "to",
    "was", "with", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich",
    "und", "von", "zu", "au", "avec", "dans", "de", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur",
    "un", "une", "como", "con", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


#: Words of a window that counts as repeated when it occurs again.
WINDOW = 5


class Rule(NamedTuple):
    """A ratio of two measures that has to stay within bounds once a text has `from_words` words."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None
    from_words: int = 1


#: Thresholds that ordinary prose passes with room to spare.
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2.0, most=20.0, from_words=20),
    Rule("symbols", "n_symbols", "n_words", most=0.2),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text.

    n_words, word_chars (characters in words), n_symbols (characters of
    #*$%&|<>), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier one), n_stop_words, and n_repeat_words (words inside five-word
    windows that occur more than once in the text). All are 0 for null or
    empty text.
    """
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    stop_word = rf"(?<![^\x20\x09-\x0D])(?:{'|'.join(STOP_WORDS)})(?![^\x20\x09-\x0D])"
    split = (
        docs.select("doc_id", body().alias("content"))
        .withColumn("words", words(F.col("content")))
        .withColumn("lines", F.filter(F.split("content", "\n"), has_word))
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("content", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("content", F.lit(stop_word)).cast("long").alias("n_stop_words"),
        _windows("words").alias("windows"),
    )
    return _count_repeated_words(counted, "windows")


def _windows(word_list: str) -> Column:
    """Hashes of the five-word windows of a text, in order; null when there is at most one."""
    starts = F.sequence(F.lit(0), F.size(word_list) - WINDOW)
    return F.when(
        F.size(word_list) > WINDOW,
        F.transform(starts, lambda i: F.xxhash64(*(F.get(word_list, i + k) for k in range(WINDOW)))),
    )


def _count_repeated_words(counted: DataFrame, windows: str) -> DataFrame:
    """Add n_repeat_words: words covered by windows whose hash occurs more than once.

    Sorting (hash, position) pairs puts equal windows next to each other. Texts
    that repeat nothing, by far the most, skip the sort. Words that two such
    windows share count once.
    """
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    same = lambda e, k: (F.get("pairs", k - 1)["h"] == e["h"]) | (F.get("pairs", k + 1)["h"] == e["h"])
    step = lambda p, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - F.get("places", k - 1)))
    return (
        counted.withColumn("pairs", F.when(repeats, F.sort_array(pairs)))
        .withColumn("places", F.sort_array(F.transform(F.filter("pairs", same), lambda e: e["i"])))
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(F.transform("places", step), F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
        )
        .drop(windows, "pairs", "places")
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean: true for a text within all bounds."""
    passed = F.lit(True)
    for rule in rules:
        ratio = F.col(rule.part) / F.greatest(F.col(rule.whole), F.lit(1))
        within = F.lit(True)
        if rule.least is not None:
            within &= ratio >= rule.least
        if rule.most is not None:
            within &= ratio <= rule.most
        passed &= within | (F.col("n_words") < rule.from_words)
    return passed


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures, base_failed and kept.

    docs needs doc_id and text. A text fails outright with fewer than ten
    words or with more than a fifth of them in repeated windows; others are
    kept when they pass every rule. Null and empty texts fail.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs).withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & verdict(rules))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, folder))
