"""Suggesting subject descriptors from title and abstract words.

The model is a table of word -> descriptor association weights learnt from
papers whose descriptors are known:

    weight(w, d) = co(w, d) / (df(w) + smoothing)

the share of training papers containing word ``w`` that carry descriptor
``d`` (a smoothed estimate of P(d | w), so a word seen in three papers cannot
look as certain as one seen in a thousand).  Only pairs whose lift,
P(d | w) / P(d), reaches ``min_lift`` are kept: a word that merely follows a
descriptor's overall frequency says nothing about it.  A paper's score for
``d`` is the sum of the weights of its distinct words, and the suggestions are
the highest-scoring descriptors, padded with the most frequent training
descriptors when fewer score.  Everything is grouped aggregation and equi-joins:
document frequencies and co-occurrence counts are grouped counts with map-side
combining, so only distinct (word, descriptor) pairs per task reach the shuffle.
Every word of every paper counts; the smoothing keeps rare ones in their place.

Training and suggestion are deterministic: the same inputs give the same
weights and, with ties broken by descriptor code, the same suggestions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_tokens(title: Column, abstract: Column) -> Column:
    """Distinct lower-cased words (runs of Unicode letters and digits) of the
    title and abstract together."""
    text = F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(abstract, F.lit(""))))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), 1))


@dataclass
class DescriptorModel:
    weights: DataFrame  # token, descriptor, weight
    popular: list[str]  # most frequent training descriptors, most frequent first


def train(
    docs: DataFrame,
    smoothing: float = 5.0,
    min_lift: float = 3.0,
    fallback: int = 5,
) -> DescriptorModel:
    """Learn weights from ``docs(doc_id, tokens, labels)``.

    ``popular`` (the ``fallback`` most frequent descriptors) is a handful of
    codes collected to the driver, a fixed-size result by construction.
    """
    # Several results are read from the training set (its size, the weights,
    # the popular codes); it is materialised once in the shared folder.
    docs = docs.select("doc_id", "tokens", F.array_distinct("labels").alias("labels")).checkpoint()
    n_docs = docs.count()
    words = docs.select(F.explode("tokens").alias("token"), "labels")
    doc_freq = words.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    pairs = words.select("token", F.explode("labels").alias("descriptor"))
    co = pairs.groupBy("token", "descriptor").agg(F.count(F.lit(1)).alias("co"))
    label_freq = docs.select(F.explode("labels").alias("descriptor")).groupBy("descriptor").count()
    prior = label_freq.select("descriptor", (F.col("count") / F.lit(n_docs)).alias("prior"))
    joined = co.join(doc_freq, "token").join(prior, "descriptor")
    lift = (F.col("co") / F.col("df")) / F.col("prior")
    weights = joined.filter(lift >= min_lift).select(
        "token", "descriptor", (F.col("co") / (F.col("df") + F.lit(smoothing))).alias("weight")
    )

    popular = [r.descriptor for r in label_freq.orderBy(F.desc("count"), F.asc("descriptor")).limit(fallback).collect()]
    return DescriptorModel(weights=weights.checkpoint(), popular=popular)


def suggest(model: DescriptorModel, docs: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` distinct descriptors for each ``docs(doc_id, tokens)`` row,
    best first, padded with the most popular training descriptors."""
    words = docs.select("doc_id", F.explode("tokens").alias("token"))
    scored = words.join(model.weights, "token").groupBy("doc_id", "descriptor").agg(F.sum("weight").alias("score"))
    padding = F.array(*[F.lit(c) for c in model.popular]) if model.popular else F.array().cast("array<string>")
    ranked = scored.withColumn(
        "rank", F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), F.asc("descriptor")))
    ).filter(F.col("rank") <= k)
    top = ranked.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("rank", "descriptor"))).alias("top"))
    best = docs.select("doc_id").join(top, "doc_id", "left").select(
        "doc_id", F.coalesce(F.transform("top", lambda x: x.getField("descriptor")), F.array().cast("array<string>")).alias("best")
    )
    padded = F.slice(F.array_distinct(F.concat(F.col("best"), padding)), 1, k)
    return best.select("doc_id", padded.alias("suggested"))


def recall_at_k(suggested: DataFrame, truth: DataFrame, k: int = 5) -> float:
    """Summed hits over summed min(k, truth size), for ``suggested(doc_id,
    suggested)`` against ``truth(doc_id, labels)``."""
    joined = suggested.join(truth, "doc_id")
    labels = F.array_distinct("labels")
    row = joined.agg(
        F.sum(F.size(F.array_intersect(F.slice("suggested", 1, k), labels))).alias("hits"),
        F.sum(F.least(F.size(labels), F.lit(k))).alias("possible"),
    ).collect()[0]
    return float(row.hits or 0) / float(row.possible or 1)
