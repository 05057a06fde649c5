"""Mixing sources to target weights by entropy balancing.

Among all ways to repeat or thin out documents so that each source gives its
target of words, the one closest to a single copy of everything, by relative
entropy, takes each document exp(lambda * size) times, up to a ceiling. Newton
steps over all documents find each source's lambda; the rates are then rounded
to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.llm.text import body, count_words, documents
from citeflow.session import materialise

#: Documents of a source whose copies are rounded together.
PART = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """One row per source of (source, size) rows: source, n, source_size and target.

    Sources take the weights in turn, by code point with null last, and share
    the sum of all sizes. No target exceeds `most` times its source's size; what
    a source can't take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ceiling = F.col("source_size") * F.lit(float(most))
    # Sources reach their ceilings in the order of ceiling / weight.
    filling = Window.orderBy(ceiling / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(ceiling).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("full")
    left = F.sum("source_size").over(everywhere) - F.sum(F.when(full, ceiling).otherwise(0.0)).over(everywhere)
    share = F.col("weight") / F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everywhere)
    return (
        totals.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("full", ceiling * after <= F.col("weight") * (F.sum("source_size").over(everywhere) - before))
        .select("source", "n", "source_size", F.when(full, ceiling).otherwise(left * share).alias("target"))
    )


def _rate(most: int) -> F.Column:
    """Copies of a document, tilted by its size relative to its source's mean."""
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size") * F.col("n") / F.col("source_size")))


def balance(sizes: DataFrame, targets: DataFrame, most: int = 3, tolerance: float = 1e-3) -> DataFrame:
    """targets with `tilt`, the dual solution of each source.

    Every step sums the words taken and their slope over all documents, counted
    by source and size. A Newton step that leaves the interval known to hold the
    solution is replaced by halving that interval, and so is every fourth step,
    so the search always ends.
    """
    counted = materialise(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("docs")), "sizes")
    mean = F.col("source_size") / F.col("n")
    state = targets.filter("target > 0").select(
        "*",
        F.log(F.col("target") / F.col("source_size")).alias("tilt"),
        (-mean * F.log(F.greatest(F.lit(1.0), F.col("source_size") / F.col("target"))) - 1).alias("low"),
        (mean * math.log(most) + 1).alias("high"),
    )
    rate = _rate(most)
    words = F.col("docs") * F.col("size")
    slope = F.when(rate < most, rate * F.col("size") * F.col("n") / F.col("source_size")).otherwise(0.0)
    close = F.abs("excess") <= tolerance * F.col("target")
    over = F.col("excess") > 0
    step = 0
    while True:
        taken = materialise(
            counted.withColumnRenamed("source", "of")
            .join(state, F.col("of").eqNullSafe(F.col("source")))
            .groupBy(*state.columns)
            .agg((F.sum(words * rate) - F.col("target")).alias("excess"), F.sum(words * slope).alias("slope")),
            "tilts",
        )
        if taken.filter(~close).isEmpty():
            return taken.select(*targets.columns, "tilt")
        step += 1
        low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("excess", "slope")
        inside = (newton > low) & (newton < high) & F.lit(step % 4 != 0)
        state = taken.select(
            *targets.columns,
            F.when(close, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often each document is taken so that sources meet their target weights.

    docs needs doc_id, source and text. Returns one row per input row: doc_id,
    size (words), source_size, target, copies (0 to `most`) and taken (words
    times copies). Documents without words are taken once. Null is a source of
    its own. The same input gives the same copies.

    Rates are rounded along the documents of a source from long to short, so
    that the words taken stray from the target by about one long document; two
    further steps each move one copy of the document that best fills the gap.
    Sources with more than PART documents are rounded in parts.
    """
    sizes = materialise(docs.select("doc_id", "source", count_words(body()).alias("size")), "words")
    targets = materialise(source_targets(sizes, weights, most), "targets")
    tilts = balance(sizes, targets, most).select(F.col("source").alias("of"), "n", "source_size", "target", "tilt")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / PART))
    along = Window.partitionBy("source", "part").orderBy(F.desc("size"), F.xxhash64("doc_id"), "doc_id")
    until = F.sum("rate").over(along.rowsBetween(Window.unboundedPreceding, 0))
    offset = F.pmod(F.xxhash64("source", "part"), F.lit(1000)) / 1000
    copies = F.floor(until + offset) - F.floor(until - F.col("rate") + offset)
    taken = materialise(
        sizes.join(tilts, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("rate", F.when(F.col("size") > 0, _rate(most)).otherwise(1.0))
        .withColumn("part", F.coalesce(part, F.lit(0)))
        .withColumn("copies", F.when(F.col("size") > 0, F.least(F.lit(most), copies)).otherwise(1).cast("int"))
        .select(
            "doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"), "copies",
        ),
        "copies",
    )
    for _ in range(2):
        taken = _fill_gap(taken, most)
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _fill_gap(taken: DataFrame, most: int) -> DataFrame:
    """Add or drop one copy of one document of each source, where that brings the source closer to its target.

    What is found per source is written first: Spark then knows its size and,
    where it is small, sends it to the documents instead of shuffling them by source.
    """
    gaps = materialise(
        taken.groupBy(F.col("source").alias("of")).agg(
            (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")
        ),
        "gaps",
    )
    at = F.col("source").eqNullSafe(F.col("of"))
    change = F.signum("gap").cast("int")
    left = F.abs(F.abs("gap") - F.col("size"))
    able = (F.col("copies") + change).between(0, most) & (left < F.abs("gap"))
    best = materialise(
        taken.join(gaps, at)
        .filter(able)
        .groupBy("of")
        .agg(F.min(F.struct(left.alias("left"), F.col("doc_id").alias("doc_id"), change.alias("change"))).alias("best"))
        .select("of", F.col("best.doc_id").alias("moved"), "best.change"),
        "moves",
    )
    moved = F.when(F.col("doc_id") == F.col("moved"), F.col("change")).otherwise(0)
    return taken.join(best, at, "left").select(
        *(c for c in taken.columns if c != "copies"), (F.col("copies") + moved).alias("copies")
    )


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of all sources."""
    return mix(documents(spark, folder))
