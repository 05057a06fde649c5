"""Approximate and heavy-hitter statistics over staged records.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both are
mergeable sketches built map-side, so only fixed-size sketch states cross the
shuffle.  Descriptor heavy hitters are counted exactly: the descriptor
vocabulary is small, and a grouped count with partial aggregation costs no
more than a sketch while removing all estimation error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions.flags import lower_doi

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_dois_by_journal(staged: DataFrame, log_buckets: int = 15) -> DataFrame:
    """Estimated distinct lower-cased DOIs per journal, from one sketch each.

    The sketch keeps small groups as lists, so it is near exact for a few
    thousand DOIs; beyond, its relative standard error is about
    0.83 / sqrt(2 ** ``log_buckets``), under half a percent.
    """
    rows = staged.filter(F.col("doi") != "").select(
        F.coalesce(F.col("journal_title"), F.lit("")).alias("journal_title"), lower_doi("doi").alias("doi")
    )
    sketches = rows.groupBy("journal_title").agg(F.hll_sketch_agg("doi", log_buckets).alias("sketch"))
    return sketches.select("journal_title", F.hll_sketch_estimate("sketch").cast("double").alias("est_dois"))


def approx_abstract_length_quantiles(staged: DataFrame, quantiles=None, accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of abstract length in code points (rank error at
    most n / ``accuracy``)."""
    qs = quantiles or QUANTILES
    lengths = staged.filter(F.col("abstract") != "").select(F.length("abstract").alias("chars"))
    est = lengths.agg(F.percentile_approx("chars", qs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("v"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias("length_chars")
    ).filter(F.col("length_chars").isNotNull())


def mesh_heavy_hitters(staged: DataFrame, support: float = 0.01) -> DataFrame:
    """Descriptors held by at least ``support`` of all staged rows, with their
    row counts.  The row total is one scalar aggregate; each row counts a code
    once however often its list repeats it."""
    total = staged.count()
    codes = staged.select(F.explode(F.array_distinct(F.col("mesh"))).alias("descriptor")).filter(
        F.col("descriptor").isNotNull()
    )
    counts = codes.groupBy("descriptor").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= F.lit(support * total)).select(
        "descriptor", F.col("rows").cast("double").alias("est_rows")
    )
