"""Exact deduplication by sorting documents by content.

Sampled splitters deal the normalised texts out by range, an external sort
puts equal texts next to each other, and neighbours are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.llm.text import body, documents, lower_ascii
from citeflow.session import materialise


def find_exact_copies(docs: DataFrame, keep: str = "smallest", pieces: int = 1000, least_part: int = 100) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    docs needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, keep_id (the smallest or largest doc_id of its group,
    by `keep`), group_size, kept and text_sha256 of the normalised text.

    Null text equals empty text. Rows that repeat the surviving doc_id are all
    kept. An empty table gives an empty result.

    The splitters are drawn from the first characters and the digest of a
    text, so the sample stays small however long texts are. A group with more
    than 1/`pieces` of all rows (and than `least_part`) is cut into parts of
    about that size, which are sorted and compared apart. The results of its parts are then merged, one
    row each; there can be at most `pieces` such groups, which bounds the
    broadcasts.
    """
    survivor = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select("doc_id", lower_ascii(body()).alias("content")).withColumn(
        "digest", F.sha2("content", 256)
    )
    part = F.lit(max(float(least_part), docs.count() / pieces))
    large = rows.groupBy("digest").agg(F.ceil(F.count("*") / part).alias("parts")).filter("parts > 1")
    dealt = (
        rows.join(F.broadcast(large), "digest", "left")
        .withColumn("head", F.substring("content", 1, 32))
        .withColumn("piece", F.pmod(F.xxhash64("doc_id"), "parts"))
        .repartitionByRange("head", "digest", "piece")
    )
    equal = Window.partitionBy("head", "digest", "piece", "content")
    compared = materialise(
        dealt.select(
            "doc_id", "digest", "piece", survivor("doc_id").over(equal).alias("part_keep"), F.count("*").over(equal).alias("part_size")
        ),
        "compared_copies",
    )
    parts = compared.filter("piece IS NOT NULL").select("digest", "piece", "part_keep", "part_size").distinct()
    merged = parts.groupBy("digest").agg(survivor("part_keep").alias("keep"), F.sum("part_size").alias("size"))
    keep_id = F.coalesce("keep", "part_keep")
    return compared.join(F.broadcast(merged), "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", "part_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts, the latest identifier of which stays."""
    return find_exact_copies(documents(spark, folder), keep="largest")


#: One row per document with its group of equal texts.
EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
), g AS (
  SELECT doc_id, content, max(doc_id) OVER (PARTITION BY content) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM g
"""
