"""From raw documents to packed training sequences, stage by stage.

Every stage is written to the shared folder and read back, so each one starts
from a finished table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm import boilerplate, mixing, near_duplicates, packing, toxicity
from citeflow.llm.training import held_out
from citeflow.session import materialise


def distinct_rows(docs: DataFrame) -> DataFrame:
    """docs with full copies of a row left out. Only rows that share their doc_id are compared.

    The shared identifiers are stored first. As their size is then known, a
    short list goes to the rows, which needn't be shuffled.
    """
    counts = docs.groupBy(F.col("doc_id").alias("repeated")).agg(F.count("*").alias("n"))
    repeated = materialise(counts.filter("n > 1"), "repeated")
    same = docs["doc_id"].eqNullSafe(repeated["repeated"])
    return docs.join(repeated, same, "left_anti").unionByName(docs.join(repeated, same, "left_semi").distinct())


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go. It learns from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that a source repeats over its documents go."""
    return boilerplate.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id stays.

    Repeated rows count as one document. Documents without a doc_id all stay,
    since nothing tells which of them a group would keep.
    """
    groups = near_duplicates.near_duplicates(docs).groupBy(F.col("doc_id").alias("dropped"))
    # A doc_id of several texts stays if one of them is the first of its group.
    dropped = groups.agg(F.max("component_id").alias("first")).filter("first < dropped").select("dropped")
    dropped = materialise(dropped, "dropped")
    rows = distinct_rows(docs)
    return rows.join(dropped, rows["doc_id"] == dropped["dropped"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share of words.

    Rows are told apart by their whole content, as a doc_id may be missing or
    stand for several texts.
    """
    def content(table: DataFrame) -> Column:
        return F.struct(table["doc_id"], F.xxhash64(*(table[c] for c in docs.columns)).alias("hash"))

    mixed = mixing.mix(docs.select(content(docs).alias("doc_id"), "source", "text"))
    times = mixed.groupBy(F.col("doc_id").alias("content")).agg(F.sum("copies").cast("int").alias("times"))
    rows = distinct_rows(docs)
    copies = F.array_repeat(F.struct(*(rows[c] for c in docs.columns)), times["times"])
    return rows.join(times, content(rows) == times["content"]).select(F.explode(copies).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's words stand in training sequences of several lengths."""
    return packing.pack(packing.word_sizes(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
