"""Descriptor suggestion for update articles, learnt from reported papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import indexing_model as M
from citeflow.operators import ranking
from citeflow.plans import ingest
from citeflow.session import ensure_checkpoint_dir, materialise
from citeflow.sources import tables


def training_docs(staged: DataFrame) -> DataFrame:
    """Survivors of the report that carry descriptors, as (doc_id, tokens, labels).

    The ranking carries a hash of each row's text; the text itself is joined
    back once, for the rows that survive."""
    content = ["title", "abstract", "mesh"]
    staged = staged.withColumn("content", F.xxhash64(*content))
    kept = ranking.survivors(staged, ["content"]).select("pmid", "content")
    # Revisions with equal text are equal here, so any of them will do.
    texts = staged.select("pmid", "content", *content).join(kept, ["pmid", "content"], "left_semi")
    return texts.dropDuplicates(["pmid", "content"]).filter(F.size("mesh") > 0).select(
        F.col("pmid").alias("doc_id"),
        M.text_tokens(F.col("title"), F.col("abstract")).alias("tokens"),
        F.col("mesh").alias("labels"),
    )


def update_articles(elements: DataFrame, listing: DataFrame) -> DataFrame:
    """Extracted records of valid update files whose descriptors are known,
    keyed by (file_name, record_no) as ``doc_id``."""
    records = ingest.records_of_valid_files(elements, listing).filter(F.size("mesh") > 0)
    return records.select(
        F.struct("file_name", "record_no").alias("doc_id"),
        M.text_tokens(F.col("title"), F.col("abstract")).alias("tokens"),
        F.col("mesh").alias("labels"),
    )


def mesh_indexing_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn descriptor weights from reported papers and suggest five
    descriptors, best first, for every update article with known descriptors."""
    ensure_checkpoint_dir(spark)
    model = M.train(training_docs(tables.staged(spark, folder)))
    docs = materialise(update_articles(tables.elements(spark, folder), tables.listing(spark, folder)), "update_articles")
    suggested = M.suggest(model, docs)
    return suggested.select(F.col("doc_id.file_name").alias("file_name"), F.col("doc_id.record_no").alias("record_no"), "suggested")
