"""Maintaining each paper's latest revision while staged records stream in.

The state is a streaming aggregate keyed by pmid whose value is the greatest
rank struct seen so far (the same ranking as the batch report), so a late row
with an older date can never displace a newer one, and the result does not
depend on how rows are split into batches.  Spark keeps that state in its
state store and checkpoints it; each micro-batch emits only the pmids whose
latest revision changed (update mode) to an idempotent batch log.  Reading the
maintained table merges the log on read: the greatest struct per pmid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import ranking
from citeflow.schema import STAGED_SCHEMA
from citeflow.streaming.common import batch_log_writer, run_available, stream_dirs, stream_table


def latest_revision_updates(staged_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the top-ranked row per pmid so far."""
    ranked = ranking.ranked_rows(staged_stream)
    top = ranked.groupBy("pmid").agg(F.max(ranking.rank_struct()).alias("top"))
    return top.select("pmid", "top")


def start_latest_revision(staged_stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Start maintaining latest revisions into ``output``."""
    writer = latest_revision_updates(staged_stream).writeStream.outputMode("update").foreachBatch(batch_log_writer(output))
    return run_available(writer, checkpoint, trigger)


def read_latest_revision(spark: SparkSession, output: str) -> DataFrame:
    """The maintained table: one row per pmid with its latest revision."""
    log = spark.read.parquet(output)
    best = log.groupBy("pmid").agg(F.max("top").alias("top"))
    return best.select("pmid", "top.doi", "top.date_revised", "top.source_file")


def stream_latest_revision_job(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = stream_dirs(spark, "latest_revision")
    stream = stream_table(spark, folder, "staged_citations", STAGED_SCHEMA)
    start_latest_revision(stream, output, checkpoint)
    return read_latest_revision(spark, output)
