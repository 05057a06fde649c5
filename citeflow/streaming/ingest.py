"""Ingesting update files as their elements land, with restart after a stop.

Micro-batches only land: each writes its elements to a landing table
partitioned by file and batch id, so a replayed batch replaces itself.  When
everything available has landed, ``stage_landed`` takes the stems that gained
elements since it last ran and stages all landed files of each stem together,
so files that share a stem (``a.xml`` and ``a.xml.gz``) never replace one
another and a file that spans several batches is staged once, whole.

Files are judged over all of their landed elements and the listing's
closing-tag check; invalid ones are recorded as failed and stage nothing.  A
file found damaged only after an earlier run staged it is withdrawn: readers see
a stem's output only while its latest manifest entry says staged.  The stream's
checkpoint and the batch number in the manifest hold the progress, so stopping
and restarting neither loses nor repeats rows.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.functions import extract as X
from citeflow.plans import ingest
from citeflow.schema import ELEMENT_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from citeflow.session import is_missing_path
from citeflow.sources import tables
from citeflow.streaming.common import run_available, stream_dirs, stream_table

LANDING_SCHEMA = T.StructType(
    [f for f in ELEMENT_SCHEMA.fields if f.name != "file_name"]
    + [T.StructField("file_name", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def start_ingest_stream(
    spark: SparkSession,
    elements_stream: DataFrame,
    listing: DataFrame,
    base: str,
    checkpoint: str,
    already_staged: DataFrame | None = None,
    trigger: dict | None = None,
):
    """Land the stream's elements and stage their files under ``base/staged``.

    With the default trigger, files are staged once all that is available has
    landed.  A stream that keeps running only lands; call ``stage_landed`` as
    often as its files should appear.
    """
    landing = posixpath.join(base, "landing")

    def land(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("file_name", "record_no", "element", "xml", "file_modified_at")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name", "batch_id")
            .parquet(landing)
        )

    query = run_available(elements_stream.writeStream.foreachBatch(land), checkpoint, trigger)
    if not query.isActive:
        stage_landed(spark, listing, base, already_staged)
    return query


def stage_landed(spark: SparkSession, listing: DataFrame, base: str, already_staged: DataFrame | None = None) -> None:
    """Stage all landed files of every stem that gained elements since the last call."""
    manifest = posixpath.join(base, "manifest")
    landed = spark.read.schema(LANDING_SCHEMA).parquet(posixpath.join(base, "landing"))
    done = _last_staged_batch(spark, manifest)
    newest = landed.agg(F.max("batch_id")).first()[0]
    if newest is None or newest <= done:
        return
    stem = X.file_stem(F.col("file_name")).alias("stem")
    touched = landed.filter(F.col("batch_id") > done).select(stem).distinct()
    files = listing.select("*", stem).join(touched, "stem", "left_semi").drop("stem")
    ingest.run_ingest(
        spark, landed, files, posixpath.join(base, "staged"), manifest,
        already_staged=already_staged, resume=already_staged is not None, run_no=newest,
    )


def _last_staged_batch(spark: SparkSession, manifest: str) -> int:
    try:
        last = spark.read.parquet(manifest).agg(F.max("run_no")).first()[0]
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        last = None
    return -1 if last is None else last


def read_staged_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rows staged by the stream, of stems whose latest status is staged: a
    file found damaged after more of it landed is withdrawn."""
    path = posixpath.join(base, "staged")
    try:
        staged = tables.read_staged(spark, path).select(*RECORD_COLUMNS)
        visible = ingest.visible_stems(spark, posixpath.join(base, "manifest"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)
    return staged.join(visible, "source_file", "left_semi").select(*RECORD_COLUMNS)


def stream_ingest_new_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage pending valid update files from the streamed element table and
    return the rows staged."""
    base, checkpoint = stream_dirs(spark, "ingest_new_files")
    stream = stream_table(spark, folder, "citation_records", ELEMENT_SCHEMA)
    start_ingest_stream(spark, stream, tables.listing(spark, folder), base, checkpoint, already_staged=tables.staged(spark, folder))
    return read_staged_stream(spark, base)
