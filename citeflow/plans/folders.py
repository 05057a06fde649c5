"""Ingesting a folder of citation XML files, in batch or as a stream.

Files (``*.xml`` and ``*.xml.gz``) are listed without reading their contents.
Pending ones are read once each, checked as whole documents and cut into
articles, which are parsed like those of element tables.  A valid file's
records are staged in a folder of their own under the file's stem, so files
that share a stem stand side by side and a repeated file replaces only itself.
An invalid file stages nothing; the manifest names it as failed, with the
reason, and later runs retry it.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citeflow.plans import publish
from citeflow.plans.ingest import IngestRun, existing_stage, staged_stems, visible_stems
from citeflow.plans.report import publish_report
from citeflow.schema import RECORD_COLUMNS, RECORD_SCHEMA, STAGED_SCHEMA
from citeflow.session import is_missing_path, materialise
from citeflow.sources import sinks, tables, xml_files
from citeflow.streaming.common import run_available

log = logging.getLogger(__name__)


def ingest_folder(
    spark: SparkSession,
    input_folder: str,
    staged_path: str,
    manifest_path: str,
    resume: bool = True,
    run_no: int = 0,
    already_staged: DataFrame | None = None,
) -> IngestRun:
    """Stage the citation files of ``input_folder`` (plain or gzipped XML).

    With ``resume``, files of stems that are done are skipped: stems with rows
    in ``staged_path``, those that the manifest records as staged (a valid file
    without articles leaves no rows), and those of ``already_staged``, records
    that another folder or table holds.
    """
    sources = xml_files.list_sources(spark, input_folder)
    if resume:
        recorded = _or_none(lambda: visible_stems(spark, manifest_path).select(F.col("source_file").alias("stem")))
        for done in (existing_stage(spark, staged_path), already_staged):
            if done is not None:
                sources = sources.join(staged_stems(done), "stem", "left_anti")
        if recorded is not None:
            sources = sources.join(recorded, "stem", "left_anti")
    return _stage_sources(sources, staged_path, manifest_path, run_no)


def _stage_sources(sources: DataFrame, staged_path: str, manifest_path: str, run_no: int) -> IngestRun:
    """Read the listed files, stage the valid ones and record every file in the manifest."""
    # Files that land from here on are not part of this run.
    sources = materialise(sources.select("path", "file_name", "stem", "size_bytes"), "listed_files")
    parsed = materialise(xml_files.file_records(xml_files.read_files(sources)), "parsed_files")
    whole = F.col("outcome") == xml_files.WHOLE
    status = sources.join(parsed.filter("outcome IS NOT NULL").select("path", "outcome"), "path")
    articles = parsed.filter("outcome IS NULL").join(status.filter(whole).select("path"), "path", "left_semi")
    records = articles.filter("pmid IS NOT NULL")
    sinks.write_staged(records, staged_path, by_file=True)
    # The manifest comes last: what it names is staged.
    status.select(
        "file_name",
        "stem",
        F.when(whole, F.lit("staged")).otherwise(F.lit("failed")).alias("status"),
        F.when(~whole, F.col("outcome")).alias("reason"),
        F.lit(run_no).cast("bigint").alias("run_no"),
        F.current_timestamp().alias("run_at"),
    ).write.mode("append").parquet(manifest_path)
    rows, rejected = articles.agg(F.count("pmid"), F.count_if(F.col("pmid").isNull())).first()
    failed = status.filter(~whole).select("file_name", F.col("outcome").alias("reason"))
    run = IngestRun(staged_path, manifest_path, rows, rejected, failed.count(), failed)
    log.info("folder ingest: %d rows staged, %d rejected, %d files failed", rows, rejected, run.failed_files)
    return run


def start_folder_stream(
    spark: SparkSession,
    input_folder: str,
    staged_path: str,
    manifest_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    already_staged: DataFrame | None = None,
    files_per_batch: int | None = None,
    after_batch=None,
):
    """Stage citation files as they land in ``input_folder``.

    Spark's file source names each file to exactly one micro-batch and remembers
    it in the checkpoint, so a restart resumes with the files that landed since.
    A batch stages its files like a folder ingest run; a batch that is repeated
    after a stop replaces its own output.  Failed files go to the manifest and
    don't stop the stream.

    Files of a stem in ``already_staged`` when the stream first starts are
    skipped for good; that list is kept beside the checkpoint.  ``after_batch``
    is called with the batch's number once its files are staged.
    """
    skipped = None
    if already_staged is not None:
        kept = checkpoint.rstrip("/") + "-skipped"
        skipped = _or_none(lambda: spark.read.parquet(kept))
        if skipped is None:
            staged_stems(already_staged).write.mode("overwrite").parquet(kept)
            skipped = spark.read.parquet(kept)

    def process(batch: DataFrame, batch_id: int) -> None:
        done = _or_none(lambda: spark.read.parquet(manifest_path).filter(F.col("run_no") == batch_id))
        if done is None or done.isEmpty():
            sources = batch if skipped is None else batch.join(skipped, "stem", "left_anti")
            _stage_sources(sources, staged_path, manifest_path, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    landed = xml_files.stream_files(spark, input_folder, files_per_batch)
    return run_available(landed.writeStream.foreachBatch(process), checkpoint, trigger)


def start_live_report(
    spark: SparkSession,
    input_folder: str,
    base: str,
    archive: DataFrame,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
):
    """Keep a published report current while citation files land in ``input_folder``.

    The report under ``base``/report starts with the records of ``archive``.
    Each batch of files is staged (``start_folder_stream``) and then merged into
    the report.  A batch that was staged but not merged before a stop is merged
    at the restart; merging twice changes nothing.
    """
    staged_path, manifest_path, table = f"{base}/staged", f"{base}/manifest", f"{base}/report"
    if publish.current_version(spark, table) is None:
        publish.publish_initial(spark, archive, table)

    def merge(batch_id: int) -> None:
        files = spark.read.parquet(manifest_path).filter((F.col("run_no") == batch_id) & (F.col("status") == "staged"))
        schema = StructType([*STAGED_SCHEMA.fields, StructField("file_name", StringType())])
        staged = _or_none(lambda: spark.read.schema(schema).parquet(staged_path))
        if staged is not None:
            publish.merge_report(spark, table, staged.join(files.select("file_name"), "file_name", "left_semi"))

    return start_folder_stream(
        spark, input_folder, staged_path, manifest_path, f"{base}/checkpoint", trigger,
        already_staged=archive, files_per_batch=files_per_batch, after_batch=merge,
    )


def read_folder_stage(spark: SparkSession, staged_path: str) -> DataFrame:
    """The records staged under ``staged_path``; none if nothing was ever staged there."""
    staged = _or_none(lambda: tables.read_staged(spark, staged_path).select(*RECORD_COLUMNS))
    return spark.createDataFrame([], RECORD_SCHEMA) if staged is None else staged


def reconcile_folder(spark: SparkSession, input_folder: str, staged: DataFrame) -> dict[str, int]:
    """How many input stems have no staged rows, and how many staged stems no input file."""
    listing = xml_files.list_sources(spark, input_folder).select("stem").distinct()
    present = staged_stems(staged)
    return {
        "missing_stems": listing.join(present, "stem", "left_anti").count(),
        "extra_stems": present.join(listing, "stem", "left_anti").count(),
    }


def run_folder_to_report(spark: SparkSession, input_folder: str, staged_path: str, report_path: str, manifest_path: str) -> dict:
    """The whole job from files: stage pending files, reconcile input and
    staged stems, and replace the published report over everything staged."""
    run = ingest_folder(spark, input_folder, staged_path, manifest_path)
    staged = tables.read_staged(spark, staged_path)
    counts = publish_report(staged, report_path)
    stems = reconcile_folder(spark, input_folder, staged)
    log.info("folder to report: steps %s; %s", counts, stems)
    return {"run": run, "steps": counts} | stems


def _or_none(read) -> DataFrame | None:
    """What ``read`` returns, or None where nothing was ever written."""
    try:
        return read()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def verify_downloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every downloaded citation file with whether it matches its checksum sidecar."""
    return xml_files.check_sums(spark.read.parquet(tables.table_path(folder, "landed_files")))


VERIFY_DOWNLOADS_SQL = """
WITH sidecars AS (
  SELECT regexp_replace(file_name, '\\.md5$', '') AS file_name, decode(content) AS text FROM landed_files WHERE ends_with(file_name, '.md5')
)
SELECT f.file_name, octet_length(f.content)::BIGINT AS size_bytes,
       CASE WHEN s.file_name IS NULL THEN 'unchecked'
            WHEN contains(text, '=') AND lower(trim(split_part(text, '=', -1), E' \\t\\r\\n')) = md5(f.content) THEN 'ok'
            ELSE 'differs' END AS status
FROM landed_files f LEFT JOIN sidecars s USING (file_name)
WHERE ends_with(f.file_name, '.xml') OR ends_with(f.file_name, '.xml.gz')
"""
