"""Ingesting citation files: inventory, validation, staging and resume.

The input folder is described by its listing (``file_name``, ``size_bytes``,
``modified_at``, ``tail_text``) and its article elements.  A *citation file*
is a name ending in ``.xml`` or ``.xml.gz``; its *stem* is the name up to the
first dot, which also names its staged output.  A file is *valid* when its
text ends with the closing ``</PubmedArticleSet>`` tag and every article
element in it is well-formed; invalid files stage nothing.

Staging is idempotent: each stem's output is replaced as a whole (dynamic
partition overwrite), and resume skips every stem that already has output, so
a rerun after a stop stages exactly what is still missing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeflow.functions import extract as X
from citeflow.operators import ranking
from citeflow.plans.report import publish_report
from citeflow.schema import RECORD_COLUMNS, RECORD_SCHEMA
from citeflow.session import ensure_checkpoint_dir, is_missing_path, materialise, work_path
from citeflow.sources import elements as E
from citeflow.sources import sinks, tables, xml_files

log = logging.getLogger(__name__)

CLOSING_TAG = "</PubmedArticleSet>"

REASON_EMPTY = xml_files.EMPTY
REASON_CUT_SHORT = xml_files.CUT_SHORT
REASON_MALFORMED = xml_files.MALFORMED


def is_citation_file(name) -> F.Column:
    """Names ending in ``.xml`` or ``.xml.gz`` (case-sensitive)."""
    return name.endswith(".xml") | name.endswith(".xml.gz")


def citation_files(listing: DataFrame) -> DataFrame:
    """Citation files of a listing with their stem and compression."""
    name = F.col("file_name")
    files = listing.filter(is_citation_file(name))
    return files.select(
        "file_name",
        X.file_stem(name).alias("stem"),
        name.endswith(".gz").alias("compressed"),
        "size_bytes",
        "modified_at",
        "tail_text",
    )


def file_inventory(listing: DataFrame) -> DataFrame:
    return citation_files(listing).select("file_name", "stem", "compressed", "size_bytes", "modified_at")


def staged_stems(staged: DataFrame) -> DataFrame:
    return staged.select(F.col("source_file").alias("stem")).distinct()


def pending_sources(listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Citation files whose stem has no staged output (by name only)."""
    files = citation_files(listing)
    return files.join(staged_stems(staged), "stem", "left_anti").select("file_name", "stem")


def reconcile_sources(listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Every stem seen in the input or in the staged output, with where it was
    seen and its staged row count, so a missing output cannot hide behind an
    extra one."""
    source = citation_files(listing).select("stem").distinct().withColumn("in_source", F.lit(True))
    counts = staged.groupBy(F.col("source_file").alias("stem")).agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = source.join(counts, "stem", "full_outer")
    return joined.select(
        "stem",
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"),
        F.col("staged_rows").isNotNull().alias("in_staged"),
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
    )


def stale_staged_sources(listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged stems whose input file changed after the stem was last staged."""
    latest_staged = staged.groupBy(F.col("source_file").alias("stem")).agg(F.max("staged_at").alias("staged_at"))
    latest_file = citation_files(listing).groupBy("stem").agg(F.max("modified_at").alias("modified_at"))
    joined = latest_staged.join(latest_file, "stem")
    return joined.filter(F.col("modified_at") > F.col("staged_at")).select("stem", "staged_at", "modified_at")


def _tail_closed(tail) -> F.Column:
    trimmed = F.regexp_replace(tail, r"(?U)\s+$", "")
    return trimmed.endswith(CLOSING_TAG)


def element_health(elements: DataFrame) -> DataFrame:
    """Per file: damaged article elements and damaged elements of any kind."""
    kinds = E.element_kinds(elements)
    bad = ~F.col("well_formed")
    return kinds.groupBy("file_name").agg(
        F.count_if(bad & (F.col("element") == E.ARTICLE)).alias("bad_articles"),
        F.count_if(bad).alias("bad_records"),
    )


def file_status(listing: DataFrame, elements: DataFrame, health: DataFrame | None = None) -> DataFrame:
    """Every citation file with its validity and, when it fails, the reason.

    ``health`` (per file ``bad_articles`` and ``bad_records``) may be given when
    the caller already parsed the elements; otherwise it is computed."""
    files = citation_files(listing)
    health = element_health(elements) if health is None else health
    joined = files.join(health, "file_name", "left")
    bad_records = F.coalesce(F.col("bad_records"), F.lit(0)).cast("bigint")
    bad_articles = F.coalesce(F.col("bad_articles"), F.lit(0))
    closed = _tail_closed(F.col("tail_text"))
    reason = (
        F.when(F.col("size_bytes") == 0, F.lit(REASON_EMPTY))
        .when(~closed, F.lit(REASON_CUT_SHORT))
        .when(bad_records > 0, F.lit(REASON_MALFORMED))
    )
    return joined.select(
        "file_name",
        "stem",
        "modified_at",
        (closed & (bad_articles == 0)).alias("valid"),
        reason.alias("reason"),
        bad_records.alias("bad_records"),
        F.col("bad_records").isNotNull().alias("has_elements"),
    )


def failed_files(listing: DataFrame, elements: DataFrame) -> DataFrame:
    """Citation files that cannot be staged, with the reason and the number of
    damaged elements."""
    status = file_status(listing, elements)
    return status.filter(F.col("reason").isNotNull()).select("file_name", "reason", "bad_records")


def file_health(parsed: DataFrame, elements: DataFrame) -> DataFrame:
    """Per file: damaged articles and damaged elements of any kind.

    Article health comes from ``parsed`` (articles parsed once, damaged ones
    kept and flagged); only the non-article elements get the cheap
    well-formedness probe."""
    others = E.element_kinds(elements.filter(F.col("element") != E.ARTICLE))
    checks = parsed.select("file_name", "well_formed", F.lit(True).alias("is_article")).unionByName(
        others.select("file_name", "well_formed", F.lit(False).alias("is_article"))
    )
    return checks.groupBy("file_name").agg(
        F.count_if(~F.col("well_formed") & F.col("is_article")).alias("bad_articles"),
        F.count_if(~F.col("well_formed")).alias("bad_records"),
    )


def records_of_valid_files(elements: DataFrame, listing: DataFrame, only_stems_not_in: DataFrame | None = None) -> DataFrame:
    """Citation records of every valid file (optionally only of pending stems),
    keeping ``file_name`` and ``record_no``.

    Articles are parsed once, into the shared folder; the per-file validity
    table has one row per file, and joining it is a semi-join that adaptive
    execution broadcasts when its measured size is small, so the records are
    never shuffled by file.
    """
    parsed = materialise(E.extracted_articles(elements, keep_damaged=True), "parsed_articles")
    status = file_status(listing, elements, health=file_health(parsed, elements)).filter(F.col("valid"))
    if only_stems_not_in is not None:
        status = status.join(staged_stems(only_stems_not_in), "stem", "left_anti")
    records = parsed.filter(F.col("well_formed") & F.col("pmid").isNotNull()).drop("well_formed")
    return records.join(status.select("file_name"), "file_name", "left_semi")


def full_ingest(elements: DataFrame, listing: DataFrame) -> DataFrame:
    """Records of every valid citation file, staged before or not."""
    return records_of_valid_files(elements, listing).select(*RECORD_COLUMNS)


def resume_ingest(elements: DataFrame, listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Records of the valid citation files whose stem has no staged output."""
    return records_of_valid_files(elements, listing, only_stems_not_in=staged).select(*RECORD_COLUMNS)


@dataclass
class IngestRun:
    """What one ingest run did."""

    staged_path: str
    manifest_path: str
    staged_rows: int = 0
    rejected_records: int = 0
    failed_files: int = 0
    #: file_name and reason of every file that failed; a later run retries them.
    failed: DataFrame | None = None


def run_ingest(
    spark: SparkSession,
    elements: DataFrame,
    listing: DataFrame,
    staged_path: str,
    manifest_path: str,
    already_staged: DataFrame | None = None,
    resume: bool = True,
    run_no: int = 0,
) -> IngestRun:
    """Stage valid files under ``staged_path`` and record the run.

    With ``resume`` only stems that have no output yet (in ``already_staged``,
    or in ``staged_path`` itself) are read.  Each valid file becomes its own
    output partition named by stem; damaged or cut-short files stage nothing
    and are written to the manifest as failed, so a later run retries them.
    Rejected articles (no integer PMID) are counted.  ``run_no`` orders
    manifest entries of successive runs: a stem's latest entry is its status.
    """
    ensure_checkpoint_dir(spark)
    run = IngestRun(staged_path=staged_path, manifest_path=manifest_path)
    done = already_staged
    if resume and done is None:
        done = existing_stage(spark, staged_path)
    files = citation_files(listing)
    if resume and done is not None:
        files = files.join(staged_stems(done), "stem", "left_anti")
    candidates = elements.join(files.select("file_name"), "file_name", "left_semi")

    # One full parse of every candidate article, kept (damaged ones flagged)
    # and checkpointed; only non-article elements get the cheap probe.
    parsed = E.extracted_articles(candidates, keep_damaged=True).checkpoint()
    status = file_status(listing, elements, health=file_health(parsed, candidates)).join(files.select("file_name"), "file_name", "left_semi")
    status = status.checkpoint()
    valid_names = status.filter(F.col("valid")).select("file_name")

    articles = parsed.filter(F.col("well_formed")).join(valid_names, "file_name", "left_semi")
    rejected = articles.filter(F.col("pmid").isNull())
    records = articles.filter(F.col("pmid").isNotNull())
    observed = Observation("staged")
    sinks.write_staged(records, staged_path, observed=observed)
    run.staged_rows = int(observed.get.get("rows", 0))
    run.rejected_records = rejected.count()

    # A listed file none of whose elements are in the table yet is not done.
    outcome = F.when(~F.col("valid"), "failed").when(F.col("has_elements"), "staged").otherwise("no_elements")
    manifest = status.select(
        "file_name",
        "stem",
        outcome.alias("status"),
        "reason",
        "bad_records",
        F.lit(run_no).cast("bigint").alias("run_no"),
        F.current_timestamp().alias("run_at"),
    )
    manifest.write.mode("append").parquet(manifest_path)
    run.failed = status.filter(~F.col("valid")).select("file_name", "reason")
    run.failed_files = run.failed.count()
    log.info("ingest: %d rows staged, %d rejected, %d files failed", run.staged_rows, run.rejected_records, run.failed_files)
    return run


def visible_stems(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Stems whose latest manifest entry says they are staged."""
    manifest = spark.read.parquet(manifest_path)
    latest = manifest.groupBy("stem").agg(F.max(F.struct("run_no", "run_at", "status")).alias("m"))
    return latest.filter(F.col("m.status") == "staged").select(F.col("stem").alias("source_file"))


def existing_stage(spark: SparkSession, staged_path: str) -> DataFrame | None:
    try:
        return tables.read_staged(spark, staged_path).select("source_file")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def file_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Citation files of the input listing with stem, compression and size."""
    return file_inventory(tables.listing(spark, folder))


def pending_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Citation files whose stem has no staged output yet."""
    return pending_sources(tables.listing(spark, folder), tables.staged(spark, folder))


def reconcile_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Input and staged stems reconciled by name."""
    return reconcile_sources(tables.listing(spark, folder), tables.staged(spark, folder))


def stale_staged_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged stems whose input file changed after staging."""
    return stale_staged_sources(tables.listing(spark, folder), tables.staged(spark, folder))


def failed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed files, quarantined: staging skips every one of them."""
    return failed_files(tables.listing(spark, folder), tables.elements(spark, folder))


def full_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every valid update file into a fresh staged folder (one output per
    stem, failed files in the manifest) and return the staged rows."""
    staged_path = work_path(spark, "full_ingest", unique=True)
    run = run_ingest(
        spark,
        tables.elements(spark, folder),
        tables.listing(spark, folder),
        staged_path + "/staged",
        staged_path + "/manifest",
        resume=False,
    )
    return _read_run(spark, run)


def resume_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only files whose stem has no staged output and return what this
    run staged."""
    staged_path = work_path(spark, "resume_ingest", unique=True)
    run = run_ingest(
        spark,
        tables.elements(spark, folder),
        tables.listing(spark, folder),
        staged_path + "/staged",
        staged_path + "/manifest",
        already_staged=tables.staged(spark, folder),
    )
    return _read_run(spark, run)


def _read_run(spark: SparkSession, run: IngestRun) -> DataFrame:
    if run.staged_rows == 0:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return tables.read_staged(spark, run.staged_path).select(*RECORD_COLUMNS)


def archive_to_report(spark: SparkSession, folder: str, staged_path: str, report_path: str, manifest_path: str) -> dict:
    """Stage every pending valid update file, then publish the completeness
    report over all staged records (the existing ones plus this run's)."""
    existing = tables.staged(spark, folder)
    run = run_ingest(
        spark,
        tables.elements(spark, folder),
        tables.listing(spark, folder),
        staged_path,
        manifest_path,
        already_staged=existing,
    )
    everything = existing
    if run.staged_rows:
        everything = existing.unionByName(tables.read_staged(spark, staged_path))
    reconciliation = reconcile_sources(tables.listing(spark, folder), everything)
    missing = reconciliation.filter(F.col("in_source") & ~F.col("in_staged")).count()
    counts = publish_report(everything, report_path)
    log.info("archive to report: %s staged, %d stems still missing, steps %s", run.staged_rows, missing, counts)
    return {"run": run, "missing_stems": missing, "steps": counts}


def archive_to_report_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "archive_to_report", unique=True)
    archive_to_report(spark, folder, base + "/staged", base + "/report", base + "/manifest")
    return spark.read.parquet(base + "/report")


def due_stems(listing: DataFrame, staged: DataFrame) -> DataFrame:
    """Stems whose input is new or changed after they were last staged, as ``stem``."""
    last = staged.groupBy(F.col("source_file").alias("stem")).agg(F.max("staged_at").alias("staged_at"))
    newest = citation_files(listing).groupBy("stem").agg(F.max("modified_at").alias("modified_at"))
    return newest.join(last, "stem", "left").filter("staged_at IS NULL OR modified_at > staged_at").select("stem")


def refresh_staged(elements: DataFrame, listing: DataFrame, staged_path: str) -> DataFrame:
    """Bring a staged folder in line with changed and new input files.

    A due stem is restaged if all of its files are valid and have elements at
    hand: its new records replace all earlier ones, even when there are none.
    Every other stem keeps its rows.  Returns one row per file of a due stem:
    ``file_name``, ``stem``, ``restaged`` and ``reason`` (why the file could not
    be used; NULL if another one of its stem holds it back).
    """
    spark = elements.sparkSession
    due = due_stems(listing, tables.read_staged(spark, staged_path))
    files = materialise(listing.join(citation_files(listing).join(due, "stem", "left_semi").select("file_name"), "file_name", "left_semi"), "due_files")
    found = elements.join(files.select("file_name"), "file_name", "left_semi")
    parsed = materialise(E.extracted_articles(found, keep_damaged=True), "parsed_articles")
    status = file_status(files, found, health=file_health(parsed, found))
    usable = F.col("valid") & F.col("has_elements")
    reason = F.when(usable, F.lit(None)).when(F.col("valid"), "no_elements").otherwise(F.coalesce("reason", F.lit(REASON_MALFORMED)))
    stems = status.groupBy("stem").agg(F.every(usable).alias("restaged"))
    outcome = materialise(status.join(stems, "stem").select("file_name", "stem", "restaged", reason.alias("reason")), "refreshed_files")

    ready = outcome.filter("restaged").select(F.col("stem").alias("source_file")).distinct()
    records = parsed.filter("pmid IS NOT NULL").select(*RECORD_COLUMNS).join(ready, "source_file", "left_semi")
    emptied = ready.join(records.select("source_file"), "source_file", "left_anti")
    sinks.write_staged(records.unionByName(emptied, allowMissingColumns=True), staged_path)
    return outcome


def refresh_archive(elements: DataFrame, listing: DataFrame, staged_path: str, report_path: str, manifest_path: str) -> dict[str, int]:
    """Refresh the staged folder, record each due file in the manifest, and replace the published report."""
    outcome = refresh_staged(elements, listing, staged_path)
    outcome.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(manifest_path)
    held_back = outcome.filter("NOT restaged").select("stem").distinct().count()
    log.info("refresh: %d due stems could not be restaged; the manifest names them", held_back)
    return publish_report(tables.read_staged(elements.sparkSession, staged_path), report_path)


def refresh_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the archive's staged records and return the report published from it."""
    base = work_path(spark, "refresh_archive", unique=True)
    sinks.write_staged(tables.staged(spark, folder), base + "/staged", staged_at=F.col("staged_at"))
    refresh_archive(tables.elements(spark, folder), tables.listing(spark, folder), base + "/staged", base + "/report", base + "/manifest")
    return spark.read.parquet(base + "/report")


def latest_deletions(elements: DataFrame, listing: DataFrame) -> DataFrame:
    """``pmid`` and ``notice``: the greatest stem of a valid file whose deletion notices name the paper."""
    valid = file_status(listing, elements).filter("valid").select("file_name", F.col("stem").alias("notice"))
    return E.deletion_notices(elements).join(valid, "file_name").groupBy("pmid").agg(F.max("notice").alias("notice"))


def apply_deletions(records: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records that stay, and those removed with the stem of their ``notice``.

    A notice removes the paper's records up to its own stem, compared as text;
    later ones stay, so a paper can return."""
    judged = records.join(deletions, "pmid", "left")
    removed = F.coalesce(F.col("source_file") <= F.col("notice"), F.lit(False))
    return judged.filter(~removed).select(*records.columns), judged.filter(removed).select(*records.columns, "notice")


def apply_deletions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage what is pending, take deleted papers out of the archive, and return the report over the rest."""
    elements, listing, staged = tables.elements(spark, folder), tables.listing(spark, folder), tables.staged(spark, folder)
    base = work_path(spark, "apply_deletions", unique=True)
    everything = staged.select(*RECORD_COLUMNS).unionByName(resume_ingest(elements, listing, staged))
    kept, removed = apply_deletions(everything, materialise(latest_deletions(elements, listing), "deletions"))
    sinks.write_staged(kept, base + "/staged")
    sinks.write_parquet(removed, base + "/removed")
    publish_report(tables.read_staged(spark, base + "/staged"), base + "/report")
    return spark.read.parquet(base + "/report")


def updated_report(staged: DataFrame, new_records: DataFrame) -> DataFrame:
    """The report over staged records plus newly extracted ones (lazy)."""
    new = new_records.select(*RECORD_COLUMNS).withColumn("staged_at", F.current_timestamp())
    return ranking.completeness_report(staged.unionByName(new))


_CITATION_FILES_SQL = """
citation_files AS (
  SELECT file_name, split_part(file_name, '.', 1) AS stem, ends_with(file_name, '.gz') AS compressed,
         size_bytes, modified_at, tail_text
  FROM source_files
  WHERE ends_with(file_name, '.xml') OR ends_with(file_name, '.xml.gz'))"""

FILE_INVENTORY_SQL = f"""
WITH {_CITATION_FILES_SQL}
SELECT file_name, stem, compressed, size_bytes, modified_at FROM citation_files
"""

PENDING_SOURCES_SQL = f"""
WITH {_CITATION_FILES_SQL}
SELECT file_name, stem FROM citation_files
WHERE stem NOT IN (SELECT source_file FROM staged_citations WHERE source_file IS NOT NULL)
"""

RECONCILE_SOURCES_SQL = f"""
WITH {_CITATION_FILES_SQL},
src AS (SELECT DISTINCT stem FROM citation_files),
stg AS (SELECT source_file AS stem, count(*) AS n FROM staged_citations GROUP BY 1)
SELECT coalesce(src.stem, stg.stem) AS stem, src.stem IS NOT NULL AS in_source,
       stg.stem IS NOT NULL AS in_staged, coalesce(stg.n, 0) AS staged_rows
FROM src FULL OUTER JOIN stg ON src.stem = stg.stem
"""

STALE_STAGED_SOURCES_SQL = f"""
WITH {_CITATION_FILES_SQL},
stg AS (SELECT source_file AS stem, max(staged_at) AS staged_at FROM staged_citations GROUP BY 1),
src AS (SELECT stem, max(modified_at) AS modified_at FROM citation_files GROUP BY 1)
SELECT stg.stem, stg.staged_at, src.modified_at FROM stg JOIN src USING (stem)
WHERE src.modified_at > stg.staged_at
"""
