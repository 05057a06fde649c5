"""Publishing the report and exporting records: Parquet, JDBC and merges.

Connection settings (URL, table, user, password, driver) always come from the
caller; nothing here names a host or a credential.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import ranking
from citeflow.plans import ingest, report
from citeflow.plans.report import publish_report
from citeflow.schema import FLAT_EXPORT_COLUMNS, RECORD_COLUMNS, REPORT_COLUMNS
from citeflow.session import ensure_checkpoint_dir, folder_key, is_missing_path, materialise, work_path
from citeflow.sources import database, sinks, tables

log = logging.getLogger(__name__)


def flat_export(records: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """The ten-column export row: lists joined by one space, NULL text as '',
    and the publication year as an integer (0 when absent or not a number)
    in both ``pub_year`` and ``year``.  Columns of ``keep`` come along unchanged."""
    def joined(c):
        return F.coalesce(F.array_join(F.col(c), " "), F.lit(""))

    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    year = F.coalesce(F.col("year").try_cast("int"), F.lit(0))
    return records.select(
        "pmid",
        text("journal_issn").alias("journal_issn"),
        joined("grants").alias("grants"),
        joined("chemical").alias("chemical"),
        year.alias("pub_year"),
        year.alias("year"),
        joined("mesh").alias("mesh"),
        text("doi").alias("doi"),
        text("abstract").alias("abstract"),
        text("title").alias("title"),
        *keep,
    ).select(*FLAT_EXPORT_COLUMNS, *keep)


FLAT_EXPORT_SQL = """
SELECT pmid, coalesce(journal_issn, '') AS journal_issn,
       coalesce(array_to_string(grants, ' '), '') AS grants,
       coalesce(array_to_string(chemical, ' '), '') AS chemical,
       coalesce(TRY_CAST(year AS INTEGER), 0) AS pub_year,
       coalesce(TRY_CAST(year AS INTEGER), 0) AS year,
       coalesce(array_to_string(mesh, ' '), '') AS mesh,
       coalesce(doi, '') AS doi, coalesce(abstract, '') AS abstract, coalesce(title, '') AS title
FROM staged_citations
"""


def flat_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows as ten-column export rows."""
    return flat_export(tables.staged(spark, folder))


def publish_report_parquet(staged: DataFrame, target: str, max_files: int = 5) -> dict[str, int]:
    """Replace the Parquet folder ``target`` with the report, in at most
    ``max_files`` files; returns the row counts of every step."""
    return publish_report(staged, target, max_files=max_files)


def publish_report_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report to Parquet (at most five files) and return it. Reports
    published earlier stay readable."""
    target = work_path(spark, "published", "completeness_report_parquet", folder_key(folder), unique=True)
    publish_report_parquet(tables.staged(spark, folder), target)
    return spark.read.parquet(target)


def publish_report_jdbc(staged: DataFrame, url: str, table: str, properties: dict, writers: int = 10) -> None:
    """Replace the contents of a database table with the report (the table is
    created when missing)."""
    sinks.write_jdbc(ranking.completeness_report(staged), url, table, properties, mode="overwrite", writers=writers)


def write_report_create_only(staged: DataFrame, url: str, table: str, properties: dict) -> None:
    """Write the report to a table that must not exist yet; when it does, the
    write fails and the table keeps its rows."""
    sinks.write_jdbc(ranking.completeness_report(staged), url, table, properties, mode="errorifexists")


def append_flat_export(staged: DataFrame, url: str, table: str, properties: dict, batchsize: int = 1000) -> None:
    """Append flat export rows of staged records to an existing table, in
    batches, keeping the rows already there."""
    sinks.write_jdbc(flat_export(staged), url, table, properties, mode="append", batchsize=batchsize)


def publish_release(staged: DataFrame, url: str, report_table: str, record_table: str, properties: dict) -> None:
    """Replace the report and the full records behind it as one release.

    ``record_table`` gets, per reported paper, the staged row that the report
    keeps, in the form of ``flat_export``.  Both tables come from one stored
    result, so they name the same papers.  Rows tied in the whole ranking are
    told apart by their record, the greatest winning.
    """
    flat = flat_export(staged.select("*", F.struct(*staged.columns).alias("row")), keep=["row"])
    record = F.struct("journal_issn", "grants", "chemical", "year", "mesh", "abstract", "title")
    rows = flat.select("row.*", record.alias("record"))
    kept = materialise(ranking.survivors(rows, ["record"]), "release")
    contents = {report_table: kept.select(*REPORT_COLUMNS), record_table: kept.select("pmid", "record.*")}
    database.replace_tables(staged.sparkSession, contents, url, properties)


# Both tables of a release, joined.
RELEASE_SQL = f"""
WITH flat AS (
  SELECT *, {{'journal_issn': coalesce(journal_issn, ''), 'grants': coalesce(array_to_string(grants, ' '), ''),
             'chemical': coalesce(array_to_string(chemical, ' '), ''), 'year_number': coalesce(TRY_CAST(year AS INTEGER), 0),
             'mesh': coalesce(array_to_string(mesh, ' '), ''), 'abstract': coalesce(abstract, ''), 'title': coalesce(title, '')}} AS record
  FROM staged_citations
), {report.RANKED_SQL.replace("FROM staged_citations", ", record FROM flat")},
by_doi AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {report.RANK_ORDER}, record DESC) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {report.RANK_ORDER}, record DESC) = 1)
SELECT pmid, doi, has_abstract, has_title, has_mesh, has_year, unnest(record) FROM by_pmid WHERE doi <> ''
"""


def load_sources_once(staged: DataFrame, url: str, table: str, properties: dict) -> int:
    """Append the flat export of staged records source by source, each exactly
    once however often the job or a part of it runs; returns how many were new.
    The table keeps each row's ``source_file``."""
    return database.append_sources_once(flat_export(staged, keep=["source_file"]), url, table, properties)


def migrate_text_lists(legacy: DataFrame, staged_path: str) -> DataFrame:
    """Write staged records whose lists are stored as text into a staged folder
    of the present schema, keeping their staging times, and return it."""
    sinks.write_staged(tables.with_lists(legacy), staged_path, staged_at=F.col("staged_at"))
    return tables.read_staged(legacy.sparkSession, staged_path)


def stage_records(records: DataFrame, staged_path: str) -> DataFrame:
    """Write records into a staged folder partitioned by stem, replacing only
    the stems written, and return the row count per stem afterwards."""
    sinks.write_staged(records, staged_path)
    staged = tables.read_staged(records.sparkSession, staged_path)
    return staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


# Incremental merge of the published report.

_VERSION_LOG = "_versions"


def _versions_path(table_path: str) -> str:
    return posixpath.join(table_path, "versions")


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the table's current version: the latest entry of its
    append-only version log."""
    log_path = posixpath.join(table_path, _VERSION_LOG)
    try:
        latest = spark.read.parquet(log_path).orderBy(F.desc("seq"), F.desc("version")).limit(1).collect()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    return latest[0].version if latest else None


def _set_current(spark: SparkSession, table_path: str, version_path: str) -> None:
    """Make ``version_path`` current by appending it to the version log.

    Appending commits atomically and removes nothing, so a reader always finds
    a complete current version, before or after the switch."""
    log_path = posixpath.join(table_path, _VERSION_LOG)
    entry = spark.createDataFrame([(version_path,)], "version string").select(
        "version", F.current_timestamp().alias("created_at"), F.lit(uuid.uuid1().time).cast("bigint").alias("seq")
    )
    entry.coalesce(1).write.mode("append").parquet(log_path)


def _version_paths(version: str) -> tuple[str, str]:
    return posixpath.join(version, "report"), posixpath.join(version, "doi_winners")


def publish_initial(spark: SparkSession, staged: DataFrame, table_path: str) -> str:
    """Publish the report as the first version of a versioned table.

    Beside the report rows, the version keeps the report's first step: the
    winning row of every lower-cased DOI (one row per DOI).  That state is what
    lets a later merge recompute only what new records touch."""
    ranked = ranking.ranked_rows(staged)
    version = posixpath.join(_versions_path(table_path), "v-" + uuid.uuid4().hex)
    report_path, winners_path = _version_paths(version)
    sinks.write_parquet(ranking.dedup_by_doi(ranked), winners_path)
    # The report's first step is exactly the stored winners: finish from them.
    winners = spark.read.parquet(winners_path)
    report = ranking.require_doi(ranking.latest_revision(winners)).select(*REPORT_COLUMNS)
    sinks.write_parquet(report, report_path)
    _set_current(spark, table_path, version)
    return version


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no published report under {table_path}")
    return spark.read.parquet(_version_paths(version)[0])


@dataclass
class ReportMerge:
    """How many papers a merge changed, and the version it made, if any."""

    inserted: int
    updated: int
    deleted: int
    version: str | None = None


def merge_report(spark: SparkSession, table_path: str, new_records: DataFrame) -> ReportMerge:
    """Upsert the published report with newly staged records, keyed by pmid.

    Only the DOI groups that receive new rows are re-ranked (against their
    stored winner), and only the papers whose winners changed, or that gained
    new rows, are re-ranked in the second step, against the stored winners of
    their other DOIs.  Every other paper keeps its row: its set of DOI winners
    is unchanged.  The touched keys are a small side that adaptive execution
    broadcasts when its measured size allows, so the stored tables are scanned
    but never shuffled whole.

    Rows of papers that no longer survive are deleted, changed rows replaced
    and new ones inserted.  The result is written as a new version and the
    pointer switched only after both parts are written, so readers never see a
    half-merged table.  Merging the same records again changes nothing and
    writes nothing.  A version keeps what its merge changed
    (``read_merge_changes``).  The state of the records already published is read from
    the current version, not recomputed.
    """
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no published report under {table_path}")
    report_path, winners_path = _version_paths(version)
    current = spark.read.parquet(report_path)
    winners = spark.read.parquet(winners_path)

    ensure_checkpoint_dir(spark)
    # The new records are ranked once; every later step reads that result.
    fresh = ranking.ranked_rows(new_records.select(*RECORD_COLUMNS)).checkpoint()
    touched_dois = fresh.select("doi").distinct()
    # The stored winners of the touched DOIs: a small subset, materialised so
    # the large winners table is scanned once for it.
    old_touched = winners.join(touched_dois, "doi", "left_semi").checkpoint()
    new_touched = ranking.dedup_by_doi(old_touched.unionByName(fresh)).checkpoint()

    touched_pmids = old_touched.select("pmid").unionByName(new_touched.select("pmid")).distinct()
    merged_winners = winners.join(touched_dois, "doi", "left_anti").unionByName(new_touched)
    candidates = merged_winners.join(touched_pmids, "pmid", "left_semi")
    recomputed = ranking.require_doi(ranking.latest_revision(candidates)).select(*current.columns).checkpoint()

    old_rows = current.join(touched_pmids, "pmid", "left_semi")
    changes = report_changes(old_rows, recomputed).checkpoint()
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    merge = ReportMerge(*(counts.get(kind, 0) for kind in ("inserted", "updated", "deleted")))
    # An unchanged report can still have other winners, which a later merge needs.
    if changes.isEmpty() and new_touched.select(*old_touched.columns).exceptAll(old_touched).isEmpty():
        return merge

    merged = current.join(touched_pmids, "pmid", "left_anti").unionByName(recomputed)
    target = posixpath.join(_versions_path(table_path), "v-" + uuid.uuid4().hex)
    new_report, new_winners = _version_paths(target)
    sinks.write_parquet(merged_winners, new_winners)
    sinks.write_parquet(merged, new_report)
    sinks.write_parquet(changes, posixpath.join(target, "changes"))
    _set_current(spark, table_path, target)
    merge.version = target
    log.info("report merge: %s", merge)
    return merge


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The pmids whose report rows differ: ``pmid``, ``change`` (``inserted``,
    ``updated`` or ``deleted``), ``old_doi`` and ``new_doi``."""
    row = F.struct(*REPORT_COLUMNS)
    both = before.select("pmid", row.alias("old")).join(after.select("pmid", row.alias("new")), "pmid", "full_outer")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    differing = both.filter(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select("pmid", change.alias("change"), F.col("old.doi").alias("old_doi"), F.col("new.doi").alias("new_doi"))


def read_merge_changes(spark: SparkSession, merge: ReportMerge) -> DataFrame:
    """What a merge changed in the report; nothing if it made no new version."""
    if merge.version is None:
        return spark.createDataFrame([], "pmid bigint, change string, old_doi string, new_doi string")
    return spark.read.parquet(posixpath.join(merge.version, "changes"))


def _publish_and_merge(spark: SparkSession, folder: str) -> tuple[str, ReportMerge]:
    staged = tables.staged(spark, folder)
    table_path = work_path(spark, "published", "report_merge", unique=True)
    publish_initial(spark, staged, table_path)
    new = ingest.resume_ingest(tables.elements(spark, folder), tables.listing(spark, folder), staged)
    return table_path, merge_report(spark, table_path, new)


def incremental_report_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report over staged records, merge in what resume would stage
    now, and return the merged table."""
    return read_published(spark, _publish_and_merge(spark, folder)[0])


def merged_report_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The papers that the merge of newly staged records inserts, updates and deletes in the report."""
    return read_merge_changes(spark, _publish_and_merge(spark, folder)[1])
