"""The completeness report and the operators it is built from, as jobs over an
archive folder.

Each ``*_job`` function takes ``(spark, folder)``, reads the tables it needs
from the folder and returns the result DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.flags import with_presence_flags
from citeflow.operators import history, ranking
from citeflow.schema import FLAG_COLUMNS, REPORT_COLUMNS, STAGED_SCHEMA
from citeflow.session import folder_key, materialise, work_path
from citeflow.sources import sinks, tables

log = logging.getLogger(__name__)

# The report over staged_citations, in DuckDB SQL.  Used by the tests to check
# the Spark plan; it ranks with row_number where the job uses grouped max.
RANKED_SQL = """
ranked AS (
  SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file,
         CASE WHEN length(abstract) > 0 THEN 1 ELSE 0 END AS has_abstract,
         CASE WHEN length(title) > 0 THEN 1 ELSE 0 END AS has_title,
         CASE WHEN coalesce(len(mesh), 0) > 0 THEN 1 ELSE 0 END AS has_mesh,
         CASE WHEN length(year) > 0 THEN 1 ELSE 0 END AS has_year
  FROM staged_citations)"""

RANK_ORDER = (
    "date_revised DESC, source_file DESC, pmid DESC, doi DESC, "
    "has_abstract DESC, has_title DESC, has_mesh DESC, has_year DESC"
)

COMPLETENESS_REPORT_SQL = f"""
WITH {RANKED_SQL},
by_doi AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {RANK_ORDER}) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1)
SELECT pmid, doi, has_abstract, has_title, has_mesh, has_year FROM by_pmid WHERE doi <> ''
"""

COMPLETENESS_REPORT_LATEST_FIRST_SQL = f"""
WITH {RANKED_SQL},
by_pmid AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1),
by_doi AS (SELECT * FROM by_pmid QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {RANK_ORDER}) = 1)
SELECT pmid, doi, has_abstract, has_title, has_mesh, has_year FROM by_doi WHERE doi <> ''
"""

DEDUP_BY_DOI_SQL = f"""
WITH {RANKED_SQL}
SELECT doi, pmid, date_revised, source_file FROM ranked
QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {RANK_ORDER}) = 1
"""

LATEST_REVISION_SQL = f"""
WITH {RANKED_SQL}
SELECT pmid, doi, date_revised, source_file FROM ranked
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1
"""

SUPERSEDED_RECORDS_SQL = f"""
WITH {RANKED_SQL},
winners AS (SELECT pmid, doi, date_revised, source_file FROM ranked
            QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1)
SELECT DISTINCT pmid, doi, date_revised, source_file FROM ranked
EXCEPT SELECT * FROM winners
"""

STAGE_COUNTS_SQL = f"""
WITH {RANKED_SQL},
by_doi AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {RANK_ORDER}) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1)
SELECT (SELECT count(*) FROM staged_citations) AS input_rows,
       (SELECT count(*) FROM by_doi) AS after_doi_dedup,
       (SELECT count(*) FROM by_pmid) AS after_latest,
       (SELECT count(*) FROM by_pmid WHERE doi <> '') AS report_rows
"""

PRESENCE_FLAGS_SQL = """
SELECT pmid, source_file, date_revised,
       CASE WHEN length(abstract) > 0 THEN 1 ELSE 0 END AS has_abstract,
       CASE WHEN length(title) > 0 THEN 1 ELSE 0 END AS has_title,
       CASE WHEN coalesce(len(mesh), 0) > 0 THEN 1 ELSE 0 END AS has_mesh,
       CASE WHEN length(year) > 0 THEN 1 ELSE 0 END AS has_year
FROM staged_citations
"""

REQUIRE_DOI_SQL = "SELECT * FROM staged_citations WHERE doi <> ''"

LOAD_STAGED_SQL = "SELECT * FROM staged_citations"


def completeness_report(staged: DataFrame, order: str = ranking.DOI_FIRST) -> DataFrame:
    """The completeness report over staged records (lazy)."""
    return ranking.completeness_report(staged, order)


def publish_report(staged: DataFrame, target: str, order: str = ranking.DOI_FIRST, max_files: int | None = None) -> dict[str, int]:
    """Replace ``target`` with the report and return the row counts of its steps.

    The report's rows are computed once and written with their counts; the
    published table and the totals both come from what was written, so a task
    that had to run again counts once.
    """
    steps = materialise(ranking.counted_steps(staged, order), "report_steps")
    sinks.write_parquet(ranking.report_of(steps), target, max_files=max_files)
    counts = ranking.add_up(steps, order).first().asDict()
    log.info("completeness report steps: %s", counts)
    return counts


def report_step_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report and return the row counts of the steps of that same run, one row per step."""
    target = work_path(spark, "published", "completeness_report", folder_key(folder), unique=True)
    counts = publish_report(tables.staged(spark, folder), target)
    names = {"input": "input_rows", "doi": "after_doi_dedup", "latest": "after_latest", "report": "report_rows"}
    rows = [(step, name, counts[column]) for step, (name, column) in enumerate(names.items())]
    return spark.createDataFrame(rows, "step int, name string, rows bigint")


REPORT_STEP_COUNTS_SQL = f"""
WITH {RANKED_SQL},
by_doi AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {RANK_ORDER}) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1)
SELECT 0 AS step, 'input' AS name, count(*) AS rows FROM ranked
UNION ALL SELECT 1, 'doi', count(*) FROM by_doi
UNION ALL SELECT 2, 'latest', count(*) FROM by_pmid
UNION ALL SELECT 3, 'report', count(*) FROM by_pmid WHERE doi <> ''
"""


def completeness_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report's totals as they stood at the end of each month of staging."""
    return history.completeness_over_time(tables.staged(spark, folder))


# A report of its own for every month: what the job finds without computing them.
COMPLETENESS_OVER_TIME_SQL = f"""
WITH {RANKED_SQL.replace("source_file,", "source_file, strftime(staged_at::TIMESTAMP, '%Y-%m') AS staged_month,", 1)},
months AS (SELECT DISTINCT staged_month AS month FROM ranked),
seen AS (SELECT * FROM months JOIN ranked ON staged_month <= month),
by_doi AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY month, doi ORDER BY {RANK_ORDER}) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY month, pmid ORDER BY {RANK_ORDER}) = 1)
SELECT month, count_if(doi <> '')::BIGINT AS papers,
       count_if(doi <> '' AND has_abstract = 1)::BIGINT AS with_abstract, count_if(doi <> '' AND has_title = 1)::BIGINT AS with_title,
       count_if(doi <> '' AND has_mesh = 1)::BIGINT AS with_mesh, count_if(doi <> '' AND has_year = 1)::BIGINT AS with_year
FROM by_pmid GROUP BY month
"""


def completeness_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report as one table, counting the rows after each step, and
    return the published table. Reports published earlier stay readable."""
    target = work_path(spark, "published", "completeness_report", folder_key(folder), unique=True)
    publish_report(tables.staged(spark, folder), target)
    return spark.read.parquet(target)


def completeness_report_latest_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report with revisions first: latest revision per pmid, then one row per DOI."""
    return completeness_report(tables.staged(spark, folder), ranking.LATEST_FIRST)


def dedup_by_doi_job(spark: SparkSession, folder: str) -> DataFrame:
    """One deterministic row per lower-cased DOI (empty DOIs form one group)."""
    ranked = ranking.ranked_rows(tables.staged(spark, folder))
    return ranking.dedup_by_doi(ranked).select("doi", "pmid", "date_revised", "source_file")


def latest_revision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each paper's latest revision (undated rows lose, ties broken deterministically)."""
    ranked = ranking.ranked_rows(tables.staged(spark, folder))
    return ranking.latest_revision(ranked).select("pmid", "doi", "date_revised", "source_file")


def superseded_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged revisions that lost to a higher-ranked revision of the same paper."""
    return ranking.superseded_records(tables.staged(spark, folder))


def stage_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each step of the report."""
    return ranking.stage_counts(tables.staged(spark, folder))


def presence_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged row: whether abstract, title, descriptors and year are present."""
    flagged = with_presence_flags(tables.staged(spark, folder))
    return flagged.select("pmid", "source_file", "date_revised", *FLAG_COLUMNS)


def require_doi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that carry a DOI."""
    staged = tables.staged(spark, folder)
    return ranking.require_doi(staged).select(*[f.name for f in STAGED_SCHEMA.fields])


def load_staged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row under the fixed staged schema."""
    return tables.read_staged(spark, tables.table_path(folder, tables.STAGED))


def report_exclusions(staged: DataFrame) -> DataFrame:
    """Every staged paper that the report lacks, with the reason.

    ``no_doi``: no row of the paper has a DOI.  ``doi_taken``: other papers hold
    all of its DOIs; ``holder`` is the one with the DOI of its top-ranked row.
    ``outranked``: a row without a DOI is its latest revision.  ``doi_reported``
    tells whether the report has that DOI at all.
    """
    ranked = ranking.ranked_rows(staged)
    steps = ranking.report_steps(ranked)
    with_doi = F.when(F.col("doi") != "", ranking.rank_struct())
    papers = ranked.groupBy("pmid").agg(F.coalesce(F.max(with_doi)["doi"], F.lit("")).alias("doi"))
    held = ranking.require_doi(steps.first).select(F.col("doi"), F.col("pmid").alias("holder"))
    holders = held.select(F.col("holder").alias("pmid")).distinct().withColumn("holds", F.lit(True))
    shown = steps.report.select("doi", F.lit(True).alias("shown"))
    reason = F.when(F.col("doi") == "", "no_doi").when(F.col("holds").isNull(), "doi_taken").otherwise("outranked")
    return (
        papers.join(steps.report.select("pmid"), "pmid", "left_anti")
        .join(holders, "pmid", "left")
        .join(held, "doi", "left")
        .join(shown, "doi", "left")
        .withColumn("reason", reason)
        .select(
            "pmid",
            "reason",
            "doi",
            F.when(F.col("reason") == "doi_taken", F.col("holder")).alias("holder"),
            F.coalesce("shown", F.lit(False)).alias("doi_reported"),
        )
    )


def report_exclusions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged papers missing from the report, why, and who took their DOI."""
    return report_exclusions(tables.staged(spark, folder))


REPORT_EXCLUSIONS_SQL = f"""
WITH {RANKED_SQL},
by_doi AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {RANK_ORDER}) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1),
report AS (SELECT * FROM by_pmid WHERE doi <> ''),
missing AS (SELECT DISTINCT pmid FROM ranked WHERE pmid NOT IN (SELECT pmid FROM report)),
top AS (SELECT * FROM ranked WHERE doi <> '' QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {RANK_ORDER}) = 1),
found AS (
  SELECT m.pmid, coalesce(top.doi, '') AS doi,
         CASE WHEN top.doi IS NULL THEN 'no_doi'
              WHEN m.pmid NOT IN (SELECT pmid FROM by_doi WHERE doi <> '') THEN 'doi_taken' ELSE 'outranked' END AS reason
  FROM missing m LEFT JOIN top ON m.pmid = top.pmid
)
SELECT f.pmid, reason, f.doi, CASE WHEN reason = 'doi_taken' THEN d.pmid END AS holder,
       f.doi IN (SELECT doi FROM report) AS doi_reported
FROM found f LEFT JOIN by_doi d ON d.doi = f.doi
"""


def consolidated_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """One record per paper, with what its newest revision lacks taken from earlier ones."""
    return history.consolidated_records(tables.staged(spark, folder))


def _newest_sql(name: str, value: str, filled: str) -> str:
    return (
        f"{name}_found AS (SELECT pmid, {value} AS {name}, date_revised, source_file FROM staged_citations WHERE {filled} "
        f"QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY date_revised DESC, source_file DESC, {value} DESC) = 1)"
    )


_MESH_SQL = "[m FOR m IN coalesce(mesh, []) IF m IS NOT NULL]"
_PARTS = ["doi", "title", "abstract", "year", "mesh"]
CONSOLIDATED_RECORDS_SQL = f"""
WITH newest AS (
  SELECT DISTINCT pmid, date_revised, source_file FROM staged_citations
  QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY date_revised DESC, source_file DESC) = 1
),
{_newest_sql("doi", "lower(doi)", "doi <> ''")},
{", ".join(_newest_sql(name, name, f"{name} <> ''") for name in _PARTS[1:4])},
{_newest_sql("mesh", _MESH_SQL, f"len({_MESH_SQL}) > 0")}
SELECT n.pmid, {", ".join(f"coalesce({name}, '') AS {name}" for name in _PARTS[:4])}, coalesce(mesh, []) AS mesh,
       concat_ws(',', {", ".join(f"CASE WHEN {name}_found.pmid IS NOT NULL AND ({name}_found.date_revised, {name}_found.source_file) <> (n.date_revised, n.source_file) THEN '{name}' END" for name in _PARTS)}) AS recovered
FROM newest n {" ".join(f"LEFT JOIN {name}_found ON n.pmid = {name}_found.pmid" for name in _PARTS)}
"""


def report_order_diff(staged: DataFrame) -> DataFrame:
    """Rows of the two report orders that do not occur, all six values equal,
    in the other, labelled with the side they come from."""
    ranked = ranking.ranked_rows(staged)
    coded = ranking.report_steps(ranked, ranking.DOI_FIRST).report.withColumn("_coded", F.lit(True))
    documented = ranking.report_steps(ranked, ranking.LATEST_FIRST).report.withColumn("_documented", F.lit(True))
    # Every report column is non-NULL, so one full outer equi-join on all six
    # columns pairs identical rows and leaves the disagreements unmatched.
    joined = coded.join(documented, REPORT_COLUMNS, "full_outer")
    unmatched = joined.filter(F.col("_coded").isNull() | F.col("_documented").isNull())
    side = F.when(F.col("_documented").isNull(), F.lit(ranking.DOI_FIRST)).otherwise(F.lit(ranking.LATEST_FIRST))
    return unmatched.select(*REPORT_COLUMNS, side.alias("side"))


def report_order_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where the two report orders disagree, labelled by side."""
    return report_order_diff(tables.staged(spark, folder))


REPORT_ORDER_DIFF_SQL = f"""
WITH a AS ({COMPLETENESS_REPORT_SQL}), b AS ({COMPLETENESS_REPORT_LATEST_FIRST_SQL})
SELECT *, 'doi_first' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'latest_first' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
