"""Analysis jobs over the staged records of an archive folder.

Each ``*_job`` takes ``(spark, folder)`` and returns a DataFrame; the SQL
constants state the same results in DuckDB SQL over the folder's tables and
are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.flags import lower_doi, with_presence_flags
from citeflow.operators import analytics as A
from citeflow.operators import clusters, ranking, similarity, sketches
from citeflow.plans.report import COMPLETENESS_REPORT_SQL, RANK_ORDER
from citeflow.schema import RANK_COLUMNS
from citeflow.sources import tables


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return tables.staged(spark, folder)


def completeness_by_journal_job(spark, folder):
    """Reported papers per journal, with how many have each kind of metadata."""
    return A.completeness_by(_staged(spark, folder), "journal_title")


def completeness_by_year_job(spark, folder):
    """Reported papers per publication year, with how many have each kind of metadata."""
    return A.completeness_by(_staged(spark, folder), "year")


def missing_metadata_job(spark, folder):
    """Reported papers lacking a feature, naming what is missing."""
    return A.missing_metadata(ranking.completeness_report(_staged(spark, folder)))


def doi_conflicts_job(spark, folder):
    """Lower-cased DOIs claimed by more than one paper."""
    return A.doi_conflicts(_staged(spark, folder))


def doi_changes_job(spark, folder):
    """Papers whose staged revisions carry different DOIs (letter case ignored)."""
    return A.doi_changes(_staged(spark, folder))


def revision_history_job(spark, folder):
    """Per paper: staged rows, files, and first and last revision dates."""
    return A.revision_history(_staged(spark, folder))


def mesh_frequency_job(spark, folder):
    """Reported papers per subject descriptor code."""
    return A.item_frequency(_staged(spark, folder), "mesh", "descriptor")


def chemical_frequency_job(spark, folder):
    """Reported papers per substance code (case kept)."""
    return A.item_frequency(_staged(spark, folder), "chemical", "chemical")


def grant_paper_counts_job(spark, folder):
    """Reported papers per grant identifier."""
    return A.item_frequency(_staged(spark, folder), "grants", "grant_id")


def mesh_cooccurrence_job(spark, folder):
    """Reported papers per pair of descriptors that appear together."""
    return A.mesh_cooccurrence(_staged(spark, folder))


def issn_title_conflicts_job(spark, folder):
    """ISSNs staged with more than one journal name."""
    return A.issn_title_conflicts(_staged(spark, folder))


def invalid_date_revised_job(spark, folder):
    """Revision-date texts that are not calendar dates, with row counts."""
    return A.invalid_date_revised(_staged(spark, folder))


def invalid_doi_job(spark, folder):
    """Staged DOIs without the bare 10.prefix/suffix form, with row counts."""
    return A.invalid_doi(_staged(spark, folder))


def duplicate_titles_job(spark, folder):
    """Titles shared by different papers, ignoring case and spacing."""
    return A.duplicate_titles(_staged(spark, folder))


def abstract_length_by_journal_job(spark, folder):
    """Per journal: abstract coverage and length of reported papers."""
    return A.abstract_length_by_journal(_staged(spark, folder))


def top_journals_missing_abstract_job(spark, folder):
    """The twenty journals with the most reported papers lacking an abstract."""
    return A.top_journals_missing_abstract(_staged(spark, folder))


def record_clusters_job(spark, folder):
    """Papers grouped into clusters linked, transitively, by shared DOIs."""
    return clusters.record_clusters(_staged(spark, folder))


def latest_titles(staged: DataFrame) -> DataFrame:
    """Each pmid's title from its latest revision (same ranking as the report)."""
    rows = with_presence_flags(staged).withColumn("doi", lower_doi("doi"))
    top = rows.groupBy("pmid").agg(F.max(F.struct(*RANK_COLUMNS, F.col("title"))).alias("_top"))
    return top.select("pmid", F.col("_top.title").alias("title"))


def near_duplicate_titles_job(spark, folder):
    """Pairs of papers whose latest titles share most of their words."""
    return similarity.near_duplicate_titles(latest_titles(_staged(spark, folder)))


def approx_distinct_dois_by_journal_job(spark, folder):
    """Estimated distinct DOIs per journal."""
    return sketches.approx_distinct_dois_by_journal(_staged(spark, folder))


def approx_abstract_length_quantiles_job(spark, folder):
    """Estimated quantiles (0.5, 0.9, 0.99) of abstract length."""
    return sketches.approx_abstract_length_quantiles(_staged(spark, folder))


def approx_mesh_heavy_hitters_job(spark, folder):
    """Descriptors held by at least 1% of staged rows, with their counts."""
    return sketches.mesh_heavy_hitters(_staged(spark, folder))


def report_provenance_job(spark, folder):
    """Per staged stem: its rows and the reported papers it supplied."""
    return A.report_provenance(_staged(spark, folder))


def doi_prefix_counts_job(spark, folder):
    """Reported papers per DOI registrant prefix."""
    return A.doi_prefix_counts(ranking.completeness_report(_staged(spark, folder)))


def completeness_rollup_job(spark, folder):
    """Reported papers per journal and year, with journal subtotals and a grand total."""
    return A.completeness_rollup(_staged(spark, folder))


# DuckDB SQL for the jobs above.


def _survivors_sql(payload: list[str]) -> str:
    """Survivors of the report with payload columns; rank ties are broken by
    the payload, descending, as the Spark plan does."""
    cols = ", ".join(payload)
    order = RANK_ORDER + "".join(f", {c} DESC" for c in payload)
    return f"""
WITH ranked AS (
  SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file,
         CASE WHEN length(abstract) > 0 THEN 1 ELSE 0 END AS has_abstract,
         CASE WHEN length(title) > 0 THEN 1 ELSE 0 END AS has_title,
         CASE WHEN coalesce(len(mesh), 0) > 0 THEN 1 ELSE 0 END AS has_mesh,
         CASE WHEN length(year) > 0 THEN 1 ELSE 0 END AS has_year,
         {cols}
  FROM (SELECT *, length(abstract) AS abstract_chars FROM staged_citations)),
by_doi AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY doi ORDER BY {order}) = 1),
by_pmid AS (SELECT * FROM by_doi QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY {order}) = 1),
survivors AS (SELECT * FROM by_pmid WHERE doi <> '')"""


COMPLETENESS_BY_JOURNAL_SQL = f"""
{_survivors_sql(["journal_title"])}
SELECT coalesce(journal_title, '') AS journal_title, count(*) AS papers, sum(has_abstract) AS with_abstract,
       sum(has_title) AS with_title, sum(has_mesh) AS with_mesh, sum(has_year) AS with_year
FROM survivors GROUP BY 1
"""

COMPLETENESS_BY_YEAR_SQL = f"""
{_survivors_sql(["year"])}
SELECT coalesce(year, '') AS year, count(*) AS papers, sum(has_abstract) AS with_abstract,
       sum(has_title) AS with_title, sum(has_mesh) AS with_mesh, sum(has_year) AS with_year
FROM survivors GROUP BY 1
"""

MISSING_METADATA_SQL = f"""
WITH r AS ({COMPLETENESS_REPORT_SQL})
SELECT pmid, doi, concat_ws(',', CASE WHEN has_abstract = 0 THEN 'abstract' END,
       CASE WHEN has_title = 0 THEN 'title' END, CASE WHEN has_mesh = 0 THEN 'mesh' END,
       CASE WHEN has_year = 0 THEN 'year' END) AS missing
FROM r WHERE has_abstract = 0 OR has_title = 0 OR has_mesh = 0 OR has_year = 0
"""

DOI_CONFLICTS_SQL = """
SELECT lower(doi) AS doi, list_sort(list(DISTINCT pmid)) AS pmids, count(DISTINCT pmid) AS n_pmids
FROM staged_citations WHERE doi <> '' GROUP BY 1 HAVING count(DISTINCT pmid) >= 2
"""

DOI_CHANGES_SQL = """
SELECT pmid, list_sort(list(DISTINCT lower(coalesce(doi, '')))) AS dois
FROM staged_citations GROUP BY 1 HAVING count(DISTINCT lower(coalesce(doi, ''))) >= 2
"""

REVISION_HISTORY_SQL = """
SELECT pmid, count(*) AS rows, count(DISTINCT source_file) AS files,
       min(date_revised) AS first_revised, max(date_revised) AS last_revised
FROM staged_citations GROUP BY 1
"""

def _item_frequency_sql(column: str, out: str) -> str:
    return f"""
{_survivors_sql([column])}
SELECT item AS {out}, count(*) AS papers
FROM (SELECT DISTINCT pmid, unnest({column}) AS item FROM survivors) WHERE item IS NOT NULL GROUP BY 1
"""


MESH_FREQUENCY_SQL = _item_frequency_sql("mesh", "descriptor")
CHEMICAL_FREQUENCY_SQL = _item_frequency_sql("chemical", "chemical")
GRANT_PAPER_COUNTS_SQL = _item_frequency_sql("grants", "grant_id")

MESH_COOCCURRENCE_SQL = f"""
{_survivors_sql(["mesh"])},
codes AS (SELECT DISTINCT pmid, unnest(mesh) AS code FROM survivors)
SELECT a.code AS descriptor_a, b.code AS descriptor_b, count(*) AS papers
FROM codes a JOIN codes b ON a.pmid = b.pmid AND a.code < b.code
GROUP BY 1, 2
"""

ISSN_TITLE_CONFLICTS_SQL = """
SELECT journal_issn, list_sort(list(DISTINCT journal_title)) AS titles, count(DISTINCT journal_title) AS n_titles
FROM staged_citations WHERE journal_issn <> '' AND journal_title IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT journal_title) >= 2
"""

INVALID_DATE_REVISED_SQL = """
SELECT date_revised, count(*) AS rows FROM staged_citations
GROUP BY 1
HAVING NOT coalesce(regexp_full_match(date_revised, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(date_revised, '%Y-%m-%d') IS NOT NULL
                    AND date_revised >= '0001', false)
"""

INVALID_DOI_SQL = r"""
SELECT lower(doi) AS doi, count(*) AS rows FROM staged_citations WHERE doi <> ''
GROUP BY 1 HAVING NOT regexp_full_match(lower(doi), '10\.[0-9]{4,9}(\.[0-9]+)*/\S+')
"""

DUPLICATE_TITLES_SQL = r"""
WITH k AS (SELECT trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title_key, pmid FROM staged_citations)
SELECT title_key, list_sort(list(DISTINCT pmid)) AS pmids FROM k
WHERE title_key <> '' GROUP BY 1 HAVING count(DISTINCT pmid) >= 2
"""

ABSTRACT_LENGTH_BY_JOURNAL_SQL = f"""
{_survivors_sql(["journal_title", "abstract_chars"])}
SELECT coalesce(journal_title, '') AS journal_title, count(*) AS papers,
       count(*) FILTER (WHERE abstract_chars > 0) AS with_abstract,
       avg(abstract_chars) FILTER (WHERE abstract_chars > 0) AS mean_chars,
       max(abstract_chars) FILTER (WHERE abstract_chars > 0) AS max_chars
FROM survivors GROUP BY 1
"""

TOP_JOURNALS_MISSING_ABSTRACT_SQL = f"""
{_survivors_sql(["journal_title"])},
g AS (SELECT coalesce(journal_title, '') AS journal_title, count(*) FILTER (WHERE has_abstract = 0) AS missing,
             count(*) AS papers FROM survivors GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, journal_title ASC) AS INTEGER) AS rank, journal_title, missing, papers
FROM g WHERE missing > 0 ORDER BY missing DESC, journal_title ASC LIMIT 20
"""

RECORD_CLUSTERS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT lower(doi) AS doi, pmid FROM staged_citations WHERE doi <> ''),
edges AS (SELECT DISTINCT a.pmid AS src, b.pmid AS dst FROM links a JOIN links b USING (doi)),
nodes AS (SELECT DISTINCT pmid FROM staged_citations),
reach(pmid, other) AS (
  SELECT pmid, pmid FROM nodes
  UNION
  SELECT r.pmid, e.dst FROM reach r JOIN edges e ON r.other = e.src),
lab AS (SELECT pmid, min(other) AS cluster FROM reach GROUP BY 1)
SELECT pmid, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM lab
"""

REPORT_PROVENANCE_SQL = f"""
{_survivors_sql(["source_file"])},
supplied AS (SELECT source_file, count(*) AS papers FROM survivors GROUP BY 1),
staged AS (SELECT source_file, count(*) AS staged_rows FROM staged_citations GROUP BY 1)
SELECT staged.source_file, staged_rows, coalesce(papers, 0) AS papers
FROM staged LEFT JOIN supplied USING (source_file)
"""

DOI_PREFIX_COUNTS_SQL = f"""
WITH r AS ({COMPLETENESS_REPORT_SQL})
SELECT CASE WHEN contains(bare, '/') THEN split_part(bare, '/', 1) ELSE '' END AS prefix, count(*) AS papers
FROM (SELECT regexp_replace(trim(doi), '^(https?://(dx[.])?doi[.]org/|doi: *)', '') AS bare FROM r) GROUP BY 1
"""

COMPLETENESS_ROLLUP_SQL = f"""
{_survivors_sql(["journal_title", "year"])},
s AS (SELECT coalesce(journal_title, '') AS journal_title, coalesce(year, '') AS year,
             has_abstract, has_title, has_mesh, has_year FROM survivors)
SELECT journal_title, year,
       CAST(CASE grouping(journal_title, year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS papers, sum(has_abstract) AS with_abstract, sum(has_title) AS with_title,
       sum(has_mesh) AS with_mesh, sum(has_year) AS with_year
FROM s GROUP BY ROLLUP (journal_title, year)
"""
