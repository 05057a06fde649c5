"""Field extraction jobs over the element table of an archive folder.

Each job returns one row per distinct well-formed article element, keyed by
``(file_name, record_no)``, with one extracted field; ``extract_citations``
assembles the whole record.  Element bookkeeping (counts per file, rejected
articles, deletion notices) lives here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions import extract as X
from citeflow.schema import RECORD_COLUMNS
from citeflow.sources import elements as E
from citeflow.sources import tables


def _field_job(name: str, fn):
    schema = X.FIELD_SCHEMAS[name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return E.article_fields(tables.elements(spark, folder), build=lambda a: {name: fn(a)}, schema=schema)

    job.__name__ = f"extract_{name}_job"
    job.__doc__ = f"One row per distinct well-formed article element with its {name}."
    return job


extract_pmid_job = _field_job("pmid", X.pmid)
extract_date_revised_job = _field_job("date_revised", X.date_revised)
extract_journal_issn_job = _field_job("journal_issn", X.journal_issn)
extract_publication_year_job = _field_job("year", X.publication_year)
extract_doi_job = _field_job("doi", X.doi)
extract_doi_by_type_job = _field_job("doi", lambda a: X.doi(a, match="type"))
extract_journal_title_job = _field_job("journal_title", X.journal_title)
extract_article_title_job = _field_job("title", X.article_title)
extract_abstract_job = _field_job("abstract", X.abstract)
extract_grant_ids_job = _field_job("grants", X.grant_ids)
extract_mesh_ids_job = _field_job("mesh", X.mesh_ids)
extract_chemical_ids_job = _field_job("chemical", X.chemical_ids)


def extract_citations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-field record per distinct well-formed article with an integer
    PMID, plus its source stem."""
    return E.extract_citations(tables.elements(spark, folder)).select(*RECORD_COLUMNS)


def rejected_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed article elements without an integer PMID (quarantined)."""
    return E.rejected_records(tables.elements(spark, folder))


def article_element_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: article, deletion, book and damaged element counts."""
    return E.element_counts(tables.elements(spark, folder))


def deletion_notices(elements: DataFrame, staged: DataFrame) -> DataFrame:
    """Papers named by deletion notices, how many notices name each, and
    whether the paper is still staged.  Notices change nothing else."""
    named = E.deletion_notices(elements)
    per_pmid = named.groupBy("pmid").agg(F.count_distinct("file_name", "record_no").alias("notices"))
    # Semi-join first: the notice side is small, so the staged table is
    # filtered map-side and only matching pmids reach a shuffle.
    still = staged.select("pmid").join(per_pmid.select("pmid"), "pmid", "left_semi").distinct()
    joined = per_pmid.join(still.withColumn("staged", F.lit(True)), "pmid", "left")
    return joined.select("pmid", "notices", F.coalesce(F.col("staged"), F.lit(False)).alias("staged"))


def deletion_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Papers named in deletion notices, with notice counts and whether still staged."""
    return deletion_notices(tables.elements(spark, folder), tables.staged(spark, folder))
