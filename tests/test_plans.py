"""Physical-plan checks for properties that matter at scale."""

import os

import pytest

from citeflow.operators import ranking
from citeflow.plans import extraction, ingest
from citeflow.sources import elements, tables
from table_helpers import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", [extraction.extract_citations_job, extraction.extract_abstract_job, extraction.rejected_records_job])
def test_each_article_is_parsed_once(spark, job):
    assert _plan(job(spark, _folder())).count("from_xml(") == 1


def test_ingest_parses_articles_once(spark):
    folder = _folder()
    articles = tables.elements(spark, folder)
    # The articles are parsed into a table by one parse; what follows only reads it.
    assert _plan(elements.extracted_articles(articles, keep_damaged=True)).count("from_xml(") == 1
    assert _plan(ingest.full_ingest(articles, tables.listing(spark, folder))).count("from_xml(") == 0


def test_report_scan_reads_only_what_it_needs(spark):
    df = ranking.completeness_report(tables.staged(spark, _folder()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(schema)
    for unused in ("grants", "chemical", "journal_title", "journal_issn", "staged_at"):
        assert unused not in text, unused
    assert "Python" not in plan and "SinglePartition" not in plan


def test_ranking_pre_aggregates_before_each_shuffle(spark):
    df = ranking.completeness_report(tables.staged(spark, _folder()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_max") == 2
