import os

import pytest
from pyspark.sql import functions as F

from citeflow.operators import ranking
from citeflow.plans import report
from table_helpers import data_root, duck, duck_rows, spark_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (report.completeness_report_job, report.COMPLETENESS_REPORT_SQL),
    (report.completeness_report_latest_first_job, report.COMPLETENESS_REPORT_LATEST_FIRST_SQL),
    (report.dedup_by_doi_job, report.DEDUP_BY_DOI_SQL),
    (report.latest_revision_job, report.LATEST_REVISION_SQL),
    (report.superseded_records_job, report.SUPERSEDED_RECORDS_SQL),
    (report.stage_counts_job, report.STAGE_COUNTS_SQL),
    (report.presence_flags_job, report.PRESENCE_FLAGS_SQL),
    (report.require_doi_job, report.REQUIRE_DOI_SQL),
    (report.load_staged_job, report.LOAD_STAGED_SQL),
    (report.report_order_diff_job, report.REPORT_ORDER_DIFF_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    assert got == want


def _staged(spark, rows):
    schema = "pmid bigint, doi string, date_revised string, source_file string, mesh array<string>, title string, abstract string, year string"
    return spark.createDataFrame(rows, schema)


# Revision cases: one staged row per line, with the survivors of both orders.
DEDUP_CASES = [
    (1, "10.1/a", "2019-01-01", "f1"),
    (1, "10.1/a", "2021-01-01", "f2"),
    (2, "10.1/b", "2019-01-01", "f1"),
    (2, "10.1/c", "2021-01-01", "f2"),
    (3, "10.1/d", "2020-01-01", "f1"),
    (4, "10.1/d", "2022-01-01", "f1"),
    (5, "", "2023-01-01", "f1"),
    (6, "10.1/e", "2018-01-01", "f1"),
    (6, "", "2020-01-01", "f2"),
    (7, "10.1/b", "2017-01-01", "f1"),
    (8, "10.1/f", "0000-00-00", "f1"),
    (8, "10.1/g", "2001-01-01", "f1"),
    (9, "10.1/h", "2020-01-01", "f1"),
    (9, "10.1/i", "2020-01-01", "f2"),
]


def test_orders_differ_as_documented(spark):
    rows = [(p, d, r, s, ["D1"], "t", "a", "2000") for p, d, r, s in DEDUP_CASES]
    staged = _staged(spark, rows)
    coded = {(r.pmid, r.doi[-1]) for r in ranking.completeness_report(staged).collect()}
    documented = {(r.pmid, r.doi[-1]) for r in ranking.completeness_report(staged, ranking.LATEST_FIRST).collect()}
    assert coded == {(1, "a"), (2, "c"), (4, "d"), (6, "e"), (8, "g"), (9, "i")}
    assert documented == {(1, "a"), (2, "c"), (4, "d"), (7, "b"), (8, "g"), (9, "i")}
    counts = ranking.stage_counts(staged).collect()[0]
    assert tuple(counts) == (14, 10, 7, 6)
    # Documented order: 9 rows after the latest-per-pmid step, 7 after the DOI step.
    documented_counts = ranking.stage_counts(staged, ranking.LATEST_FIRST).collect()[0]
    assert (documented_counts.after_latest, documented_counts.after_doi_dedup) == (9, 7)
    assert (documented_counts.input_rows, documented_counts.report_rows) == (14, 6)


def test_report_laws_and_odd_rows(spark):
    rows = [
        (1, "10.1/ABC", "2020-01-01", "f1", None, None, None, None),
        (1, "10.1/abc", "2020-01-01", "f1", [], "  ", "", ""),
        (2, None, "2021-3-9", "f1", ["D1"], "t", "a", "1999"),
        (3, "10.1/x", "2021-3-9", "f1", ["D1"], "t", "a", "1999"),
        (3, "10.1/x", "2021-12-01", "f1", ["D1"], "t", "a", "1999"),
        (3, "10.1/x", "2021-12-01", "f1", ["D1"], "t", "a", "1999"),
    ]
    staged = _staged(spark, rows)
    out = ranking.completeness_report(staged).collect()
    pmids = [r.pmid for r in out]
    dois = [r.doi for r in out]
    assert len(set(pmids)) == len(pmids) and len(set(dois)) == len(dois)
    assert all(d != "" for d in dois)
    by_pmid = {r.pmid: r for r in out}
    # '  ' counts as a title; NULL or empty text and lists count as missing.
    assert tuple(by_pmid[1])[1:] == ("10.1/abc", 0, 1, 0, 0)
    # '2021-3-9' outranks '2021-12-01' because dates compare as text.
    latest = ranking.latest_revision(ranking.ranked_rows(staged)).filter("pmid = 3").collect()[0]
    assert latest.date_revised == "2021-3-9"
    # Row order and partitioning do not change the result.
    shuffled = staged.repartition(5, F.rand(7))
    assert sorted(map(tuple, ranking.completeness_report(shuffled).collect())) == sorted(map(tuple, out))


def test_plan_has_no_python_and_no_single_partition(spark, sf_small):
    df = report.completeness_report(spark.read.parquet(os.path.join(sf_small, "staged_citations.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_text_list_staged_files_feed_the_report(spark, tmp_path):
    import pandas as pd

    from citeflow.sources import tables

    # Made-up staged files in the text-list layout, one per input file.
    a = pd.DataFrame({
        "PMID": [1, 2], "mesh": ["['D000003']", "[]"], "grants": ["['R01 AB1']", "[]"], "year": ["2019", ""],
        "journal_ISSN": ["1234-5678", ""], "journal_title": ["J", "K"], "chemical": ["['C000001']", "[]"],
        "doi": ["10.1000/abc.1", "10.1000/x"], "title": ["Salt & growth.", ""], "abstract": ["First.Second.", ""],
        "date_revised": ["2021-03-09", "0000-00-00"],
    })
    b = a.iloc[:1].assign(date_revised="2022-01-01", abstract="")
    a.to_parquet(tmp_path / "medsyn01n0001.parquet", index=False)
    b.to_parquet(tmp_path / "medsyn01n0002.parquet", index=False)
    staged = tables.read_text_list_staged(spark, str(tmp_path))
    rows = {(r.pmid, r.source_file): r for r in staged.collect()}
    assert rows[(1, "medsyn01n0001")].mesh == ["D000003"] and rows[(2, "medsyn01n0001")].grants == []
    got = sorted(map(tuple, ranking.completeness_report(staged).collect()))
    assert got == [(1, "10.1000/abc.1", 0, 1, 1, 1), (2, "10.1000/x", 0, 0, 0, 0)]


def test_survivor_payload_is_deterministic_under_ties(spark):
    # Made-up rows tied on every rank column, differing only in journal.
    rows = [(1, "10.1/a", "2020-01-01", "f1", ["D1"], "t", "a", "2000", j) for j in ("Beta", "Alpha", "Gamma")]
    schema = "pmid bigint, doi string, date_revised string, source_file string, mesh array<string>, title string, abstract string, year string, journal_title string"
    picks = set()
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        picks.add(tuple(r.journal_title for r in ranking.survivors(df, ["journal_title"]).collect()))
    assert picks == {("Gamma",)}


def test_text_lists_with_quotes_inside_items(spark):
    lists = [
        ["D1", "D2"], ["R01 O'Neil", "D3"], ["both ' and \" signs", "back\\slash"], [], ["", "a, b"],
        ["\n\t\r\x00\x7f\xa0\xad", "\u2028\\n", "é \U0001f600 \U000e0001", "['x']"], ["\\" * 5, "x" * 20_000 + "'"],
    ]
    from citeflow.sources import tables

    table = spark.createDataFrame([(i, str(items)) for i, items in enumerate(lists)] + [(8, "['a', None]"), (9, None)], "id int, text string")
    read = table.select("id", tables.list_text_to_array(table.text).alias("items")).orderBy("id").collect()
    assert [row["items"] for row in read] == [*lists, ["a"], []]
