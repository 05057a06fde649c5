import collections
import os

import duckdb
import pytest

import xml_brute_force as R
from citeflow.operators import ranking
from citeflow.plans import ingest
from citeflow.sources import tables
from table_helpers import data_root, duck, duck_rows, spark_rows

SQL_CASES = [
    (ingest.file_inventory_job, ingest.FILE_INVENTORY_SQL),
    (ingest.pending_sources_job, ingest.PENDING_SOURCES_SQL),
    (ingest.reconcile_sources_job, ingest.RECONCILE_SOURCES_SQL),
    (ingest.stale_staged_sources_job, ingest.STALE_STAGED_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_listing_jobs_match_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert spark_rows(job(spark, path)) == duck_rows(duck(path), sql)


def _brute_force(path):
    """Expected file status and records, computed element by element."""
    listing = duckdb.sql(f"SELECT file_name, size_bytes, tail_text FROM read_parquet('{path}/source_files.parquet')").fetchall()
    elements = duckdb.sql(
        f"SELECT DISTINCT file_name, record_no, element, xml FROM read_parquet('{path}/citation_records.parquet')"
    ).fetchall()
    bad_any = collections.Counter()
    bad_articles = collections.Counter()
    records = collections.defaultdict(list)
    for fn, no, kind, xml in elements:
        root = R.parse(xml)
        if root is None:
            bad_any[fn] += 1
            if kind == "PubmedArticle":
                bad_articles[fn] += 1
        elif kind == "PubmedArticle":
            rec = R.record(root, fn)
            if rec["pmid"] is not None:
                records[fn].append(rec)
    failed, valid = {}, set()
    for fn, size, tail in listing:
        if not (fn.endswith(".xml") or fn.endswith(".xml.gz")):
            continue
        closed = tail.rstrip().endswith("</PubmedArticleSet>")
        if size == 0:
            failed[fn] = ("empty", bad_any[fn])
        elif not closed:
            failed[fn] = ("cut_short", bad_any[fn])
        elif bad_any[fn]:
            failed[fn] = ("malformed", bad_any[fn])
        if closed and not bad_articles[fn]:
            valid.add(fn)
    return failed, valid, records


def _key(rec):
    return tuple(tuple(v) if isinstance(v, list) else v for v in rec)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_files_and_ingest_match_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    failed, valid, records = _brute_force(path)
    got_failed = {r.file_name: (r.reason, r.bad_records) for r in ingest.failed_files_job(spark, path).collect()}
    assert got_failed == failed

    want_full = sorted(_key(r.values()) for fn in valid for r in records[fn])
    got_full = sorted(_key(r) for r in ingest.full_ingest(tables.elements(spark, path), tables.listing(spark, path)).collect())
    assert got_full == want_full

    staged = {r[0] for r in duckdb.sql(f"SELECT DISTINCT source_file FROM read_parquet('{path}/staged_citations.parquet')").fetchall()}
    want_resume = sorted(_key(r.values()) for fn in valid if fn.split(".")[0] not in staged for r in records[fn])
    got_resume = sorted(_key(r) for r in ingest.resume_ingest_job(spark, path).collect())
    assert got_resume == want_resume


def test_resume_twice_stages_nothing_new(spark, tmp_path):
    path = os.path.join(data_root(), "odd")
    elements, listing = tables.elements(spark, path), tables.listing(spark, path)
    staged_dir, manifest = str(tmp_path / "staged"), str(tmp_path / "manifest")
    first = ingest.run_ingest(spark, elements, listing, staged_dir, manifest, already_staged=tables.staged(spark, path))
    assert first.staged_rows > 0
    done = tables.staged(spark, path).unionByName(tables.read_staged(spark, staged_dir))
    second = ingest.run_ingest(spark, elements, listing, staged_dir, manifest, already_staged=done)
    assert second.staged_rows == 0
    assert spark_rows(second.failed) == spark_rows(first.failed)
    # One output folder per stem.
    stems = {r.source_file for r in tables.read_staged(spark, staged_dir).select("source_file").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(staged_dir) if d.startswith("source_file=")} == stems


def test_archive_to_report_is_report_over_staged_plus_new(spark):
    path = os.path.join(data_root(), "sf0.01")
    got = ingest.archive_to_report_job(spark, path)
    new = ingest.resume_ingest(tables.elements(spark, path), tables.listing(spark, path), tables.staged(spark, path))
    want = ingest.updated_report(tables.staged(spark, path), new)
    assert spark_rows(got) == spark_rows(want)
    again = ingest.archive_to_report_job(spark, path)
    assert spark_rows(again) == spark_rows(got)
    assert got.count() == got.select("pmid").distinct().count() == got.select("doi").distinct().count()
    assert ranking.require_doi(got).count() == got.count()


def test_reconcile_names_missing_and_extra_stems(spark):
    import datetime

    t = datetime.datetime(2026, 1, 1)
    # Made-up listing and staged rows: equal counts, different stems.
    listing = spark.createDataFrame(
        [("a.xml.gz", 10, t, "</PubmedArticleSet>"), ("b.xml", 10, t, "</PubmedArticleSet>"), ("a.xml.gz.md5", 1, t, "x")],
        "file_name string, size_bytes bigint, modified_at timestamp, tail_text string",
    )
    staged = spark.createDataFrame([("a",), ("a",), ("z",)], "source_file string")
    got = {tuple(r) for r in ingest.reconcile_sources(listing, staged).collect()}
    assert got == {("a", True, True, 2), ("b", True, False, 0), ("z", False, True, 1)}
    pending = {r.file_name for r in ingest.pending_sources(listing, staged).collect()}
    assert pending == {"b.xml"}
