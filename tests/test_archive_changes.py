"""Refreshing the staged folder, changes of merges, and counts of repeated tasks."""

import datetime
import subprocess
import sys
import tempfile
import textwrap

from citeflow.operators import history, ranking
from citeflow.plans import ingest, publish
from citeflow.schema import ELEMENT_SCHEMA, LISTING_SCHEMA, STAGED_SCHEMA
from citeflow.sources import sinks, tables, xml_files
from pyspark.sql import functions as F
from table_helpers import spark_rows

STAGED, EARLIER, LATER = (datetime.datetime(2026, month, 1) for month in (5, 4, 6))


def staged_row(pmid, stem, doi="", at=STAGED, revised="2020-01-01"):
    return (pmid, ["D1"], [], "2020", "", "J", [], doi, "t", "a", revised, stem, at)


def element(file, number, xml, kind="PubmedArticle"):
    return (file, number, kind, xml, LATER)


def article(pmid):
    return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID></MedlineCitation></PubmedArticle>"


def test_refresh_replaces_changed_stems_only(spark, tmp_path):
    """Made-up stems: changed, changed and now empty, damaged, unchanged, without elements, gone from the input, and new."""
    stems = ["changed", "emptied", "damaged", "same", "absent", "gone"]
    path = str(tmp_path / "staged")
    sinks.write_staged(spark.createDataFrame([staged_row(i, s) for i, s in enumerate(stems)], STAGED_SCHEMA), path, staged_at=F.col("staged_at"))
    modified = {"changed": LATER, "emptied": LATER, "damaged": LATER, "same": EARLIER, "absent": LATER, "new": EARLIER}
    listing = spark.createDataFrame([(f"{s}.xml", 9, at, "</PubmedArticleSet>") for s, at in modified.items()], LISTING_SCHEMA)
    notice = "<DeleteCitation><PMID>1</PMID></DeleteCitation>"
    rows = [
        element("changed.xml", 0, article(10)), element("changed.xml", 1, article(11)), element("emptied.xml", 0, notice, "DeleteCitation"),
        element("damaged.xml", 0, article(12)), element("damaged.xml", 1, "<PubmedArticle>"), element("same.xml", 0, article(13)),
        element("new.xml", 0, article(14)),
    ]
    elements = spark.createDataFrame(rows, ELEMENT_SCHEMA)
    expected = [(2, "damaged"), (3, "same"), (4, "absent"), (5, "gone"), (10, "changed"), (11, "changed"), (14, "new")]
    for run in range(2):
        outcome = ingest.refresh_staged(elements, listing, path)
        assert spark_rows(tables.read_staged(spark, path).select("pmid", "source_file")) == sorted(expected, key=repr)
        held = spark_rows(outcome.filter("NOT restaged").select("stem", "reason"))
        assert held == [("absent", "no_elements"), ("damaged", "malformed")]


def test_changes_account_for_every_row(spark, tmp_path, sf_mid):
    table, staged = str(tmp_path / "report"), tables.staged(spark, sf_mid)
    publish.publish_initial(spark, staged, table)
    before = {r.pmid: tuple(r) for r in publish.read_published(spark, table).collect()}
    new = ingest.resume_ingest(tables.elements(spark, sf_mid), tables.listing(spark, sf_mid), staged)
    merge = publish.merge_report(spark, table, new)
    after = {r.pmid: tuple(r) for r in publish.read_published(spark, table).collect()}
    kinds = {p: "inserted" if p not in before else "deleted" if p not in after else "updated" for p in before | after if before.get(p) != after.get(p)}
    doi = lambda rows, p: rows[p][1] if p in rows else None
    changes = publish.read_merge_changes(spark, merge)
    assert spark_rows(changes) == sorted(((p, kind, doi(before, p), doi(after, p)) for p, kind in kinds.items()), key=repr)
    assert len(before) + merge.inserted - merge.deleted == len(after)
    again = publish.merge_report(spark, table, new)
    assert publish.read_merge_changes(spark, again).count() == 0 and publish.read_merge_changes(spark, merge).count() == len(kinds)


def test_history_of_papers_that_leave_and_return(spark):
    """Made-up months in which a DOI passes between papers and comes back, against a fresh report per month."""
    months = [datetime.datetime(2025, 11, 30, 23, 59), datetime.datetime(2025, 12, 1), datetime.datetime(2026, 2, 2), datetime.datetime(2026, 3, 3)]
    rows = [
        staged_row(1, "a", "10.1/x", months[0], "2020"), staged_row(2, "b", "10.1/X", months[1], "2021"), staged_row(1, "c", "10.1/x", months[2], "2022"),
        staged_row(2, "d", "", months[2], "2023"), staged_row(2, "e", "10.1/y", months[3], "2024"), staged_row(3, "a", "", months[1], "2020"),
    ]
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    expected = []
    for month in sorted({at.strftime("%Y-%m") for at in months}):
        report = ranking.completeness_report(staged.filter(F.date_format("staged_at", "yyyy-MM") <= month)).collect()
        expected.append((month, len(report), *(sum(r[flag] for r in report) for flag in ranking.FLAG_COLUMNS)))
    assert spark_rows(history.completeness_over_time(staged)) == expected
    assert history.completeness_over_time(staged.limit(0)).count() == 0


def test_counts_are_exact_when_tasks_run_again():
    """Every task fails at its first attempt; local mode only repeats tasks if it is told to at the start."""
    script = """
        import sys
        from pyspark import TaskContext
        from citeflow.plans.report import publish_report
        from citeflow.schema import STAGED_SCHEMA
        from citeflow.session import build_session, work_path

        def fail_once(batches):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made up for the test")
            yield from batches

        spark = build_session(master="local[2,3]", conf={"spark.sql.warehouse.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
        rows = [(i % 50, [], [], "", "", "", [], f"10.1/{i % 40}", "", "", "2020", "f", None) for i in range(200)]
        staged = spark.createDataFrame(rows, STAGED_SCHEMA).mapInArrow(fail_once, STAGED_SCHEMA)
        print(list(publish_report(staged, work_path(spark, "report")).values()))
    """
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(script), tempfile.mkdtemp()], capture_output=True, text=True, timeout=300)
    assert "[200, 40, " in done.stdout, done.stderr[-2000:]


def test_check_sums(spark):
    """Made-up files and sidecars."""
    files = {
        "a.xml": b"abc", "a.xml.md5": b"MD5(a.xml)= 900150983CD24FB0D6963F7D28E17F72 \n", "b.xml.gz": b"", "b.xml.gz.md5": b"d41d8cd98f00b204e9800998ecf8427e",
        "c.xml": b"x", "d.XML": b"x", "e.xml": b"x", "e.xml.md5": b"\xff=", "f.xml.md5": b"=",
    }
    table = spark.createDataFrame([(name, bytearray(content)) for name, content in files.items()], "file_name string, content binary")
    assert spark_rows(xml_files.check_sums(table)) == [("a.xml", 3, "ok"), ("b.xml.gz", 0, "differs"), ("c.xml", 1, "unchecked"), ("e.xml", 1, "differs")]


def test_deletions_remove_records_up_to_their_notice(spark):
    """Made-up records before, at and after the stem of a notice."""
    records = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "a")], "pmid long, source_file string")
    deletions = spark.createDataFrame([(1, "b"), (3, "z")], "pmid long, notice string")
    kept, removed = ingest.apply_deletions(records, deletions)
    assert spark_rows(kept) == [(1, "c"), (2, "a")]
    assert spark_rows(removed) == [(1, "a", "b"), (1, "b", "b")]
    notice = "<DeleteCitation><PMID>1</PMID><PMID>x</PMID></DeleteCitation>"
    rows = [element(f"{stem}.xml", 0, notice, "DeleteCitation") for stem in "abc"] + [element("c.xml", 1, "<PubmedArticle>")]
    listing = spark.createDataFrame([(f"{s}.xml", 9, LATER, "</PubmedArticleSet>") for s in "abc"], LISTING_SCHEMA)
    assert spark_rows(ingest.latest_deletions(spark.createDataFrame(rows, ELEMENT_SCHEMA), listing)) == [(1, "b")]
