import gzip
import os

import duckdb
from pyspark.sql import functions as F

from citeflow.functions import extract as X
from citeflow.plans import folders, ingest
from citeflow.sources import tables, xml_files
from table_helpers import data_root, spark_rows


def _write_folder(src, out):
    """Rebuild citation files from an element table and listing: gzip for
    .gz names, no closing tag where the listing says the file was cut short."""
    listing = dict(duckdb.sql(f"SELECT file_name, tail_text FROM read_parquet('{src}/source_files.parquet')").fetchall())
    rows = duckdb.sql(
        f"SELECT DISTINCT file_name, record_no, xml FROM read_parquet('{src}/citation_records.parquet') ORDER BY 1, 2"
    ).fetchall()
    files = {}
    for name, _, xml in rows:
        files.setdefault(name, []).append(xml)
    for name, parts in files.items():
        closed = listing.get(name, "").rstrip().endswith("</PubmedArticleSet>")
        text = '<?xml version="1.0" encoding="utf-8"?>\n<PubmedArticleSet>\n' + "\n".join(parts) + "\n"
        if closed:
            text += "</PubmedArticleSet>\n"
        data = text.encode("utf-8")
        if name.endswith(".gz"):
            data = gzip.compress(data)
        with open(os.path.join(out, name), "wb") as fh:
            fh.write(data)
    # A sidecar that must be ignored.
    with open(os.path.join(out, "notes.md5"), "w") as fh:
        fh.write("made up for the test\n")
    return files


def test_folder_ingest_matches_element_table(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    folder = tmp_path / "input"
    folder.mkdir()
    files = _write_folder(src, str(folder))
    listing = xml_files.list_sources(spark, str(folder))
    assert {r.file_name for r in listing.collect()} == set(files)

    staged, manifest = str(tmp_path / "staged"), str(tmp_path / "manifest")
    run = folders.ingest_folder(spark, str(folder), staged, manifest, resume=True)
    got = spark_rows(tables.read_staged(spark, staged).select(*ingest.RECORD_COLUMNS))
    elements = tables.elements(spark, src).filter("file_name IN ({})".format(",".join(f"'{f}'" for f in files)))
    want = spark_rows(ingest.full_ingest(elements, tables.listing(spark, src)))
    assert got == want
    assert run.failed_files

    again = folders.ingest_folder(spark, str(folder), staged, manifest, resume=True)
    assert again.staged_rows == 0 and spark_rows(again.failed) == spark_rows(run.failed)


def test_folder_to_report(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    folder = tmp_path / "input"
    folder.mkdir()
    _write_folder(src, str(folder))
    out = folders.run_folder_to_report(spark, str(folder), str(tmp_path / "staged"), str(tmp_path / "report"), str(tmp_path / "m"))
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.count() == out["steps"]["report_rows"] > 0
    data_files = [f for f in os.listdir(tmp_path / "report") if f.startswith("part-") and f.endswith(".parquet")]
    assert 1 <= len(data_files) <= 5


def test_file_elements_keep_spaces_and_catch_lost_closing_tags(spark, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    # Made-up citation files: one good, one whose first article lost its
    # closing tag, and a gzipped copy of the good one.
    good = (
        '<?xml version="1.0"?>\n<PubmedArticleSet>\n'
        "<PubmedArticle><MedlineCitation><PMID>1</PMID><Article>"
        "<ArticleTitle>A <i>x</i> <i>y</i> B</ArticleTitle></Article></MedlineCitation></PubmedArticle>\n"
        "<DeleteCitation><PMID>9</PMID></DeleteCitation>\n"
        "<PubmedArticle><MedlineCitation><PMID>2</PMID></MedlineCitation></PubmedArticle>\n"
        "</PubmedArticleSet>\n"
    )
    broken = good.replace("</MedlineCitation></PubmedArticle>\n<DeleteCitation>", "</MedlineCitation>\n<DeleteCitation>", 1)
    (folder / "good01.xml").write_text(good)
    (folder / "bad01.xml").write_text(broken)
    (folder / "zipped01.xml.gz").write_bytes(gzip.compress(good.encode()))
    staged, manifest = str(tmp_path / "staged"), str(tmp_path / "manifest")
    run = folders.ingest_folder(spark, str(folder), staged, manifest)
    assert spark_rows(run.failed) == [("bad01.xml", "malformed")]
    rows = {(r.source_file, r.pmid): r.title for r in tables.read_staged(spark, staged).collect()}
    assert rows == {("good01", 1): "A   B", ("good01", 2): "", ("zipped01", 1): "A   B", ("zipped01", 2): ""}


def test_folder_stream_stages_each_landed_file_once(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    built = tmp_path / "built"
    built.mkdir()
    files = sorted(_write_folder(src, str(built)))
    landing = tmp_path / "landing"
    landing.mkdir()
    staged, manifest, cp = str(tmp_path / "staged"), str(tmp_path / "manifest"), str(tmp_path / "cp")
    first, rest = files[:-1], files[-1:]
    for name in first:
        (landing / name).write_bytes((built / name).read_bytes())
    folders.start_folder_stream(spark, str(landing), staged, manifest, cp)
    # Another file lands after a stop; the restarted stream takes only it.
    for name in rest:
        (landing / name).write_bytes((built / name).read_bytes())
    folders.start_folder_stream(spark, str(landing), staged, manifest, cp)

    batch_staged = str(tmp_path / "batch")
    folders.ingest_folder(spark, str(built), batch_staged, str(tmp_path / "m2"), resume=False)
    got = spark_rows(tables.read_staged(spark, staged).select(*ingest.RECORD_COLUMNS))
    want = spark_rows(tables.read_staged(spark, batch_staged).select(*ingest.RECORD_COLUMNS))
    assert got == want and got
    runs = spark.read.parquet(manifest).groupBy("file_name").count().collect()
    assert all(r["count"] == 1 for r in runs)


def test_truncated_gzip_fails_only_its_file(spark, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    # Made-up files: a whole one and a gzip stream cut in half.
    articles = "".join(
        f"<PubmedArticle><MedlineCitation><PMID>{i}</PMID></MedlineCitation></PubmedArticle>\n" for i in range(1, 400)
    )
    text = f'<?xml version="1.0"?>\n<PubmedArticleSet>\n{articles}</PubmedArticleSet>\n'
    (folder / "whole01.xml").write_text(text)
    data = gzip.compress(text.encode())
    (folder / "cut01.xml.gz").write_bytes(data[: len(data) // 2])
    staged, manifest = str(tmp_path / "staged"), str(tmp_path / "manifest")
    run = folders.ingest_folder(spark, str(folder), staged, manifest)
    assert spark_rows(run.failed) == [("cut01.xml.gz", "cut_short")]
    stems = {r.source_file for r in tables.read_staged(spark, staged).select("source_file").distinct().collect()}
    assert stems == {"whole01"}


def test_file_without_articles_is_done_after_one_run(spark, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    # A made-up file holding only deletion notices.
    (folder / "deletions01.xml").write_text(
        "<PubmedArticleSet>\n<DeleteCitation><PMID>5</PMID></DeleteCitation>\n</PubmedArticleSet>\n"
    )
    staged, manifest = str(tmp_path / "staged"), str(tmp_path / "manifest")
    first = folders.ingest_folder(spark, str(folder), staged, manifest)
    assert first.staged_rows == 0 and first.failed_files == 0
    folders.ingest_folder(spark, str(folder), staged, manifest)
    entries = spark.read.parquet(manifest).collect()
    assert [(r.file_name, r.status) for r in entries] == [("deletions01.xml", "staged")]


def test_plain_xml_source_scan(spark, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    # A made-up citation file read through Spark's XML source.
    text = (
        "<PubmedArticleSet>\n"
        '<PubmedArticle><MedlineCitation><PMID Version="1">3</PMID><Article><Journal><Title>J &amp; K</Title></Journal>'
        "<ArticleTitle>Plain title</ArticleTitle></Article></MedlineCitation>"
        '<PubmedData><ArticleIdList><ArticleId IdType="doi">10.1/Q</ArticleId></ArticleIdList></PubmedData></PubmedArticle>\n'
        "<DeleteCitation><PMID>4</PMID></DeleteCitation>\n"
        "</PubmedArticleSet>\n"
    )
    (folder / "plain01.xml.gz").write_bytes(gzip.compress(text.encode()))
    article = F.col("article")
    rows = xml_files.read_articles(spark, [str(folder / "plain01.xml.gz")]).select(
        "file_name", X.pmid(article), X.doi(article), X.article_title(article), X.journal_title(article), X.well_formed(article)
    )
    assert spark_rows(rows) == [("plain01.xml.gz", 3, "10.1/q", "Plain title", "J & K", True)]
