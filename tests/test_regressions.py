"""Cases that once gave wrong results, on rows made up for the test."""

import datetime
import gzip
import os

import pytest
from citeflow.functions.validate import is_bare_doi, is_calendar_date
from citeflow.operators import analytics, clusters, ranking
from citeflow.plans import folders, ingest, publish, report
from citeflow.schema import ELEMENT_SCHEMA, RECORD_SCHEMA
from citeflow.session import is_missing_path, work_path
from citeflow.sources import elements, sinks, tables
from citeflow.streaming import ingest as stream_ingest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

TEXT = {"title": "t", "abstract": "a", "year": "2020", "journal_issn": "", "journal_title": "J"}


def records(spark, rows):
    """Records of (pmid, doi, date_revised, source_file) rows."""
    full = [
        TEXT | {"pmid": p, "doi": d, "date_revised": r, "source_file": f, "mesh": ["D000001", None], "grants": [], "chemical": []}
        for p, d, r, f in rows
    ]
    return spark.createDataFrame([tuple(x.get(c) for c in RECORD_SCHEMA.fieldNames()) for x in full], RECORD_SCHEMA)


def test_merges_in_a_row_equal_a_rebuild(spark):
    steps = [[(1, "10.1/a", "2020-01-02", "f1")], [(1, "10.1/b", "2020-01-01", "f2")], [(2, "10.1/a", "2021-01-01", "f3")]]
    path = work_path(spark, "published", "merges", unique=True)
    publish.publish_initial(spark, records(spark, steps[0]), path)
    for k in (1, 2):
        publish.merge_report(spark, path, records(spark, steps[k]))
        rebuilt = ranking.completeness_report(records(spark, sum(steps[: k + 1], [])))
        assert sorted(publish.read_published(spark, path).collect()) == sorted(rebuilt.collect())


def test_a_long_chain_is_one_cluster(spark):
    import random

    papers = list(range(1, 301))
    random.Random(1).shuffle(papers)
    rows = [(p, f"10.1/{k + side}", "", "f") for k, p in enumerate(papers) for side in (0, 1)]
    assert {(r.cluster, r.size) for r in clusters.record_clusters(records(spark, rows)).collect()} == {(1, 300)}


def test_small_stems_get_one_file_each(spark):
    path = work_path(spark, "staged", unique=True)
    rows = records(spark, [(i, f"10.1/{i}", "", f"stem{i % 3}") for i in range(300)]).repartition(16)
    sinks.write_staged(rows, path)
    files = spark.read.parquet(path).select("source_file", F.col("_metadata.file_path").alias("path")).distinct()
    assert {r["count"] for r in files.groupBy("source_file").count().collect()} == {1}


def test_a_final_line_break_is_no_doi_or_date(spark):
    row = spark.range(1).select(is_bare_doi(F.lit("10.1234/x\n")), is_calendar_date(F.lit("2020-01-01\n"))).first()
    assert tuple(row) == (False, False)


def test_null_codes_are_not_counted(spark):
    counted = analytics.item_frequency(records(spark, [(1, "10.1/a", "", "f")]), "mesh", "descriptor").collect()
    assert [tuple(r) for r in counted] == [("D000001", 1)]


def test_resolver_addresses_are_no_doi_prefix(spark):
    report = spark.createDataFrame([("https://doi.org/10.5/a",), ("doi:10.5/b",), ("10.5/c",)], "doi string")
    assert [tuple(r) for r in analytics.doi_prefix_counts(report).collect()] == [("10.5", 3)]


def test_only_a_missing_path_counts_as_empty(spark):
    with pytest.raises(AnalysisException) as missing:
        spark.read.parquet(os.path.join(work_path(spark), "never-written"))
    assert is_missing_path(missing.value)
    with pytest.raises(AnalysisException) as other:
        spark.range(1).select("nothing").collect()
    assert not is_missing_path(other.value)


def article(pmid, title=""):
    return (
        f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>{title}</ArticleTitle></Article>"
        "</MedlineCitation></PubmedArticle>"
    )


def element_rows(spark, rows):
    """An element table of (file_name, record_no, xml) rows."""
    modified = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(f, n, "PubmedArticle", xml, modified) for f, n, xml in rows], ELEMENT_SCHEMA)


def closed_files(spark, names):
    modified = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(n, 10, modified, "</PubmedArticleSet>") for n in names],
        "file_name string, size_bytes bigint, modified_at timestamp, tail_text string",
    )


def test_spaces_after_empty_inline_tags_stay(spark):
    rows = element_rows(spark, [("a.xml", 0, article(1, "A <i/> <b>y</b> B"))])
    assert elements.extract_citations(rows).first().title == "A   B"


def test_comments_and_spaces_may_close_an_element(spark):
    whole = article(1)
    endings = ["", " <!-- made - up -->\n", "<!---->", " text", "<!-- open", whole]
    rows = [("a.xml", n, whole + end) for n, end in enumerate(endings)]
    rows.append(("a.xml", len(endings), whole.replace("</PubmedArticle>", "</PubmedArticle >")))
    found = {r.record_no for r in elements.extract_citations(element_rows(spark, rows)).select("record_no").collect()}
    assert found == {0, 1, 2, 6}


def test_a_file_without_landed_elements_is_not_staged(spark):
    base = work_path(spark, "ingest", unique=True)
    rows = element_rows(spark, [("a.xml", 0, article(1))])
    ingest.run_ingest(spark, rows, closed_files(spark, ["a.xml", "b.xml"]), base + "/staged", base + "/manifest", resume=False)
    status = {r.file_name: r.status for r in spark.read.parquet(base + "/manifest").collect()}
    assert status == {"a.xml": "staged", "b.xml": "no_elements"}


def test_streamed_files_that_share_a_stem_keep_all_rows(spark, tmp_path):
    landing, base, checkpoint = (str(tmp_path / name) for name in ("citation_records.parquet", "base", "checkpoint"))
    listing = closed_files(spark, ["a.xml", "a.xml.gz"])
    for pmid, name in enumerate(["a.xml", "a.xml.gz"], 1):
        element_rows(spark, [(name, 0, article(pmid))]).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            stream = spark.readStream.schema(ELEMENT_SCHEMA).parquet(landing)
            stream_ingest.start_ingest_stream(spark, stream, listing, base, checkpoint)
        got = sorted(r.pmid for r in stream_ingest.read_staged_stream(spark, base).collect())
        assert got == list(range(1, pmid + 1))
    assert spark.read.parquet(base + "/manifest").select("run_no").distinct().count() == 2


def test_landed_xml_files_that_share_a_stem_keep_all_rows(spark, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    staged, manifest, checkpoint = (str(tmp_path / name) for name in ("staged", "manifest", "checkpoint"))
    for pmid, name in enumerate(["a.xml", "a.xml.gz"], 1):
        text = f"<PubmedArticleSet>\n{article(pmid)}\n</PubmedArticleSet>\n".encode()
        (folder / name).write_bytes(gzip.compress(text) if name.endswith(".gz") else text)
        folders.start_folder_stream(spark, str(folder), staged, manifest, checkpoint)
    assert sorted(r.pmid for r in tables.read_staged(spark, staged).collect()) == [1, 2]


def test_an_earlier_report_stays_readable(spark, sf_small):
    first = report.completeness_report_job(spark, sf_small)
    report.completeness_report_job(spark, sf_small)
    assert first.count() > 0


# Articles made up for the test: well-formed, but with marks where a simple search would be misled.
WELL_FORMED = [
    "<PubmedArticle><MedlineCitation><!-- </PubmedArticle> --><PMID>1</PMID></MedlineCitation></PubmedArticle>",
    "<PubmedArticle><MedlineCitation><PMID>1</PMID><X><![CDATA[</PubmedArticle>]]></X></MedlineCitation></PubmedArticle>",
    "<PubmedArticle><MedlineCitation><PMID>1</PMID></MedlineCitation></PubmedArticle><?note x?>\n",
    '<?xml version="1.0"?>\n<!-- x --> <PubmedArticle><MedlineCitation><PMID>1</PMID></MedlineCitation></PubmedArticle\n> <!-- </PubmedArticle> -->',
    "<PubmedArticle/>",
]
DAMAGED = [WELL_FORMED[0] + "x", WELL_FORMED[0] * 2, WELL_FORMED[0] + "<a/>", WELL_FORMED[0][:-1], ""]


def test_ends_are_found_past_comments_and_instructions(spark):
    table = element_rows(spark, [("a.xml", i, xml) for i, xml in enumerate(WELL_FORMED + DAMAGED)])
    found = {r.record_no: r.well_formed for r in elements.element_kinds(table).collect()}
    parsed = {r.record_no: r.well_formed for r in elements.parsed_articles(table).select("record_no", "well_formed").collect()}
    assert found == parsed == {i: i < len(WELL_FORMED) for i in range(len(WELL_FORMED + DAMAGED))}


@pytest.mark.parametrize(
    "markup, title",
    [
        ("A <i>x</i><!-- c --> <i>y</i>B", "A  B"),
        ("A<i>x</i>&#32;<i>y</i>B", "A B"),
        ("A<i>x</i>&#x20;&#10;<i>y</i>B", "A \nB"),
        ("A<em>x</em> <em>y</em>B", "A B"),
        ("A<i>x</i><![CDATA[ ]]><i>y</i>B", "A B"),
        ("A<i>x</i><?pi?> <i>y</i>B", "A B"),
        ("\ue000A \ue000\ue001\ue002&#xE000;<i>x</i> \ue000", "\ue000A \ue000\ue001\ue002\ue000 \ue000"),
        ("a > b &gt; <i>c</i> > d", "a > b >  > d"),
    ],
)
def test_no_text_is_lost_between_tags(spark, markup, title):
    table = element_rows(spark, [("a.xml", 0, article(1, markup))])
    assert [r.title for r in elements.extract_citations(table).collect()] == [title]
