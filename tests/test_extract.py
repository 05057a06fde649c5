import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import xml_brute_force as R
from citeflow.functions import extract as X
from citeflow.plans import extraction
from citeflow.sources import elements as E
from table_helpers import data_root


def _distinct_elements(path):
    return duckdb.sql(
        f"SELECT DISTINCT file_name, record_no, element, xml FROM read_parquet('{path}/citation_records.parquet')"
    ).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_records_match_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    # Keyed extraction with every field and both DOI rules.
    def build(a):
        cols = X.record_fields(a)
        cols["source_file"] = X.file_stem(F.col("file_name"))
        cols["doi_type"] = X.doi(a, "type")
        return cols

    got = {(r.file_name, r.record_no): r.asDict() for r in E.article_fields(spark.read.parquet(f"{path}/citation_records.parquet"), build=build).collect()}
    want = {}
    for fn, no, kind, xml in _distinct_elements(path):
        root = R.parse(xml) if kind == "PubmedArticle" else None
        if root is not None:
            rec = R.record(root, fn)
            rec["doi_type"] = R.doi(root, "type")
            want[(fn, no)] = rec
    assert set(got) == set(want)
    bad = collections.Counter()
    for key, rec in want.items():
        for field, value in rec.items():
            g = got[key][field]
            if (list(g) if isinstance(g, list) else g) != value:
                bad[field] += 1
    assert not bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_citations_and_rejections_partition_articles(spark, folder):
    path = os.path.join(data_root(), folder)
    records = extraction.extract_citations_job(spark, path)
    rejected = extraction.rejected_records_job(spark, path)
    pmids = extraction.extract_pmid_job(spark, path)
    assert records.count() + rejected.count() == pmids.count()
    nulls = records.select([F.count_if(F.col(c).isNull()).alias(c) for c in records.columns]).collect()[0]
    assert sum(nulls) == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_element_counts_match_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for fn, no, kind, xml in _distinct_elements(path):
        slot = want[fn]
        if R.parse(xml) is None:
            slot[3] += 1
        else:
            slot[{"PubmedArticle": 0, "DeleteCitation": 1, "PubmedBookArticle": 2}[kind]] += 1
    got = {r.file_name: [r.articles, r.deletions, r.book_articles, r.malformed] for r in extraction.article_element_counts_job(spark, path).collect()}
    assert got == dict(want)


def test_deletion_notices_match_brute_force(spark):
    path = os.path.join(data_root(), "odd")
    staged = {r[0] for r in duckdb.sql(f"SELECT DISTINCT pmid FROM read_parquet('{path}/staged_citations.parquet')").fetchall()}
    notices = collections.defaultdict(set)
    for fn, no, kind, xml in _distinct_elements(path):
        root = R.parse(xml) if kind == "DeleteCitation" else None
        if root is None:
            continue
        for p in root.findall("PMID"):
            text = (p.text or "").strip()
            if text.isdigit():
                notices[int(text)].add((fn, no))
    want = {p: (len(v), p in staged) for p, v in notices.items()}
    got = {r.pmid: (r.notices, r.staged) for r in extraction.deletion_notices_job(spark, path).collect()}
    assert got == want


# Elements made up for the test, one edge case each.
def _article(title="<ArticleTitle>T</ArticleTitle>", extra="", ids="", pmid='<PMID Version="1">101</PMID>', journal="<Journal><Title>J</Title></Journal>", head=""):
    return (
        f"<PubmedArticle><MedlineCitation>{pmid}{head}<Article>{journal}{title}{extra}</Article></MedlineCitation>"
        f"<PubmedData><ArticleIdList>{ids}</ArticleIdList></PubmedData></PubmedArticle>"
    )


EDGE_CASES = [
    ("pmid", _article(pmid="<PMID>7</PMID>"), 7),
    ("pmid", _article(pmid=""), None),
    ("date_revised", _article(head="<DateRevised><Year>2020</Year></DateRevised>"), "2020--"),
    ("date_revised", _article(head="<DateRevised><Year>2020</Year><Month></Month><Day>09</Day></DateRevised>"), "2020--09"),
    ("date_revised", _article(), "0000-00-00"),
    ("journal_issn", _article(journal="<Journal><ISSN>1-2</ISSN></Journal>"), "1-2"),
    ("year", _article(journal="<Journal><JournalIssue><PubDate><MedlineDate>1998 Dec-1999 Jan</MedlineDate></PubDate></JournalIssue></Journal>"), "1998"),
    ("year", _article(journal="<Journal><JournalIssue><PubDate><Season>Spring</Season></PubDate></JournalIssue></Journal>"), ""),
    ("doi", _article(ids='<ArticleId IdType="doi">10.1/AB</ArticleId>'), "10.1/ab"),
    ("doi", _article(ids='<ArticleId IdType="pii">DOI-77</ArticleId><ArticleId IdType="doi">10.1/x</ArticleId>'), "doi-77"),
    ("doi_type", _article(ids='<ArticleId IdType="pii">DOI-77</ArticleId><ArticleId IdType="DOI">10.1/X</ArticleId>'), "10.1/x"),
    ("journal_title", _article(journal="<Journal/>"), ""),
    ("journal_title", _article(journal="<Journal><Title>A &amp; B</Title></Journal>"), "A & B"),
    ("title", _article(title="<ArticleTitle>Role of <i>E. coli</i> in soil</ArticleTitle>"), "Role of  in soil"),
    ("title", _article(title="<ArticleTitle><b>Bold</b></ArticleTitle>"), "Bold"),
    ("title", _article(title="<ArticleTitle><b><i>Both</i></b></ArticleTitle>"), "Both"),
    ("title", _article(title="<ArticleTitle><sup>14</sup></ArticleTitle>"), "14"),
    ("title", _article(title="<ArticleTitle><i>A</i><i>B</i></ArticleTitle>"), "A B"),
    ("title", _article(title="<ArticleTitle><sub>2</sub></ArticleTitle>"), ""),
    ("title", _article(title="<ArticleTitle><i></i><i>B</i></ArticleTitle>"), " B"),
    ("title", _article(title="<ArticleTitle>A <i>x</i> <i>y</i> B</ArticleTitle>"), "A   B"),
    ("title", _article(title="<ArticleTitle>Salt &amp; &lt;growth&gt; &#945;</ArticleTitle>"), "Salt & <growth> α"),
    ("abstract", _article(extra="<Abstract><AbstractText>One <b>x</b> two.</AbstractText></Abstract>"), "One  two."),
    ("abstract", _article(extra="<Abstract><AbstractText>A.</AbstractText><AbstractText/><AbstractText>B.</AbstractText></Abstract>"), "A.B."),
    ("abstract", _article(extra='<Abstract><AbstractText Label="A"/><CopyrightInformation>(c)</CopyrightInformation></Abstract>'), ""),
    ("grants", _article(extra="<GrantList><Grant><Agency>F</Agency></Grant></GrantList>"), []),
    ("grants", _article(extra="<GrantList><Grant><GrantID/></Grant><Grant><Agency>F</Agency></Grant><Grant><GrantID> G2 </GrantID></Grant></GrantList>"), ["", "G2"]),
    ("grants", _article(extra="<GrantList><Grant><GrantID>G1</GrantID></Grant><Grant><GrantID>G1</GrantID></Grant></GrantList>"), ["G1", "G1"]),
]

_OUTSIDE_ARTICLE = [
    ("mesh", '<MeshHeadingList><MeshHeading><DescriptorName UI="D5" Type="Geographic">Peru</DescriptorName></MeshHeading></MeshHeadingList>', []),
    ("mesh", '<MeshHeadingList><MeshHeading><DescriptorName UI="D1">a</DescriptorName></MeshHeading><MeshHeading><DescriptorName>b</DescriptorName></MeshHeading><MeshHeading><DescriptorName UI="D2">c</DescriptorName><QualifierName UI="Q1">q</QualifierName></MeshHeading></MeshHeadingList>', ["D1", "D2"]),
    ("chemical", '<ChemicalList><Chemical><NameOfSubstance UI="c1">x</NameOfSubstance></Chemical><Chemical><NameOfSubstance UI="D2">y</NameOfSubstance></Chemical><Chemical><NameOfSubstance UI="C3">z</NameOfSubstance></Chemical></ChemicalList>', ["c1", "C3"]),
]


def test_edge_cases(spark):
    rows = [(f"f{i}.xml", 0, "PubmedArticle", xml) for i, (_, xml, _) in enumerate(EDGE_CASES)]
    for j, (_, inner, _) in enumerate(_OUTSIDE_ARTICLE):
        xml = f"<PubmedArticle><MedlineCitation><PMID>5</PMID>{inner}</MedlineCitation></PubmedArticle>"
        rows.append((f"g{j}.xml", 0, "PubmedArticle", xml))
    expected = [e[0] for e in EDGE_CASES] + [e[0] for e in _OUTSIDE_ARTICLE]
    values = [e[2] for e in EDGE_CASES] + [e[2] for e in _OUTSIDE_ARTICLE]
    df = spark.createDataFrame(rows, "file_name string, record_no int, element string, xml string")

    def build(a):
        cols = X.record_fields(a)
        cols["doi_type"] = X.doi(a, "type")
        return cols

    got = {r.file_name: r.asDict() for r in E.article_fields(df, build=build).collect()}
    for (name, *_), field, value in zip(rows, expected, values):
        g = got[name][field]
        assert (list(g) if isinstance(g, list) else g) == value, (name, field)


def test_damaged_elements_are_not_articles(spark):
    # Damaged markup made up for the test: an unclosed tag and a cut-off element.
    rows = [
        ("a.xml", 0, "PubmedArticle", "<PubmedArticle><MedlineCitation><PMID>1</PMID></MedlineCitation></PubmedArticle>"),
        ("a.xml", 1, "PubmedArticle", "<PubmedArticle><MedlineCitation><PMID>2</PMID><Article><Language>x</Language</Article></MedlineCitation></PubmedArticle>"),
        ("a.xml", 2, "PubmedArticle", "<PubmedArticle><MedlineCitation><PMID>3</PMID><Art"),
        ("a.xml", 2, "PubmedArticle", "<PubmedArticle><MedlineCitation><PMID>3</PMID><Art"),
        ("a.xml", 3, "PubmedArticle", "<PubmedArticle><MedlineCitation><PMID>4</PMID></MedlineCitation></PubmedArticle>junk"),
        ("a.xml", 4, "PubmedArticle", "<PubmedArticle><MedlineCitation><PMID>5</PMID></MedlineCitation></PubmedArticle><X/>"),
        ("a.xml", 5, "DeleteCitation", "<DeleteCitation><PMID>6</PMID></DeleteCitation>\n "),
        ("a.xml", 6, "DeleteCitation", "<DeleteCitation><PMID>7</PMID></DeleteCitation>tail"),
    ]
    df = spark.createDataFrame(rows, "file_name string, record_no int, element string, xml string")
    assert [r.pmid for r in E.extract_citations(df).collect()] == [1]
    counts = E.element_counts(df).collect()[0]
    assert (counts.articles, counts.deletions, counts.malformed) == (1, 1, 5)
    assert [r.pmid for r in E.deletion_notices(df).collect()] == [6]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_single_field_schemas_give_the_same_values(spark, folder):
    path = os.path.join(data_root(), folder)
    elements = spark.read.parquet(f"{path}/citation_records.parquet")
    full = {(r.file_name, r.record_no): r.asDict() for r in E.article_fields(elements, build=lambda a: X.record_fields(a)).collect()}
    jobs = {
        "pmid": extraction.extract_pmid_job, "date_revised": extraction.extract_date_revised_job,
        "journal_issn": extraction.extract_journal_issn_job, "year": extraction.extract_publication_year_job,
        "doi": extraction.extract_doi_job, "journal_title": extraction.extract_journal_title_job,
        "title": extraction.extract_article_title_job, "abstract": extraction.extract_abstract_job,
        "grants": extraction.extract_grant_ids_job, "mesh": extraction.extract_mesh_ids_job,
        "chemical": extraction.extract_chemical_ids_job,
    }
    for name, job in jobs.items():
        got = {(r.file_name, r.record_no): r[name] for r in job(spark, path).collect()}
        assert got == {k: v[name] for k, v in full.items()}, name


def test_damage_is_judged_like_a_strict_xml_parser(spark):
    import random

    path = os.path.join(data_root(), "sf0.001")
    base = [r[0] for r in duckdb.sql(
        f"SELECT DISTINCT xml FROM read_parquet('{path}/citation_records.parquet') WHERE element = 'PubmedArticle' ORDER BY 1 LIMIT 12"
    ).fetchall()]
    rng = random.Random(11)
    cases = []
    # Damaged markup made up for the test from real-shaped articles.
    for x in base:
        cases += [
            x,
            x[: rng.randrange(10, len(x))],
            x.replace("</ArticleTitle>", "", 1),
            x.replace("<ArticleTitle>", "<ArticleTitle>R&D ", 1),
            x.replace("<ArticleTitle>", "<ArticleTitle>a < b ", 1),
            x + "trailing",
            x + "<Extra/>",
            x.replace("<ArticleTitle>", "<ArticleTitle>&nbsp;", 1),
            x.replace("<PMID", "<PMID a='1' a='2'", 1),
        ]
    rows = [("f.xml", i, "PubmedArticle", c) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "file_name string, record_no int, element string, xml string")
    got = {r.record_no: r.well_formed for r in E.element_kinds(df).collect()}
    parsed = {r.record_no: r.well_formed for r in E.parsed_articles(df).select("record_no", "well_formed").collect()}
    want = {i: R.parse(c) is not None for i, c in enumerate(cases)}
    assert got == want and parsed == want
