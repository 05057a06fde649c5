from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import xml_brute_force as R
from citeflow.functions import extract as X
from citeflow.sources import elements as E

# Made-up title and abstract fragments: words with awkward characters,
# white space of several kinds, and inline markup, nested one level.
words = st.sampled_from(["Salt", "growth", "α-helix", "E. coli", "R&D", "a<b", "naïve", "14", "x"])
spaces = st.sampled_from(["", " ", "  ", "\n  ", "\t"])
tags = st.sampled_from(["i", "b", "sup", "sub", "u"])


@st.composite
def inline(draw, depth=0):
    tag = draw(tags)
    parts = []
    for _ in range(draw(st.integers(0, 2))):
        if depth == 0 and draw(st.booleans()):
            parts.append(draw(inline(depth=1)))
        else:
            parts.append(escape(draw(words)) + draw(spaces))
    return f"<{tag}>{''.join(parts)}</{tag}>"


@st.composite
def mixed(draw):
    parts = []
    for _ in range(draw(st.integers(0, 4))):
        if draw(st.booleans()):
            parts.append(draw(inline()))
        else:
            parts.append(draw(spaces) + escape(draw(words)) + draw(spaces))
        parts.append(draw(spaces))
    return "".join(parts)


@st.composite
def article(draw):
    title = draw(mixed())
    sections = []
    for _ in range(draw(st.integers(0, 3))):
        label = ' Label="AIM"' if draw(st.booleans()) else ""
        body = draw(mixed())
        sections.append(f"<AbstractText{label}>{body}</AbstractText>" if body or draw(st.booleans()) else f"<AbstractText{label}/>")
    abstract = f"<Abstract>{''.join(sections)}</Abstract>" if sections else ""
    return (
        f"<PubmedArticle><MedlineCitation><PMID>1</PMID><Article><Journal><Title>{escape(draw(words))}</Title></Journal>"
        f"<ArticleTitle>{title}</ArticleTitle>{abstract}</Article></MedlineCitation></PubmedArticle>"
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(article(), min_size=1, max_size=30))
def test_titles_and_abstracts_match_brute_force(spark, batch):
    rows = [(f"f{i}.xml", i, "PubmedArticle", xml) for i, xml in enumerate(batch)]
    df = spark.createDataFrame(rows, "file_name string, record_no int, element string, xml string")

    def build(a):
        return {"title": X.article_title(a), "abstract": X.abstract(a), "journal_title": X.journal_title(a)}

    got = {r.record_no: (r.title, r.abstract, r.journal_title) for r in E.article_fields(df, build=build).collect()}
    want = {}
    for i, xml in enumerate(batch):
        root = R.parse(xml)
        want[i] = (R.article_title(root), R.abstract(root), R.journal_title(root))
    assert got == want


# Made-up fragments for every other record field.
opt_text = st.sampled_from([None, "", " ", "03", "Jun", "2021", " 7 "])
id_types = st.sampled_from([None, "doi", "DOI", "pubmed", "pii", "pmc"])
id_values = st.sampled_from(["", "10.1/AB", "DOI-77", "12345", " 10.2/x ", "pmc1"])
uis = st.sampled_from([None, "", "D000001", "D000002", "c001", "C002", "Q1"])
types = st.sampled_from([None, "Geographic", "geographic", "Other"])


def _el(tag, text):
    if text is None:
        return ""
    return f"<{tag}>{escape(text)}</{tag}>" if text else f"<{tag}/>"


def _attr(name, value):
    return "" if value is None else f' {name}="{escape(value, {chr(34): "&quot;"})}"'


@st.composite
def full_article(draw):
    pmid = draw(st.sampled_from(["<PMID>7</PMID>", '<PMID Version="2"> 8 </PMID>', "<PMID>x</PMID>", "", "<PMID/>"]))
    revised = ""
    if draw(st.booleans()):
        revised = "<DateRevised>" + _el("Year", draw(opt_text)) + _el("Month", draw(opt_text)) + _el("Day", draw(opt_text)) + "</DateRevised>"
    pub = draw(st.sampled_from([
        "", "<PubDate/>", "<PubDate><Year>1999</Year></PubDate>", "<PubDate><MedlineDate>1998 Dec-1999 Jan</MedlineDate></PubDate>",
        "<PubDate><Year>19</Year><Month>99</Month></PubDate>", "<PubDate><Season>Spring</Season><Year>2001</Year></PubDate>",
    ]))
    issn = draw(st.sampled_from(["", "<ISSN>1234-5678</ISSN>", '<ISSN IssnType="Print"> 1-2 </ISSN>', "<ISSN/>"]))
    ids = "".join(
        f"<ArticleId{_attr('IdType', draw(id_types))}>{escape(draw(id_values))}</ArticleId>"
        for _ in range(draw(st.integers(0, 3)))
    )
    id_list = f"<PubmedData><ArticleIdList>{ids}</ArticleIdList></PubmedData>" if draw(st.booleans()) else ""
    grants = "".join(
        draw(st.sampled_from(["<Grant><GrantID>G1</GrantID></Grant>", "<Grant><GrantID/></Grant>", "<Grant><Agency>A</Agency></Grant>", "<Grant><GrantID> G 2 </GrantID></Grant>"]))
        for _ in range(draw(st.integers(0, 3)))
    )
    mesh = "".join(
        f"<MeshHeading><DescriptorName{_attr('UI', draw(uis))}{_attr('Type', draw(types))}>d</DescriptorName></MeshHeading>"
        for _ in range(draw(st.integers(0, 3)))
    )
    chem = "".join(
        f"<Chemical><NameOfSubstance{_attr('UI', draw(uis))}>s</NameOfSubstance></Chemical>"
        for _ in range(draw(st.integers(0, 3)))
    )
    return (
        f"<PubmedArticle><MedlineCitation>{pmid}{revised}<Article><Journal>{issn}<JournalIssue>{pub}</JournalIssue></Journal>"
        f"<GrantList>{grants}</GrantList></Article><ChemicalList>{chem}</ChemicalList>"
        f"<MeshHeadingList>{mesh}</MeshHeadingList></MedlineCitation>{id_list}</PubmedArticle>"
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(full_article(), min_size=1, max_size=30))
def test_every_field_matches_brute_force(spark, batch):
    rows = [(f"f{i}.xml", i, "PubmedArticle", xml) for i, xml in enumerate(batch)]
    df = spark.createDataFrame(rows, "file_name string, record_no int, element string, xml string")

    def build(a):
        cols = X.record_fields(a)
        cols["doi_type"] = X.doi(a, "type")
        return cols

    got = {r.record_no: r.asDict() for r in E.article_fields(df, build=build).collect()}
    for i, xml in enumerate(batch):
        root = R.parse(xml)
        want = R.record(root, f"f{i}.xml")
        want.pop("source_file")
        want["doi_type"] = R.doi(root, "type")
        have = {k: (list(v) if isinstance(v, list) else v) for k, v in got[i].items() if k not in ("file_name", "record_no")}
        assert have == want, xml
