"""Citation fields as Column expressions over a parsed ``PubmedArticle``.

``ARTICLE_SCHEMA`` names only the paths the record needs, so the XML parser
skips everything else and no schema inference runs.  Text-bearing elements are
read as ``struct<_VALUE: array<string>>`` so every text run of mixed content is
kept (a scalar would keep only the last run).  Each function below takes the
parsed article struct column and returns one field; all are built-in Spark
expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeflow.functions.text import own_text

_TEXT = "struct<_VALUE: array<string>>"
_INLINE = f"array<struct<_VALUE: array<string>, i: array<{_TEXT}>>>"

ARTICLE_SCHEMA = f"""
MedlineCitation struct<
  PMID: {_TEXT},
  DateRevised: struct<Year: {_TEXT}, Month: {_TEXT}, Day: {_TEXT}>,
  Article: struct<
    Journal: struct<ISSN: {_TEXT}, Title: {_TEXT}, JournalIssue: struct<PubDate: string>>,
    ArticleTitle: struct<_VALUE: array<string>, b: {_INLINE}, sup: {_INLINE}, i: array<{_TEXT}>>,
    Abstract: struct<AbstractText: array<{_TEXT}>>,
    GrantList: struct<Grant: array<struct<GrantID: {_TEXT}>>>>,
  MeshHeadingList: struct<MeshHeading: array<struct<DescriptorName: struct<_UI: string, _Type: string>>>>,
  ChemicalList: struct<Chemical: array<struct<NameOfSubstance: struct<_UI: string>>>>>,
PubmedData struct<ArticleIdList: struct<ArticleId: array<struct<_VALUE: array<string>, _IdType: string>>>>,
_corrupt_record string
"""

DELETION_SCHEMA = f"PMID array<{_TEXT}>, _corrupt_record string"


def _in_citation(part: str) -> str:
    return f"MedlineCitation struct<{part}>, _corrupt_record string"


def _in_article(part: str) -> str:
    return _in_citation(f"Article: struct<{part}>")


def _in_journal(part: str) -> str:
    return _in_article(f"Journal: struct<{part}>")


# Schemas naming only the path one field needs.  The parser still reads (and
# checks) the whole element but builds nothing else, which makes single-field
# extraction several times cheaper than parsing the full article schema.
FIELD_SCHEMAS = {
    "pmid": _in_citation(f"PMID: {_TEXT}"),
    "date_revised": _in_citation(f"DateRevised: struct<Year: {_TEXT}, Month: {_TEXT}, Day: {_TEXT}>"),
    "journal_issn": _in_journal(f"ISSN: {_TEXT}"),
    "year": _in_journal("JournalIssue: struct<PubDate: string>"),
    "journal_title": _in_journal(f"Title: {_TEXT}"),
    "title": _in_article(f"ArticleTitle: struct<_VALUE: array<string>, b: {_INLINE}, sup: {_INLINE}, i: array<{_TEXT}>>"),
    "abstract": _in_article(f"Abstract: struct<AbstractText: array<{_TEXT}>>"),
    "grants": _in_article(f"GrantList: struct<Grant: array<struct<GrantID: {_TEXT}>>>"),
    "mesh": _in_citation("MeshHeadingList: struct<MeshHeading: array<struct<DescriptorName: struct<_UI: string, _Type: string>>>>"),
    "chemical": _in_citation("ChemicalList: struct<Chemical: array<struct<NameOfSubstance: struct<_UI: string>>>>"),
    "doi": "PubmedData struct<ArticleIdList: struct<ArticleId: array<struct<_VALUE: array<string>, _IdType: string>>>>, _corrupt_record string",
}

# Reader options: keep white space (mixed content needs it) and keep damaged
# elements as corrupt rows instead of failing the job.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

UNDATED = "0000-00-00"


def _citation(article: Column) -> Column:
    return article.getField("MedlineCitation")


def _text(element: Column) -> Column:
    return own_text(element.getField("_VALUE"))


def well_formed(article: Column) -> Column:
    """True when the element parsed as well-formed XML."""
    return article.getField("_corrupt_record").isNull()


def pmid_text(article: Column) -> Column:
    return _text(_citation(article).getField("PMID"))


def pmid(article: Column) -> Column:
    """Text of ``PMID`` as a bigint; the Version attribute is ignored.
    NULL when missing, empty or not an integer."""
    return pmid_text(article).try_cast("bigint")


def date_revised(article: Column) -> Column:
    """``Year-Month-Day`` of ``DateRevised`` exactly as written (no padding or
    validation); a missing month or day leaves an empty slot; no year gives
    ``0000-00-00``."""
    revised = _citation(article).getField("DateRevised")
    year = _text(revised.getField("Year"))
    month = F.coalesce(_text(revised.getField("Month")), F.lit(""))
    day = F.coalesce(_text(revised.getField("Day")), F.lit(""))
    return F.when(F.coalesce(year, F.lit("")) == "", F.lit(UNDATED)).otherwise(F.concat_ws("-", year, month, day))


def _journal(article: Column) -> Column:
    return _citation(article).getField("Article").getField("Journal")


def journal_issn(article: Column) -> Column:
    """Text of ``Journal/ISSN`` whatever its type attribute; '' when missing."""
    return F.coalesce(_text(_journal(article).getField("ISSN")), F.lit(""))


def journal_title(article: Column) -> Column:
    """Text of ``Journal/Title`` with entities decoded; '' when missing."""
    return F.coalesce(_text(_journal(article).getField("Title")), F.lit(""))


def publication_year(article: Column) -> Column:
    """First run of four ASCII digits in the text of ``JournalIssue/PubDate``
    and its descendants (covers ``Year`` and free-text ``MedlineDate``)."""
    pub_date = _journal(article).getField("JournalIssue").getField("PubDate")
    text = F.regexp_replace(pub_date, "<[^>]*>", "")
    return F.coalesce(F.regexp_extract(text, "([0-9]{4})", 1), F.lit(""))


def _article_ids(article: Column) -> Column:
    return article.getField("PubmedData").getField("ArticleIdList").getField("ArticleId")


def doi(article: Column, match: str = "loose") -> Column:
    """Lower-cased DOI from ``PubmedData/ArticleIdList``.

    ``loose`` takes the first entry whose IdType or text mentions ``doi`` in
    any case (so a ``pii`` valued ``DOI-77`` ahead of the DOI wins);
    ``type`` takes the first entry whose IdType is ``doi``.  '' when none.
    """
    if match == "loose":
        def hit(x):
            return F.lower(F.concat_ws(" ", F.coalesce(x.getField("_IdType"), F.lit("")), F.coalesce(_text(x), F.lit("")))).contains("doi")
    elif match == "type":
        def hit(x):
            return F.lower(F.coalesce(x.getField("_IdType"), F.lit(""))) == "doi"
    else:
        raise ValueError(f"unknown DOI match rule {match!r}")
    matches = F.filter(F.coalesce(_article_ids(article), F.array()), hit)
    first = F.try_element_at(matches, F.lit(1))
    return F.coalesce(F.lower(_text(first)), F.lit(""))


def _inline_text(children: Column) -> Column:
    """Text of ``b`` or ``sup`` children: own text, or else the text of their
    ``i`` children; repeated children joined with one space."""
    def one(child):
        own = _text(child)
        italics = F.array_join(F.transform(F.coalesce(child.getField("i"), F.array()), _text_or_empty), " ")
        return F.when(F.coalesce(own, F.lit("")) != "", own).otherwise(italics)

    return F.array_join(F.transform(children, one), " ")


def _text_or_empty(element: Column) -> Column:
    """Own text, with an empty element read as '' so joins keep its slot."""
    return F.coalesce(_text(element), F.lit(""))


def article_title(article: Column) -> Column:
    """Own text of ``ArticleTitle``; words inside inline tags are dropped.

    With no own text, the text of the ``b`` children is used, else of ``sup``,
    else of ``i``.  Text only under ``sub`` gives ''.
    """
    title = _citation(article).getField("Article").getField("ArticleTitle")
    own = _text(title)
    bold = title.getField("b")
    sup = title.getField("sup")
    italics = title.getField("i")

    def has(arr: Column) -> Column:
        return F.coalesce(F.size(arr), F.lit(0)) > 0

    return (
        F.when(F.coalesce(own, F.lit("")) != "", own)
        .when(has(bold), _inline_text(bold))
        .when(has(sup), _inline_text(sup))
        .when(has(italics), F.array_join(F.transform(italics, _text_or_empty), " "))
        .otherwise(F.lit(""))
    )


def abstract(article: Column) -> Column:
    """Own text of every ``AbstractText`` section, in order, with no separator.

    Labels, inline-tag words, copyright lines and empty sections add nothing.
    """
    sections = _citation(article).getField("Article").getField("Abstract").getField("AbstractText")
    return F.coalesce(F.array_join(F.transform(sections, _text), ""), F.lit(""))


def grant_ids(article: Column) -> Column:
    """Text of each ``GrantList/Grant/GrantID`` in order, duplicates kept;
    grants without an ID are skipped."""
    grants = _citation(article).getField("Article").getField("GrantList").getField("Grant")

    def grant_id(g):
        element = g.getField("GrantID")
        # A present but empty GrantID is the empty string; only a grant with
        # no GrantID element at all is skipped.
        return F.when(element.isNotNull(), F.coalesce(_text(element), F.lit("")))

    ids = F.transform(F.coalesce(grants, F.array()), grant_id)
    return F.filter(ids, lambda x: x.isNotNull())


def mesh_ids(article: Column) -> Column:
    """``UI`` of each descriptor in order, except ``Type="Geographic"``;
    descriptors without a UI are skipped."""
    headings = _citation(article).getField("MeshHeadingList").getField("MeshHeading")
    names = F.transform(F.coalesce(headings, F.array()), lambda h: h.getField("DescriptorName"))
    kept = F.filter(names, lambda d: ~F.coalesce(d.getField("_Type") == "Geographic", F.lit(False)) & d.getField("_UI").isNotNull())
    return F.transform(kept, lambda d: d.getField("_UI"))


def chemical_ids(article: Column) -> Column:
    """Substance ``UI`` codes that begin with ``C`` or ``c``, in order, case kept."""
    chemicals = _citation(article).getField("ChemicalList").getField("Chemical")
    uis = F.transform(F.coalesce(chemicals, F.array()), lambda c: c.getField("NameOfSubstance").getField("_UI"))
    return F.filter(uis, lambda u: F.substring(u, 1, 1).isin("C", "c"))


def record_fields(article: Column) -> dict[str, Column]:
    """All eleven record fields, in record order."""
    return {
        "pmid": pmid(article),
        "mesh": mesh_ids(article),
        "grants": grant_ids(article),
        "year": publication_year(article),
        "journal_issn": journal_issn(article),
        "journal_title": journal_title(article),
        "chemical": chemical_ids(article),
        "doi": doi(article),
        "title": article_title(article),
        "abstract": abstract(article),
        "date_revised": date_revised(article),
    }


def file_stem(name: Column) -> Column:
    """A file's stem: its name up to the first dot."""
    return F.substring_index(name, ".", 1)


def deletion_pmids(notice: Column) -> Column:
    """PMIDs named by a parsed ``DeleteCitation`` element, as bigints."""
    return F.transform(F.coalesce(notice.getField("PMID"), F.array()), lambda p: _text(p).try_cast("bigint"))


__all__ = [
    "ARTICLE_SCHEMA",
    "DELETION_SCHEMA",
    "XML_OPTIONS",
    "abstract",
    "article_title",
    "chemical_ids",
    "date_revised",
    "deletion_pmids",
    "doi",
    "file_stem",
    "grant_ids",
    "journal_issn",
    "journal_title",
    "mesh_ids",
    "pmid",
    "publication_year",
    "record_fields",
    "well_formed",
]
