"""Citation elements held in a table: one row per top-level XML element.

An element table has ``file_name``, ``record_no`` (0-based position in the
file), ``element`` (``PubmedArticle``, ``DeleteCitation`` or
``PubmedBookArticle``) and ``xml`` (the element's markup).  Parsing is a
narrow ``from_xml`` projection; the only shuffle is the removal of exact copies
of an element, done on the extracted fields rather than on the raw markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions import extract as X
from citeflow.functions.text import protect_text_runs

ARTICLE = "PubmedArticle"
DELETION = "DeleteCitation"
BOOK = "PubmedBookArticle"

_KEY = ["file_name", "record_no"]

# Minimal schema used only to test that an element is well-formed XML.
_CHECK_SCHEMA = "_probe string, _corrupt_record string"


def parse_article(xml: Column, schema: str = X.ARTICLE_SCHEMA) -> Column:
    """Parse a ``PubmedArticle`` element into the article struct (or into the
    narrower ``schema`` when only some paths are needed)."""
    return F.from_xml(protect_text_runs(xml), schema, X.XML_OPTIONS)


def ends_at_root(xml: Column, element) -> Column:
    """True when nothing but white space, comments and instructions follows the
    root element.

    The XML parser stops at the end of the first element and would accept
    trailing text or a second element, which well-formed XML does not.  Closing
    tags inside comments and CDATA sections are none, so those go first; only
    elements that hold any are copied for it."""
    name = F.lit(element) if isinstance(element, str) else element
    special = F.contains(xml, F.lit("<!")) | F.contains(xml, F.lit("<?"))
    plain = F.when(special, F.regexp_replace(xml, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", "")).otherwise(xml)
    rest = F.regexp_substr(plain, F.concat(F.lit("(?s)</"), name, F.lit(r"\s*+>.*")))
    closed = F.coalesce(rest.rlike(r"^[^>]*+>\s*+$"), F.lit(False))
    return F.coalesce(closed | plain.rlike(r"^\s*+<[^<]*/>\s*+$"), F.lit(False))


def is_well_formed(xml: Column, element=None) -> Column:
    """True when ``xml`` is one well-formed XML element (named ``element``,
    a string or a column, when given)."""
    parsed_ok = F.from_xml(xml, _CHECK_SCHEMA, X.XML_OPTIONS).getField("_corrupt_record").isNull()
    return parsed_ok if element is None else parsed_ok & ends_at_root(xml, element)


def parsed_articles(elements: DataFrame, schema: str = X.ARTICLE_SCHEMA) -> DataFrame:
    """Article elements with their parsed struct and well-formedness flag."""
    articles = elements.filter(F.col("element") == ARTICLE)
    parsed = articles.select(
        *_KEY,
        parse_article(F.col("xml"), schema).alias("article"),
        ends_at_root(F.col("xml"), ARTICLE).alias("_ends_at_root"),
    )
    well_formed = X.well_formed(F.col("article")) & F.col("_ends_at_root")
    return parsed.withColumn("well_formed", well_formed).drop("_ends_at_root")


def article_fields(
    elements: DataFrame,
    fields: dict[str, Column] | None = None,
    build=None,
    keep_damaged: bool = False,
    schema: str = X.ARTICLE_SCHEMA,
) -> DataFrame:
    """One row per distinct well-formed article element with the given fields.

    ``build`` maps the article struct column to a dict of output columns;
    exact copies of an element (same file and position) count once.  With
    ``keep_damaged`` damaged elements are kept too, flagged by a
    ``well_formed`` column (their fields are meaningless).  ``schema`` may
    narrow the parse to the paths the fields read.
    """
    parsed = parsed_articles(elements, schema)
    article = F.col("article")
    columns = build(article) if build is not None else (fields or {})
    out = parsed.select(*_KEY, "well_formed", *[c.alias(n) for n, c in columns.items()]).dropDuplicates(_KEY)
    if keep_damaged:
        return out
    # Filtering after the copy removal keeps the parse single: a predicate on
    # an aggregated column cannot be pushed below the aggregate, whereas a
    # filter on the parsed struct would be pushed into the scan and parse
    # every element a second time.
    return out.filter(F.col("well_formed")).drop("well_formed")


def _record_columns(article: Column) -> dict[str, Column]:
    cols = X.record_fields(article)
    cols["source_file"] = X.file_stem(F.col("file_name"))
    return cols


def extract_citations(elements: DataFrame) -> DataFrame:
    """The eleven-field citation record per distinct well-formed article with an
    integer PMID, plus the source stem of its file."""
    return article_fields(elements, build=_record_columns).filter(F.col("pmid").isNotNull())


def extracted_articles(elements: DataFrame, keep_damaged: bool = False) -> DataFrame:
    """Every distinct well-formed article with its record fields, including
    those without an integer PMID (``pmid`` NULL), from a single parse; with
    ``keep_damaged`` damaged articles are kept and flagged."""
    return article_fields(elements, build=_record_columns, keep_damaged=keep_damaged)


def rejected_records(elements: DataFrame) -> DataFrame:
    """Well-formed article elements that lack an integer PMID."""
    rows = article_fields(elements, {"pmid": X.pmid(F.col("article"))}, schema=X.FIELD_SCHEMAS["pmid"])
    return rows.filter(F.col("pmid").isNull()).select(*_KEY)


def element_kinds(elements: DataFrame) -> DataFrame:
    """Distinct elements with their kind and well-formedness."""
    checked = elements.select(*_KEY, "element", is_well_formed(F.col("xml"), F.col("element")).alias("well_formed"))
    return checked.dropDuplicates(_KEY)


def element_counts(elements: DataFrame) -> DataFrame:
    """Per file: well-formed articles, deletions and book articles, and damaged
    elements of any kind (counted only there)."""
    kinds = element_kinds(elements)
    ok = F.col("well_formed")
    return kinds.groupBy("file_name").agg(
        F.count_if(ok & (F.col("element") == ARTICLE)).cast("bigint").alias("articles"),
        F.count_if(ok & (F.col("element") == DELETION)).cast("bigint").alias("deletions"),
        F.count_if(ok & (F.col("element") == BOOK)).cast("bigint").alias("book_articles"),
        F.count_if(~ok).cast("bigint").alias("malformed"),
    )


def deletion_notices(elements: DataFrame) -> DataFrame:
    """(file_name, record_no, pmid) for every PMID named in a well-formed
    deletion notice."""
    notices = elements.filter(F.col("element") == DELETION).dropDuplicates(_KEY)
    parsed = notices.select(*_KEY, "xml", F.from_xml(F.col("xml"), X.DELETION_SCHEMA, X.XML_OPTIONS).alias("n"))
    # A damaged notice names nothing; folding the check into the generator
    # (instead of a filter, which would be pushed into the scan) parses once.
    ok = F.col("n._corrupt_record").isNull() & ends_at_root(F.col("xml"), DELETION)
    named = F.when(ok, X.deletion_pmids(F.col("n")))
    return parsed.select(*_KEY, F.explode(named).alias("pmid")).filter(F.col("pmid").isNotNull())
