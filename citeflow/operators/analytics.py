"""Aggregate analyses of staged and reported citations.

All operators are grouped aggregates with map-side partial aggregation, so a
hot group (one journal holds a tenth of the papers; all empty DOIs form one
group) is pre-reduced in every map task before the shuffle.  Where a result
lists members of a group (the pmids sharing a DOI), the members are made
distinct first, so the list is exactly as long as the output requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.flags import lower_doi
from citeflow.functions.validate import is_bare_doi, is_calendar_date, title_key
from citeflow.operators import ranking
from citeflow.schema import FLAG_COLUMNS

#: What may stand before a DOI: a resolver's address or the scheme.
DOI_WRAPPING = r"^(https?://(dx[.])?doi[.]org/|doi: *)"


def _with_counts(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("papers"),
        *[F.sum(F.col(f)).cast("bigint").alias(f.replace("has_", "with_")) for f in FLAG_COLUMNS],
    )


def completeness_by(staged: DataFrame, column: str) -> DataFrame:
    """Survivors of the report counted per value of ``column`` (NULL as '')."""
    kept = ranking.survivors(staged, [column])
    return _with_counts(kept.groupBy(F.coalesce(F.col(column), F.lit("")).alias(column)))


def missing_metadata(report: DataFrame) -> DataFrame:
    """Reported papers lacking a feature, naming the missing ones in order."""
    names = [F.when(F.col(f) == 0, F.lit(f.replace("has_", ""))) for f in FLAG_COLUMNS]
    lacking = report.filter(" OR ".join(f"{f} = 0" for f in FLAG_COLUMNS))
    return lacking.select("pmid", "doi", F.concat_ws(",", *names).alias("missing"))


def doi_conflicts(staged: DataFrame) -> DataFrame:
    """Lower-cased DOIs carried by two or more distinct pmids."""
    pairs = staged.filter(F.col("doi") != "").select(F.lower("doi").alias("doi"), "pmid").distinct()
    grouped = pairs.groupBy("doi").agg(F.array_sort(F.collect_list("pmid")).alias("pmids"))
    return grouped.withColumn("n_pmids", F.size("pmids").cast("bigint")).filter(F.col("n_pmids") >= 2)


def doi_changes(staged: DataFrame) -> DataFrame:
    """Papers whose staged revisions carry more than one lower-cased DOI."""
    pairs = staged.select("pmid", lower_doi("doi").alias("doi")).distinct()
    grouped = pairs.groupBy("pmid").agg(F.array_sort(F.collect_list("doi")).alias("dois"))
    return grouped.filter(F.size("dois") >= 2)


def revision_history(staged: DataFrame) -> DataFrame:
    return staged.groupBy("pmid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.min("date_revised").alias("first_revised"),
        F.max("date_revised").alias("last_revised"),
    )


def item_frequency(staged: DataFrame, list_column: str, out_column: str) -> DataFrame:
    """Survivors per item of a list column, each paper counted once per item."""
    kept = ranking.survivors(staged, [list_column])
    items = kept.select(F.explode(F.array_distinct(F.col(list_column))).alias(out_column))
    return items.filter(F.col(out_column).isNotNull()).groupBy(out_column).agg(F.count(F.lit(1)).alias("papers"))


def _ordered_pairs(codes):
    """All pairs (a, b) with a < b of a sorted, distinct array, as structs.

    The pairs of one paper are quadratic in that paper's descriptor count,
    which the record format bounds (a descriptor list is tens of codes)."""
    indexed = F.transform(codes, lambda x, i: F.struct(x.alias("a"), i.alias("i")))
    return F.flatten(
        F.transform(
            indexed,
            lambda s: F.transform(
                F.slice(codes, s.getField("i") + 2, F.size(codes)),
                lambda y: F.struct(s.getField("a").alias("descriptor_a"), y.alias("descriptor_b")),
            ),
        )
    )


def mesh_cooccurrence(staged: DataFrame) -> DataFrame:
    """Survivors per unordered pair of distinct descriptors appearing together."""
    kept = ranking.survivors(staged, ["mesh"])
    codes = F.array_sort(F.array_distinct(F.filter(F.col("mesh"), lambda x: x.isNotNull())))
    pairs = kept.select(F.explode(_ordered_pairs(codes)).alias("p")).select("p.*")
    return pairs.groupBy("descriptor_a", "descriptor_b").agg(F.count(F.lit(1)).alias("papers"))


def issn_title_conflicts(staged: DataFrame) -> DataFrame:
    """ISSNs staged with two or more distinct journal names."""
    pairs = (
        staged.filter((F.col("journal_issn") != "") & F.col("journal_title").isNotNull())
        .select("journal_issn", "journal_title")
        .distinct()
    )
    grouped = pairs.groupBy("journal_issn").agg(F.array_sort(F.collect_list("journal_title")).alias("titles"))
    return grouped.withColumn("n_titles", F.size("titles").cast("bigint")).filter(F.col("n_titles") >= 2)


def invalid_date_revised(staged: DataFrame) -> DataFrame:
    """Revision-date texts that are not proper calendar dates, with row counts."""
    counts = staged.groupBy("date_revised").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(~is_calendar_date(F.col("date_revised")))


def invalid_doi(staged: DataFrame) -> DataFrame:
    """Lower-cased staged DOIs without the bare ``10.prefix/suffix`` form."""
    dois = staged.filter(F.col("doi") != "").select(F.lower("doi").alias("doi"))
    counts = dois.groupBy("doi").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(~is_bare_doi(F.col("doi")))


def duplicate_titles(staged: DataFrame) -> DataFrame:
    """Titles, ignoring case and spacing, shared by two or more pmids."""
    keyed = staged.select(title_key(F.col("title")).alias("title_key"), "pmid")
    pairs = keyed.filter(F.col("title_key") != "").distinct()
    grouped = pairs.groupBy("title_key").agg(F.array_sort(F.collect_list("pmid")).alias("pmids"))
    return grouped.filter(F.size("pmids") >= 2)


def abstract_length_by_journal(staged: DataFrame) -> DataFrame:
    """Per journal: survivors, those with an abstract, and mean and greatest
    abstract length in code points.  Only the length travels, never the text."""
    with_len = staged.withColumn("abstract_chars", F.length("abstract"))
    kept = ranking.survivors(with_len, ["journal_title", "abstract_chars"])
    chars = F.when(F.col("abstract_chars") > 0, F.col("abstract_chars"))
    grouped = kept.groupBy(F.coalesce(F.col("journal_title"), F.lit("")).alias("journal_title"))
    return grouped.agg(
        F.count(F.lit(1)).alias("papers"),
        F.count(chars).alias("with_abstract"),
        F.avg(chars).alias("mean_chars"),
        F.max(chars).cast("bigint").alias("max_chars"),
    )


def top_journals_missing_abstract(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` journals with the most reported papers lacking an abstract.

    The limit is the feature: Spark takes the top ``k`` per partition and
    merges them, so no global sort runs; ranks are numbered over the final
    ``k`` rows only."""
    kept = ranking.survivors(staged, ["journal_title"])
    grouped = kept.groupBy(F.coalesce(F.col("journal_title"), F.lit("")).alias("journal_title")).agg(
        F.count_if(F.col("has_abstract") == 0).alias("missing"),
        F.count(F.lit(1)).alias("papers"),
    )
    top = grouped.filter(F.col("missing") > 0).orderBy(F.col("missing").desc(), F.col("journal_title").asc()).limit(k)
    order = Window.orderBy(F.col("missing").desc(), F.col("journal_title").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "journal_title", "missing", "papers")


def report_provenance(staged: DataFrame) -> DataFrame:
    """Per staged stem: its staged rows and the reported papers whose winning
    row it supplied.  A stem that supplies nothing is wholly superseded."""
    steps = ranking.report_steps(ranking.ranked_rows(staged))
    supplied = ranking.require_doi(steps.second)
    papers = supplied.groupBy("source_file").agg(F.count(F.lit(1)).alias("papers"))
    rows = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = rows.join(papers, "source_file", "left")
    return joined.select("source_file", "staged_rows", F.coalesce(F.col("papers"), F.lit(0)).cast("bigint").alias("papers"))


def doi_prefix_counts(report: DataFrame) -> DataFrame:
    """Reported papers per DOI registrant prefix (the text before the first
    '/'; '' when the DOI has none).  A resolver address or ``doi:`` before the
    DOI doesn't count as its prefix."""
    doi = F.regexp_replace(F.trim("doi"), DOI_WRAPPING, "")
    prefix = F.when(doi.contains("/"), F.substring_index(doi, "/", 1)).otherwise(F.lit(""))
    return report.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("papers"))


def completeness_rollup(staged: DataFrame) -> DataFrame:
    """Reported papers and their metadata counts per (journal, year), with a
    subtotal per journal (year NULL) and a grand total (both NULL), from one
    rollup aggregate.  ``level`` is 0 for detail rows, 1 for journal
    subtotals and 2 for the grand total."""
    kept = ranking.survivors(staged, ["journal_title", "year"]).select(
        F.coalesce(F.col("journal_title"), F.lit("")).alias("journal_title"),
        F.coalesce(F.col("year"), F.lit("")).alias("year"),
        *FLAG_COLUMNS,
    )
    rolled = kept.rollup("journal_title", "year").agg(
        F.count(F.lit(1)).alias("papers"),
        *[F.sum(F.col(f)).cast("bigint").alias(f.replace("has_", "with_")) for f in FLAG_COLUMNS],
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("journal_title", "year", level.alias("level"), "papers", "with_abstract", "with_title", "with_mesh", "with_year")
