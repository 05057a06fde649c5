"""Revision ranking, deduplication and the completeness report.

Every staged row is ranked by ``date_revised, source_file, pmid, doi`` and the
four presence flags, all descending, with text compared as text.  Because the
rank key *is* the whole projected row, "keep the top-ranked row per key" is a
plain grouped ``max`` of one struct.  That is an ordinary aggregate with a
map-side partial step, so a hot key (all empty DOIs form one group; one paper
may be revised many times) is reduced to one row per map partition before the
shuffle, and no single task ever holds a whole group.

Abstracts and titles are reduced to 0/1 flags before the first shuffle, so
only eight narrow columns ever cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.flags import lower_doi, with_presence_flags
from citeflow.schema import FLAG_COLUMNS, RANK_COLUMNS, REPORT_COLUMNS

DOI_FIRST = "doi_first"
LATEST_FIRST = "latest_first"


def ranked_rows(staged: DataFrame, mesh_as_text: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project staged records to the eight rank columns, and those of ``keep``.

    The DOI is lower-cased (NULL read as ''), the flags are computed, and
    everything else is pruned, so the Parquet scan reads only the columns the
    ranking needs.
    """
    flagged = with_presence_flags(staged, mesh_as_text=mesh_as_text)
    return flagged.select(
        F.col("date_revised"),
        F.col("source_file"),
        F.col("pmid"),
        lower_doi("doi").alias("doi"),
        *[F.col(c) for c in FLAG_COLUMNS],
        *keep,
    )


def rank_struct(columns: list[str] | None = None) -> Column:
    """The rank key as one struct; struct ordering is field by field."""
    return F.struct(*[F.col(c) for c in (columns or RANK_COLUMNS)])


def keep_top(ranked: DataFrame, key: str) -> DataFrame:
    """Keep the top-ranked row per ``key`` value (NULL keys form one group).

    Exact repeated rows act as one because they carry the same rank struct.
    """
    top = ranked.groupBy(key).agg(F.max(rank_struct()).alias("_top"))
    return top.select("_top.*")


def dedup_by_doi(ranked: DataFrame) -> DataFrame:
    """One row per lower-cased DOI; all empty DOIs form one group."""
    return keep_top(ranked, "doi")


def latest_revision(ranked: DataFrame) -> DataFrame:
    """Each paper's latest revision: greatest rank per pmid.

    Undated rows (``0000-00-00``) lose to any dated one because the date is
    compared as text, and ties are broken by the remaining rank columns.
    """
    return keep_top(ranked, "pmid")


def require_doi(df: DataFrame, column: str = "doi") -> DataFrame:
    """Keep rows whose DOI is non-NULL and not ''."""
    return df.filter(F.col(column) != "")


@dataclass
class ReportSteps:
    """The stages of the completeness report, each a lazy DataFrame."""

    ranked: DataFrame
    first: DataFrame
    second: DataFrame
    report: DataFrame


def report_steps(ranked: DataFrame, order: str = DOI_FIRST) -> ReportSteps:
    """Build the report's steps in the chosen order.

    ``doi_first`` keeps one row per DOI, then the latest per pmid;
    ``latest_first`` the latest per pmid, then one row per DOI.  Empty DOIs are
    dropped last in both orders, because the surviving empty-DOI row can
    outrank an older row of its own pmid.
    """
    if order == DOI_FIRST:
        first = dedup_by_doi(ranked)
        second = latest_revision(first)
    elif order == LATEST_FIRST:
        first = latest_revision(ranked)
        second = dedup_by_doi(first)
    else:
        raise ValueError(f"unknown order {order!r}; use {DOI_FIRST!r} or {LATEST_FIRST!r}")
    report = require_doi(second).select(*REPORT_COLUMNS)
    return ReportSteps(ranked=ranked, first=first, second=second, report=report)


def completeness_report(staged: DataFrame, order: str = DOI_FIRST, mesh_as_text: bool = False) -> DataFrame:
    """(pmid, doi, has_abstract, has_title, has_mesh, has_year) per surviving paper."""
    return report_steps(ranked_rows(staged, mesh_as_text=mesh_as_text), order).report


def survivors(staged: DataFrame, columns: list[str], order: str = DOI_FIRST) -> DataFrame:
    """Staged rows that the report keeps, with extra columns of the chosen row.

    The report itself carries only rank columns.  Analyses that need more of
    the surviving row (journal, year, lists) carry those columns as a payload
    through the same two aggregations as the last field of the ranked struct,
    so no join back to the staged table is needed.  Rows tied on every rank
    column are then ordered by the payload too, which keeps the pick
    deterministic.
    """
    flagged = with_presence_flags(staged).withColumn("doi", lower_doi("doi"))
    payload = F.struct(*[F.col(c) for c in columns])
    rows = flagged.select(*RANK_COLUMNS, payload.alias("_payload"))

    def top(df: DataFrame, key: str) -> DataFrame:
        agg = df.groupBy(key).agg(F.max(F.struct(*RANK_COLUMNS, "_payload")).alias("_top"))
        return agg.select("_top.*")

    if order == DOI_FIRST:
        out = top(top(rows, "doi"), "pmid")
    else:
        out = top(top(rows, "pmid"), "doi")
    out = out.filter(F.col("doi") != "")
    return out.select(*RANK_COLUMNS, *[F.col("_payload").getField(c).alias(c) for c in columns if c not in RANK_COLUMNS])


def counted_steps(staged: DataFrame, order: str = DOI_FIRST) -> DataFrame:
    """The rows left after the report's two aggregations (``_top``), each with
    how many staged rows (``_rows``) and rows of the first step (``_first``)
    went into it.

    The counts are part of the data, so a stage that runs again after a loss
    cannot count twice.
    """
    first, second = ("doi", "pmid") if order == DOI_FIRST else ("pmid", "doi")
    once = ranked_rows(staged).groupBy(first).agg(F.max(rank_struct()).alias("_top"), F.count(F.lit(1)).alias("_rows"))
    return (
        once.select("_top.*", "_rows")
        .groupBy(second)
        .agg(F.max(rank_struct()).alias("_top"), F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_first"))
    )


def report_of(steps: DataFrame) -> DataFrame:
    """The report's rows among those of ``counted_steps``."""
    return require_doi(steps.select("_top.*")).select(*REPORT_COLUMNS)


def add_up(steps: DataFrame, order: str = DOI_FIRST) -> DataFrame:
    """Row counts at each stage of the report as one row, from ``counted_steps``."""
    after_first, after_second = F.coalesce(F.sum("_first"), F.lit(0)), F.count(F.lit(1))
    if order != DOI_FIRST:
        after_first, after_second = after_second, after_first
    return steps.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("input_rows"),
        after_first.alias("after_doi_dedup"),
        after_second.alias("after_latest"),
        F.count_if(F.col("_top.doi") != "").alias("report_rows"),
    )


def stage_counts(staged: DataFrame, order: str = DOI_FIRST) -> DataFrame:
    """Row counts at each stage of the report as one row."""
    return add_up(counted_steps(staged, order), order)


def superseded_records(staged: DataFrame) -> DataFrame:
    """Distinct (pmid, doi, date_revised, source_file) tuples that lost to a
    higher-ranked revision of the same paper.

    One aggregate makes the distinct tuples, each with its best flags (the
    rest of its rank); the winning tuple per pmid is taken from those, and an
    anti-join on all four columns removes it.  The tuples are hash-partitioned
    on all four columns, so a paper with very many revisions is spread over
    many tasks, and the anti-join reuses that partitioning.
    """
    keys = ["pmid", "doi", "date_revised", "source_file"]
    tuples = ranked_rows(staged).groupBy(*keys).agg(F.max(F.struct(*FLAG_COLUMNS)).alias("_flags"))
    winners = keep_top(tuples.select(*keys, "_flags.*"), "pmid").select(*keys)
    return tuples.select(*keys).join(winners, keys, "left_anti")
