"""How the completeness report developed while records were staged.

The report of a month covers all rows staged until its end.  Computing one
report per month would read every row once for each.  Instead, every row gets
the time in which it wins its DOI, and of those rows the times in which they
win their paper; the totals of all months follow from what changes when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.flags import lower_doi
from citeflow.operators.ranking import rank_struct, ranked_rows
from citeflow.schema import FLAG_COLUMNS


def month_of(column: str) -> Column:
    """The calendar month of a timestamp in UTC, as ``YYYY-MM``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def doi_winners_over_time(staged: DataFrame) -> DataFrame:
    """``top`` (a rank struct) per time in which it is the best row of its DOI:
    from month ``since`` until before month ``until`` (NULL: to the end).

    One row per DOI and month is all that is shuffled and sorted, however many
    rows share a DOI.
    """
    months = staged.select("*", month_of("staged_at").alias("month"))
    best = (
        ranked_rows(months, keep=["month"])
        .groupBy("doi", "month")
        .agg(F.max(rank_struct()).alias("best"))
    )
    in_order = Window.partitionBy("doi").orderBy("month")
    so_far = F.max("best").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    wins = best.withColumn("before", so_far).filter(F.col("before").isNull() | (F.col("best") > F.col("before")))
    return wins.select(F.col("best").alias("top"), F.col("month").alias("since"), F.lead("month").over(in_order).alias("until"))


def report_changes(winners: DataFrame) -> DataFrame:
    """By month, how much the report's totals change: ``month``, ``papers`` and one column per flag.

    A paper's report row can only change in months in which one of its rows
    starts or stops to win a DOI, so papers are looked at in those months alone.
    """
    rows = winners.select(F.col("top.pmid").alias("holder"), "top", "since", "until")
    turns = rows.select(F.col("holder").alias("pmid"), F.explode(F.array("since", "until")).alias("month"))
    held = F.expr("pmid <=> holder AND month >= since AND (until IS NULL OR month < until)")
    state = (
        turns.filter("month IS NOT NULL")
        .distinct()
        .join(rows, held, "left")
        .groupBy("pmid", "month")
        .agg(F.max("top").alias("top"))
        .withColumn("next", F.lead("month").over(Window.partitionBy("pmid").orderBy("month")))
    )
    shown = state.filter(F.col("top.doi") != "")
    counts = {"papers": F.lit(1)} | {flag: F.col("top").getField(flag) for flag in FLAG_COLUMNS}
    change = lambda month, sign: F.struct(F.col(month).alias("month"), *[(sign * c).alias(n) for n, c in counts.items()])
    changes = shown.select(F.explode(F.array(change("month", 1), change("next", -1))).alias("change")).select("change.*")
    return changes.filter("month IS NOT NULL").groupBy("month").agg(*[F.sum(n).alias(n) for n in counts])


def completeness_over_time(staged: DataFrame) -> DataFrame:
    """The report's totals at the end of every month in which rows were staged.

    Returns ``month`` (``YYYY-MM``, UTC), ``papers``, ``with_abstract``,
    ``with_title``, ``with_mesh`` and ``with_year``.  Totals may fall, as a newer
    revision or another holder of its DOI can push a paper out.
    """
    months = staged.select(month_of("staged_at").alias("month")).filter("month IS NOT NULL").distinct()
    changes = months.join(report_changes(doi_winners_over_time(staged.filter("staged_at IS NOT NULL"))), "month", "left")
    # One row per calendar month: the only part that runs in a single task.
    until_now = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    names = {"papers": "papers"} | {flag: flag.replace("has_", "with_") for flag in FLAG_COLUMNS}
    totals = [F.coalesce(F.sum(n).over(until_now), F.lit(0)).cast("bigint").alias(shown) for n, shown in names.items()]
    return changes.select("month", *totals)


def consolidated_records(staged: DataFrame) -> DataFrame:
    """One record per paper, each part from the newest revision that has it.

    A revision is what a paper's rows of one ``date_revised`` and ``source_file``
    say; where they differ, the greatest value counts.  Returns ``pmid``,
    ``doi`` (lower-cased), ``title``, ``abstract``, ``year``, ``mesh`` (without
    NULL items) and ``recovered``: the parts, joined by commas, that the newest
    revision lacks.  What no revision has is empty.
    """
    values = {name: F.coalesce(name, F.lit("")) for name in ("doi", "title", "abstract", "year")}
    values |= {"doi": lower_doi("doi"), "mesh": F.coalesce(F.array_compact("mesh"), F.array().cast("array<string>"))}
    revision = F.struct("date_revised", "source_file")
    rows = staged.select("pmid", revision.alias("revision"), *[value.alias(name) for name, value in values.items()])
    filled = {name: F.col(name) != "" if name != "mesh" else F.size(name) > 0 for name in values}
    newest = {name: F.max(F.when(has, F.struct("revision", name))).alias(name) for name, has in filled.items()}
    papers = rows.groupBy("pmid").agg(F.max("revision").alias("revision"), *newest.values())
    part = {name: F.col(name).getField(name) for name in values}
    recovered = [F.when(F.col(name).getField("revision") != F.col("revision"), F.lit(name)) for name in values]
    return papers.select(
        "pmid",
        *[F.coalesce(part[name], F.lit("") if name != "mesh" else F.array().cast("array<string>")).alias(name) for name in values],
        F.concat_ws(",", *recovered).alias("recovered"),
    )
