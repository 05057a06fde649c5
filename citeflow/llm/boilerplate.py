"""Removal of lines that a site repeats across its pages, and of long passages that texts share anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.text import body, count_words, documents
from citeflow.session import materialise

#: A line with more words is a passage. Sites don't repeat these by the page, so they are counted over all texts.
LONGEST_LINE = 50


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _keys(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, "\n"), lambda line: F.trim(line) != ""), _key)


def _pages(docs: DataFrame, host: str, text: str) -> DataFrame:
    """Each distinct text of a host once: site, page (a hash of its lines), and the distinct hashes of lines and passages."""
    filled = F.filter(F.split(body(text), "\n"), lambda line: F.trim(line) != "")
    long = F.array_distinct(F.transform(F.filter(filled, lambda line: count_words(line) > LONGEST_LINE), _key))
    return (
        docs.select(F.col(host).alias("site"), _keys(body(text)).alias("keys"), long.alias("passages"))
        .select("site", F.xxhash64("keys").alias("page"), F.array_except("keys", "passages").alias("lines"), "passages")
        .dropDuplicates(["site", "page"])
    )


def _site_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    on_pages = (
        pages.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= least_pages)
    )
    totals = pages.groupBy(F.col("site").alias("total_site")).agg(F.count("*").alias("site_pages"))
    return (
        on_pages.join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .filter(F.col("n_pages") > ratio * F.col("site_pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("line_keys"))
    )


def boilerplate_lines(
    docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1, least_pages: int = 5
) -> DataFrame:
    """Per host, the hashes of lines of up to LONGEST_LINE words found on more than `ratio` of its pages.

    Returns site and line_keys, only for hosts that have such lines. Copies of
    a text are one page, as their lines are repeated with the text and not by
    the site. A line counts once a page and has to be on `least_pages` pages at
    least, so that a small site loses nothing by chance. Lines differ only by
    what stands between their outer spaces; blank lines don't count. A host has
    at most (mean lines a page) / ratio such lines, however many pages it has.
    """
    return _site_lines(_pages(docs, host, text), ratio, least_pages)


def _repeated_passages(pages: DataFrame, least_texts: int) -> DataFrame:
    """shared_page and passage_keys: the passages that a text has to leave to another one."""
    held = pages.filter(F.size("passages") > 0).select("page", F.explode("passages").alias("passage")).distinct()
    shared = (
        held.groupBy(F.col("passage").alias("shared"))
        .agg(F.count("*").alias("n_texts"), F.min("page").alias("keeper"))
        .filter(F.col("n_texts") >= least_texts)
    )
    return (
        held.join(shared, (F.col("passage") == F.col("shared")) & (F.col("page") != F.col("keeper")))
        .groupBy(F.col("page").alias("shared_page"))
        .agg(F.collect_list("passage").alias("passage_keys"))
    )


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    ratio: float = 0.1,
    least_pages: int = 5,
    least_texts: int = 3,
) -> DataFrame:
    """The same rows and columns, their text without the lines its host repeats and without repeated passages.

    A passage is a line of more than LONGEST_LINE words. If `least_texts`
    different texts of any hosts have it, it stays in one of them, the one with
    the smallest hash, and in the copies of that text, so nothing of that length
    is lost altogether.

    Pages without a host form a host of their own. Null text stays null; a
    text that has nothing but boilerplate becomes empty. All other lines keep
    their order and their spaces.

    What each text loses is settled on hashes, so the texts themselves are
    joined only once.
    """
    pages = materialise(_pages(docs, host, text), "pages")
    sites = _site_lines(pages, ratio, least_pages).withColumnRenamed("site", "line_site")
    none = F.array().cast("array<bigint>")
    drops = (
        pages.join(sites, F.col("site").eqNullSafe(F.col("line_site")), "left")
        .join(_repeated_passages(pages, least_texts), F.col("page") == F.col("shared_page"), "left")
        .select(
            "site",
            "page",
            F.concat(
                F.array_intersect("lines", F.coalesce("line_keys", none)), F.coalesce("passage_keys", none)
            ).alias("keys"),
        )
        .filter(F.size("keys") > 0)
    )
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.xxhash64(_keys(body(text))).alias("of"))
    old, site = F.col("row").getField(text), F.col("row").getField(host)
    kept = F.filter(F.split(old, "\n"), lambda line: (F.trim(line) == "") | ~F.array_contains("keys", _key(line)))
    cleaned = F.when(F.col("keys").isNull(), old).otherwise(F.array_join(kept, "\n"))
    return rows.join(drops, (F.col("of") == F.col("page")) & site.eqNullSafe(F.col("site")), "left").select(
        *(cleaned.alias(text) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns)
    )


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats and the passages that another document keeps."""
    return drop_boilerplate(documents(spark, folder))
