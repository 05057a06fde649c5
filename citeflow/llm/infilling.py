"""Fill-in-the-middle examples: a document is cut twice and its middle moves to the end.

A model that learns from such texts can fill a gap between what stands before
and after it. Cuts fall between units, a unit being a word with the white
space before it, or the white space that ends a text.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.llm.text import body, documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SPACE, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"

#: A whole text as repetitions of one group. The parts never give back what they
#: took, as no other division of a text into units exists.
UNITS = regex.compile(rf"({_SPACE}*+{_WORD}++|{_SPACE}++)*+")


CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])


@F.pandas_udf(CUTS)
def cut_points(text: pd.Series, draw_1: pd.Series, draw_2: pd.Series) -> pd.DataFrame:
    """Number of units, and the character offsets of two cuts, drawn evenly from the ends of 0 to n units."""

    def cut(text: str, draw_1: int, draw_2: int) -> tuple[int, int, int]:
        ends = UNITS.fullmatch(text).ends(1)
        offsets = sorted(ends[d % (len(ends) + 1) - 1] if d % (len(ends) + 1) else 0 for d in (draw_1, draw_2))
        return len(ends), *offsets

    return pd.DataFrame([cut(*row) for row in zip(text, draw_1, draw_2)], columns=CUTS.names)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix, middle, suffix and output.

    docs needs doc_id and text; other columns are ignored. `percent` of the
    documents are rearranged, `suffix_first_percent` of those with the suffix
    in front (`spm`), the others with the prefix in front (`psm`). The rest
    stay `plain`, as do empty texts and texts that hold one of the three marks
    themselves; their prefix, middle and suffix are null. Null text counts as
    empty. All draws come from `seed` and doc_id, so reruns agree, repeated
    rows get the same result, and rows without a doc_id share one draw.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= percent), PLAIN)
        .when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cut = (
        docs.select("doc_id", body().alias("text"), digest.alias("digest"))
        .withColumn("cut", cut_points("text", draw(0), draw(1)))
        .withColumn("form", form)
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    moved = F.col("form") != PLAIN
    parts = cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.substring("text", F.lit(1), first)).alias("prefix"),
        F.when(moved, F.substring("text", first + 1, second - first)).alias("middle"),
        F.when(moved, F.substring("text", second + 1, F.length("text") - second)).alias("suffix"),
        "text",
    )
    before, after = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    ahead = F.when(F.col("form") == PREFIX_FIRST, F.concat(before, after)).otherwise(F.concat(after, before))
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.concat(ahead, F.lit(MIDDLE), "middle"))
    return parts.select("doc_id", "n", "form", "prefix", "middle", "suffix", output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The document as it was before its parts were moved."""
    part = lambda i: F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), F.lit(i))
    return (
        F.when(form == PREFIX_FIRST, F.concat(part(1), part(3), part(2)))
        .when(form == SUFFIX_FIRST, F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with the digests of the result and of the text restored from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id",
        "n",
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
