"""Credentials in texts, told from copied examples by who else has them.

Patterns find candidates; how many repositories and owners hold the same value
then separates a string that everybody copies, such as a sample key from a
manual, from one that a single owner has and that may still work.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.text import body, documents
from citeflow.session import ensure_checkpoint_dir


class Kind(NamedTuple):
    """What a credential looks like. `value` is the group that holds it; shorter values than `least` don't count."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1


#: Found wherever they stand, in the order that breaks ties of position.
KINDS = (
    Kind(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        value=2,
        least=6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)

#: Formats of service tokens and signed sessions.
SERVICE_KINDS = (
    Kind("service", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}"),
    Kind("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Matches of a kind, left to right: start, rank, end in characters and the hash of the value.

    Split gives the gaps between the matches that extraction gives, and their
    running lengths are the positions.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, kind.pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value)).alias("value"),
    )
    span = "struct<start:int,rank:int,end:int,value:string,size:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + match["size"]
        one = F.struct(
            begin.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.sha2(match["value"], 256).alias("value"),
            F.length(match["value"]).alias("size"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

    matches = F.filter(found, lambda match: match["value"].isNotNull())
    spans = F.filter(F.aggregate(matches, start, step)["spans"], lambda s: s["size"] >= kind.least)
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(f"array<{span}>"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied_by: int = 3) -> DataFrame:
    """Credentials of every document with their spread over the corpus.

    Returns one row per input row: doc_id and secrets, an array sorted by
    position of start, end (characters, end exclusive), kind, n_repositories,
    n_owners and verdict. The verdict is "copied" for a value that at least
    `copied_by` owners hold, "owned" for one that a single owner holds, else
    "shared". Every credential is listed whatever its verdict, as a live one may
    have been copied too. Null text has no secrets; rows without an owner count
    as one owner.

    Only hashes of values are counted and shuffled, never the texts, and each
    map task reduces the copies of a value before the shuffle.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kinds = KINDS + SERVICE_KINDS
    found = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), body().alias("t"))
    found = found.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "owner",
        "repository",
        F.concat(*(_spans(F.col("t"), rank, kind) for rank, kind in enumerate(kinds))).alias("spans"),
    ).checkpoint()
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).select(
        "row", "owner", "repository", "span", F.col("span.value").alias("value")
    )
    spread = (
        each.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    verdict = (
        F.when(F.col("n_owners") >= copied_by, "copied").when(F.col("n_owners") == 1, "owned").otherwise("shared")
    )
    names = F.array(*(F.lit(kind.name) for kind in kinds))
    judged = (
        each.join(spread, "value")
        .withColumn("verdict", verdict)
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("span.start", "span.rank", "span.end", "n_repositories", "n_owners", "verdict"))
            ).alias("judged")
        )
    )
    secret = lambda s: F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        F.get(names, s["rank"]).alias("kind"),
        s["n_repositories"].alias("n_repositories"),
        s["n_owners"].alias("n_owners"),
        s["verdict"].alias("verdict"),
    )
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.join(judged, "row", "left").select(
        "doc_id", F.transform(F.coalesce("judged", none), secret).alias("secrets")
    )


def _digest(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and positions by kind, and how many are live-looking or copied.

    A document stands for its own repository and its source for the owner.
    """
    always = [kind.name for kind in KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(always))
    count = lambda field, value: F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")
    return scan_secrets(documents(spark, folder)).select(
        "doc_id",
        *(count("kind", kind).alias(f"n_{kind}") for kind in always),
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("secrets")).alias("spans"),
        count("verdict", "owned").alias("n_owned"),
        count("verdict", "copied").alias("n_copied"),
    )
