r"""Chat turns as training text, with a mask for the loss, and back.

A conversation becomes blocks, one per run of turns by the same role:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Control strings inside a text can't be mistaken for marks: `<|` is written as
`<\|`, and what already looks like that gets one more backslash, so reading
back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and segments.

    turns needs conv_id, turn, role and text; null role and text count as
    empty. Turns are ordered by turn, ties by role and text; repeated rows
    stay. `segments` cuts `formatted` into pieces with a flag `loss`: true for
    the text of turns by `loss_role`, false for the marks and everybody else's
    text. Rows without a conv_id form one conversation.
    """
    empty = F.lit("")
    role = F.replace(escape(F.coalesce(F.col("role").cast("string"), empty)), F.lit("\n"), F.lit(NEWLINE))
    text = escape(F.coalesce(F.col("text").cast("string"), empty))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    until = lambda k: F.coalesce(F.get("begins", k + 1), F.size("turns"))
    block = lambda i, k: F.struct(
        F.get("turns", i)["role"].alias("role"),
        F.transform(F.slice("turns", i + 1, until(k) - i), lambda t: t["text"]).alias("texts"),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = lambda b: F.concat(
        F.array(segment(F.concat(F.lit(START), b["role"], F.lit("\n")), no)),
        F.flatten(
            F.transform(
                b["texts"],
                lambda t, i: F.concat(
                    F.when(i > 0, F.array(segment(F.lit(SEPARATOR), no))).otherwise(
                        F.array().cast("array<struct<text:string,loss:boolean>>")
                    ),
                    F.array(segment(t, b["role"] == loss_role)),
                ),
            )
        ),
        F.array(segment(F.lit(END), no)),
    )
    return (
        gathered.withColumn("begins", begins)
        .withColumn("blocks", F.transform("begins", block))
        .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation in order: an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    role = lambda b: unescape(F.replace(F.substring_index(F.substring(b, len(START) + 1, 2**31 - 1), "\n", 1), F.lit(NEWLINE), F.lit("\n")))
    texts = lambda b: F.split(F.substring(b, F.locate("\n", b) + 1, F.length(b)), r"<\|im_sep\|>")
    return F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(texts(b), lambda t: F.struct(role(b).alias("role"), unescape(t).alias("text"))),
        )
    )


def read_loss_text(segments: Column) -> Column:
    """What the loss covers, as it was written: the texts under the mask with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format every conversation, read the result back and describe what it holds.

    Returns conv_id, n_turns, turns_sha256 (over role, line break, text, line
    break of each turn), loss_chars, loss_sha256, formatted_chars.
    """
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return (
        format_chats(turns)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("back"), read_loss_text(F.col("segments")).alias("loss"))
        .select(
            "conv_id",
            F.size("back").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("back", line), ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
