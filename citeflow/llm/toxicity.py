"""Toxicity of texts, also where words are disguised.

Disguised spellings (digits and signs for letters, drawn-out letters, letters
set apart) are a noisy channel: each one becomes a lattice of letters that may
have been meant, and the path that a character model of the corpus finds
likeliest is read as the word. A text is then scored by its strongest evidence
among words and word beginnings that labelled documents show to be toxic.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.arrays import Reader, Words, find, letters, mix, texts_of
from citeflow.llm.text import documents
from citeflow.llm.training import held_out, sample_rows

#: Letters that digits and signs stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Signs that may stand between the letters of a word set apart.
GAPS = ".-_*~"
#: Word beginnings of these lengths are evidence besides whole words.
BEGINNINGS = (4, 5)
#: A character that stands three times in a row or more.
DRAWN_OUT = re.compile(r"(.)\1{2,}", re.DOTALL)
#: What a lattice path costs besides the character model: a lookalike, a dropped sign, a dropped repeat of a letter.
LOOKALIKE, DROPPED, REPEAT = 1.0, 14.0, 1.0
#: A text with this score or more is taken for toxic.
TOXIC = 0.5
#: Characters, or letters set apart, that are decoded at once; longer stretches are read in windows that overlap by half.
WINDOW = 80


@functools.cache
def _plain() -> np.ndarray:
    """1-26 for a-z with or without accents, 0 for everything else."""
    plain = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[:1]
        if "a" <= base <= "z":
            plain[code] = ord(base) - 96
    return plain


def character_model(docs: DataFrame) -> np.ndarray:
    """Cost of each letter after two others (0: outside a word), counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for text in texts_of(batch):
                codes = np.frombuffer(f"\n\n{text or ''}\n".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
                c = _plain()[codes]
                total += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    rows = docs.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    times = np.full(27**3, 0.01)
    times[rows["letters"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    times = times.reshape(27, 27, 27)
    return -np.log(times / times.sum(axis=2, keepdims=True))


def restore(token: str, costs: np.ndarray) -> str:
    """The likeliest words behind a disguised stretch: the cheapest path through its lattice.

    A word may end at any sign but letters and digits, and the next one begins there.
    """
    paths = {(0, 0): (0.0, "")}
    before = ""
    for sign in token.lower():
        plain = int(_plain()[ord(sign)])
        options = [(plain, 0.0)] if plain else [(ord(x) - 96, LOOKALIKE) for x in LOOKALIKES.get(sign, "")]
        drop = REPEAT if sign == before else 0.0 if sign in GAPS or sign.isspace() else None if plain else DROPPED
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, word) in paths.items():
            ways = [((b, c), cost + extra + costs[a, b, c], word + chr(c + 96)) for c, extra in options]
            if drop is not None:
                ways.append(((a, b), cost + drop, word))
            if b and not sign.isalnum():
                ways.append(((b, 0), cost + costs[a, b, 0], word + " "))
            for state, total, spelled in ways:
                if state not in after or (total, spelled) < after[state]:
                    after[state] = (total, spelled)
        paths, before = after, sign
    return min((cost + costs[a, b, 0], word) for (a, b), (cost, word) in paths.items())[1]


@functools.cache
def _signs(chars: str) -> np.ndarray:
    there = np.zeros(0x110000, dtype=bool)
    there[[ord(c) for c in chars]] = True
    return there


def _windows(n: int) -> list[tuple[int, int]]:
    """Where windows over n places begin and end."""
    return [(k, min(k + WINDOW, n)) for k in range(0, max(1, n - WINDOW // 2), WINDOW // 2)]


def disguised(words: Words) -> list[tuple[int, str]]:
    """(text, token) of what may be disguised words.

    These are words with a lookalike next to a letter, a letter three times in
    a row or single letters between gaps, and runs of three one-letter words
    within a text. Of a character drawn out further, two are left.
    """
    codes = np.concatenate([words.codes, np.full(4, 10, dtype=np.uint32)])
    letter, gap = letters()[codes], _signs(GAPS)[codes]
    signs = _signs("".join(LOOKALIKES))[codes]
    n = len(words.codes)
    odd = (signs[:n] & letter[1 : n + 1]) | (letter[:n] & signs[1 : n + 1])
    odd |= letter[:n] & (codes[:n] == codes[1 : n + 1]) & (codes[:n] == codes[2 : n + 2])
    odd |= (letter | signs)[:n] & gap[1 : n + 1] & (letter | signs)[2 : n + 2] & gap[3 : n + 3]
    until = np.concatenate([[0], np.cumsum(odd)])
    some = until[words.end] > until[words.start]
    read = lambda i, j: words.codes[words.start[i] : words.end[j]].tobytes().decode("utf-32-le", "surrogatepass")
    tokens = []
    for i in np.flatnonzero(some):
        token = DRAWN_OUT.sub(r"\1\1", read(i, i))
        tokens += [(int(words.text[i]), token[a:b]) for a, b in _windows(len(token))]

    single = (words.end - words.start == 1) & (letter | signs)[words.start]
    joined = single[1:] & single[:-1] & (words.text[1:] == words.text[:-1])
    steps = np.diff(np.concatenate([[0], joined, [0]]).astype(np.int8))
    for i, j in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) + 1, strict=True):
        if j - i >= 3:
            tokens += [(int(words.text[i]), read(i + a, i + b - 1)) for a, b in _windows(j - i)]
    return tokens


def _evidence(reader: Reader, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each word and word beginning."""
    text, hashes = [words.text], [words.hash]
    for n in BEGINNINGS:
        long = words.end - words.start > n
        text.append(words.text[long])
        hashes.append(mix(reader.hash(words.sums, words.start[long], words.start[long] + n) + np.uint64(1)))
    return np.concatenate(text), np.concatenate(hashes)


def read_evidence(texts: list[str | None], costs: np.ndarray, restored: dict[str, str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last + 1, text, hash) of all evidence in each block of texts, disguised words included.

    `restored` remembers what was decoded, so a common disguise costs once.
    """
    plain, spaced = Reader(by_letters=True), Reader()
    for first, last, words in plain.blocks(texts):
        text, hashes = _evidence(plain, words)
        hidden = disguised(spaced.read(texts[first:last]))
        if hidden:
            if len(restored) > 100_000:
                restored.clear()
            for _, token in hidden:
                if token not in restored:
                    restored[token] = restore(token, costs)
            decoded = plain.read([restored[token] for _, token in hidden])
            where, more = _evidence(plain, decoded)
            text = np.concatenate([text, np.array([at for at, _ in hidden])[where]])
            hashes = np.concatenate([hashes, more])
        yield first, last, text, hashes


class ToxicityModel(NamedTuple):
    """Character costs, and sorted hashes of the evidence with the least share of toxic texts that each implies."""

    costs: np.ndarray
    known: np.ndarray
    share: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> ToxicityModel:
    """Learn from documents whose doc_id has a toxic label of 0 or 1.

    Uses a sample of about `most_labels` labels, small enough to send to every
    task, and all evidence that several
    toxic ones among their texts share. Copies of a text count once, as toxic
    if any of their labels says so. The share of toxic texts is the lower
    end of its 95 % interval, so rare words prove little. A second count credits
    a toxic text only to its purest evidence; other words of a text that has
    many near copies would look toxic otherwise. The character model is counted
    over all of docs.
    """
    costs = character_model(docs)
    chosen = sample_rows(labels.select("doc_id", "toxic").filter("toxic IS NOT NULL"), most_labels)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))

    first = _shares(labelled, costs)
    known, _, share = _shares(labelled, costs, first)
    return ToxicityModel(costs, known, share)


def _shares(
    labelled: DataFrame, costs: np.ndarray, before: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of evidence, the share of toxic texts among those that have it, and its lower bound.

    `before`, the result of an earlier count, decides what a toxic text is credited to.
    """

    def credited(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
        if before is None:
            return np.ones(len(text), dtype=bool)
        at = find(before[0], hashes)
        if not len(before[0]):
            return np.ones(len(text), dtype=bool)
        pure = np.where(at >= 0, before[1][at], 0)
        strong = (at >= 0) & (before[2][at] >= 0.5)
        purest = np.zeros(texts)
        np.maximum.at(purest, text[strong], pure[strong])
        return pure >= purest[text] - 0.05

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(np.int64)
            for first, last, text, hashes in read_evidence(texts_of(batch), costs, restored):
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                text, hashes = text[new], hashes[new]
                word, place, n = np.unique(hashes, return_inverse=True, return_counts=True)
                bad = np.bincount(place, toxic[first + text] * credited(text, hashes, last - first), minlength=len(word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(n), pa.array(bad.astype(np.int64))],
                    names=["word", "n", "toxic"],
                )

    z = 1.96
    spread = z * F.sqrt(F.col("pure") * (1 - F.col("pure")) / F.col("n") + z * z / (4 * F.col("n") * F.col("n")))
    table = (
        labelled.select("text", "toxic")
        .mapInArrow(count, "word long, n long, toxic long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        # A word of a single toxic text says nothing about any other text.
        .filter("toxic > 1")
        .withColumn("pure", F.col("toxic") / F.col("n"))
        .select("word", "pure", ((F.col("pure") + z * z / (2 * F.col("n")) - spread) / (1 + z * z / F.col("n"))).alias("share"))
        .toPandas()
    )
    word = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return word[order], table["pure"].to_numpy(np.float64)[order], table["share"].to_numpy(np.float64)[order]


def _scores(texts: list[str | None], model: ToxicityModel, restored: dict[str, str]) -> np.ndarray:
    """The strongest evidence in each text."""
    most = np.zeros(len(texts))
    for first, last, text, hashes in read_evidence(texts, model.costs, restored):
        at = find(model.known, hashes)
        np.maximum.at(most[first:last], text[at >= 0], model.share[at[at >= 0]])
    return most


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) of every document, from nothing but its text.

    Null and empty texts have no evidence and score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        for batch in batches:
            scores = pa.array(_scores(texts_of(batch), model, restored))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of docs, with all their columns, whose text isn't predicted to be toxic.

    Each row is judged by its own text, so nulls and repeats among identifiers don't matter.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        for batch in batches:
            yield batch.filter(pa.array(_scores(texts_of(batch), model, restored) < TOXIC))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of those that aren't held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return score(docs, fit(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
