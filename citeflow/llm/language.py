"""Language identification by words, with characters for unknown words.

A known word votes with its frequency in each language. An unknown word is cut
into character n-grams, from the longest length at which any is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.arrays import Reader, Words, find, texts_of
from citeflow.llm.text import documents
from citeflow.llm.training import held_out, sample_rows

#: Lengths of character n-grams, tried in this order; 0 stands for the whole word.
GRAMS = (5, 4, 3, 2, 1)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Per n-gram length (0: words): sorted hashes and the log frequency of each in every language."""

    languages: list[str]
    known: dict[int, np.ndarray]
    weights: dict[int, np.ndarray]


def _grams(reader: Reader, words: Words, chosen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(number in chosen, hash) of every n-gram of the chosen words."""
    start, end = words.start[chosen], words.end[chosen]
    count = np.maximum(0, end - start - n + 1)
    word = np.repeat(np.arange(len(chosen)), count)
    at = start[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    return word, reader.hash(words.sums, at, at + n)


def fit(docs: DataFrame, most_documents: int = 5_000) -> LanguageModel:
    """Learn word and n-gram frequencies from documents with a text and a lang.

    Uses a sample of about `most_documents` of them and all words and n-grams
    that it holds, so the model's size doesn't depend on the corpus.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sample = sample_rows(labelled, most_documents)
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(by_letters=True)
        for batch in batches:
            number = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            for first, last, words in reader.blocks(texts_of(batch)):
                every = np.arange(len(words.hash))
                for n in (0, *GRAMS):
                    word, hashes = _grams(reader, words, every, n) if n else (every, words.hash)
                    lang = number[first:last][words.text[word]]
                    for k in np.unique(lang):
                        feature, times = np.unique(hashes[lang == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(feature), n)),
                                pa.array(feature.view(np.int64)),
                                pa.array(np.full(len(feature), k)),
                                pa.array(times),
                            ],
                            names=["n", "feature", "lang", "times"],
                        )

    table = (
        sample.mapInArrow(count, "n long, feature long, lang long, times long")
        .groupBy("n", "feature")
        .agg(*(F.sum(F.when(F.col("lang") == k, F.col("times")).otherwise(0)).alias(f"l{k}") for k in range(len(languages))), F.sum("times").alias("times"))
        .toPandas()
    )
    known, weights = {}, {}
    for n in (0, *GRAMS):
        rows = table[table["n"] == n]
        feature = rows["feature"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(feature)
        times = rows[[f"l{k}" for k in range(len(languages))]].to_numpy(np.float64)[order]
        known[n] = feature[order]
        weights[n] = np.log((times + 0.1) / (times.sum(axis=0) + 0.1 * max(1, len(times))))
    return LanguageModel(languages, known, weights)


def _votes(model: LanguageModel, reader: Reader, words: Words) -> np.ndarray:
    """Log frequency of every word in every language."""
    votes = np.zeros((len(words.hash), len(model.languages)))
    at = find(model.known[0], words.hash)
    votes[at >= 0] = model.weights[0][at[at >= 0]]
    unseen = np.flatnonzero(at < 0)
    for n in GRAMS:
        if not len(unseen):
            break
        word, hashes = _grams(reader, words, unseen, n)
        at = find(model.known[n], hashes)
        word, at = word[at >= 0], at[at >= 0]
        times = np.bincount(word, minlength=len(unseen))
        for k in range(len(model.languages)):
            total = np.bincount(word, model.weights[n][at, k], minlength=len(unseen))
            votes[unseen, k] = total / np.maximum(1, times)
        unseen = unseen[times == 0]
    return votes


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document, from nothing but its text.

    Null text and text without letters is "und" with score 0, and so is
    everything if the model has no languages. Equal votes go to the language
    that comes first by name. The score is the probability of the prediction if
    all languages were equally likely before.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(by_letters=True)
        for batch in batches:
            for first, last, words in reader.blocks(texts_of(batch)):
                n = last - first
                lang, score = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
                if model.languages:
                    votes = _votes(model, reader, words)
                    total = np.stack([np.bincount(words.text, v, minlength=n) for v in votes.T], axis=1)
                    best = total.argmax(axis=1)
                    chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                    some = np.bincount(words.text, minlength=n) > 0
                    lang[some], score[some] = np.array(model.languages, dtype=object)[best[some]], chance[some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(lang, pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    docs = documents(spark, folder)
    return identify(docs, fit(docs.filter(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
