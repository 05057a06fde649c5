import os

import numpy as np
import pytest
from citeflow.llm import language, toxicity
from citeflow.llm.training import held_out
from pyspark.sql import functions as F

# Made-up words in two languages; the insult is invented too.
NORTH = ["snor", "fjald", "hvit", "brunn", "skog", "elve", "stein", "vinter"]
SOUTH = ["caluro", "mareta", "solino", "playeda", "arenosa", "olivar", "verano", "vientos"]
ROWS = [(i, " ".join((NORTH if i % 2 else SOUTH)[(i * k) % 8] for k in range(1, 12)) + f" {i}.", "no" if i % 2 else "so") for i in range(60)]


@pytest.fixture(scope="module")
def mid():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_known_and_unknown_words(spark):
    model = language.fit(labelled(spark, ROWS))
    texts = ["Snor stein!", "verano", "skogen elven steinen", "playedas marinas", None, "", "12 + 3", "北"]
    got = language.identify(labelled(spark, [(i, t, None) for i, t in enumerate(texts)]), model).collect()
    assert [r.lang_pred for r in sorted(got)][:7] == ["no", "so", "no", "so", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)


def test_language_without_training_rows(spark):
    table = labelled(spark, ROWS)
    model = language.fit(table.filter("false"))
    assert {r.lang_pred for r in language.identify(table, model).collect()} == {"und"}
    assert language.identify(table.filter("false"), model).count() == 0


def test_language_of_held_out_documents(spark, mid):
    truth = spark.read.parquet(f"{mid}/documents.parquet").select("doc_id", "lang")
    rows = language.language_id_job(spark, mid).filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


@pytest.fixture(scope="module")
def toxic(spark):
    rows = [(i, f"{t} {'you GRUMBLAT' if i % 3 == 0 else 'my friend'}") for i, t, _ in ROWS * 1]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    return toxicity.fit(docs, labels)


def test_disguised_words_are_read(spark, toxic):
    texts = [
        "a grumblat", "a gruMB1at here", "what a grrrumblat", "g r u m b l a t", "g.r.u.m.b.l.a.t!", "GRUM8LAT", "grumblatter",
        "my friend snor", "3rd of 14 at 5kg", "a b c", None, "", "x" * 200_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.predicted for r in sorted(toxicity.score(docs, toxic).collect())]
    assert got == [1] * 7 + [0] * 6


def test_spaced_and_drawn_out_words_are_read_within_their_text(spark, toxic):
    # The insult is invented, its disguises too.
    # So that "a" is known as a word, letters are counted over texts that have it.
    corpus = [(i, f"{t} you are a grumblat a friend") for i, t, _ in ROWS]
    model = toxic._replace(costs=toxicity.character_model(spark.createDataFrame(corpus, "doc_id long, text string")))
    spaced = "g r u m b l a t"
    texts = [
        f"you {spaced}", "A friend", f"my friend a {spaced}", f"{spaced} {spaced}", "s n o r " * 12 + spaced, f"{spaced} " + "s n o r " * 12,
        "you grumbl47", "grumbl@7!", "gr" + "u" * 60 + "mblat", "s n o r " * 20, "my friend!", "snor 47",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = [r.predicted for r in sorted(toxicity.score(docs, model).collect())]
    assert got == [1, 0] + [1] * 7 + [0] * 3


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a word"), (1, "a word"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", F.lit(1).alias("toxic")).filter("false"))
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0.0] * 3
    assert toxicity.score(docs.filter("false"), model).count() == 0


def test_toxicity_of_held_out_documents(spark, mid):
    labels = spark.read.parquet(f"{mid}/labels.parquet").filter(held_out())
    rows = toxicity.toxicity_job(spark, mid).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9
    assert np.mean([r.score for r in rows if r.toxic]) > 3 * np.mean([r.score for r in rows if not r.toxic])
