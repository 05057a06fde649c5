import os

from pyspark.sql import functions as F

from citeflow.operators import indexing_model as M
from citeflow.plans import indexing
from citeflow.sources import tables
from table_helpers import data_root


def test_quality_beats_popularity_baseline(spark):
    folder = os.path.join(data_root(), "sf0.1")
    train = indexing.training_docs(tables.staged(spark, folder))
    assert train.count() >= 5000
    model = M.train(train)
    docs = indexing.update_articles(tables.elements(spark, folder), tables.listing(spark, folder))
    suggested = M.suggest(model, docs)
    recall = M.recall_at_k(suggested, docs)
    baseline = M.recall_at_k(docs.select("doc_id").withColumn("suggested", F.array(*[F.lit(c) for c in model.popular])), docs)
    assert recall >= 0.5 and recall >= baseline + 0.15


def test_job_is_deterministic_with_five_distinct_codes(spark):
    folder = os.path.join(data_root(), "sf0.01")
    first = sorted(map(tuple, indexing.mesh_indexing_model_job(spark, folder).collect()))
    second = sorted(map(tuple, indexing.mesh_indexing_model_job(spark, folder).collect()))
    assert first == second and first
    assert all(len(s) == 5 == len(set(s)) for _, _, s in first)


def test_made_up_words_pick_their_descriptor(spark):
    # Made-up training papers: word "alpha" marks D1, "beta" marks D2.
    rows = [(i, ["alpha", "common"], ["D1"]) for i in range(10)] + [(100 + i, ["beta", "common"], ["D2"]) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens array<string>, labels array<string>")
    model = M.train(docs, min_lift=1.5)
    query = spark.createDataFrame([(1, ["beta"]), (2, ["alpha", "zzz"]), (3, ["unknown"])], "doc_id long, tokens array<string>")
    got = {r.doc_id: r.suggested for r in M.suggest(model, query, k=2).collect()}
    assert got[1][0] == "D2" and got[2][0] == "D1" and len(got[3]) == 2
