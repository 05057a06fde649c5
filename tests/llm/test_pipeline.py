import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == columns
        counts.append(docs.count())
    start, toxic, lines, near, mixed, packed = counts
    assert start > toxic == lines > near > 0 and mixed > 0 and packed > 0


def test_rows_without_or_with_shared_identifiers(spark, docs):
    # Made-up rows: a repeated row, one doc_id for two texts, missing identifiers and sources.
    texts = [" ".join(f"{word}{k}" for k in range(30)) for word in ("ash", "elm", "oak", "fir")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3], None), (None, None), (7, texts[0] + " end")]
    table = docs(rows)
    near = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert sorted(str((r.doc_id, r.text)) for r in near.collect()) == sorted(str(r[:2]) for r in rows[1:6])
    once = docs([(i, "a b c d", "site") for i in (1, 2, 2, None, None)])
    assert sorted(str(r.doc_id) for r in corpus_pipeline.mix_sources(spark, once, "").collect()) == ["1", "2", "2", "None", "None"]
    packed = corpus_pipeline.pack_sequences(spark, table, "").collect()
    assert sum(r.length for r in packed) == 30 * 5 + 31 and sum(r.doc_id is None for r in packed) == 1


def test_a_large_group_of_copies_survives_once(spark, docs):
    story = "\n".join(" ".join(f"w{i}x{k}" for k in range(12)) for i in range(4))
    rows = [(i, story) for i in range(30)] + [(100 + i, " ".join(f"p{i}q{k}" for k in range(20))) for i in range(60)]
    lines = corpus_pipeline.drop_repeated_lines(spark, docs(rows), "")
    near = corpus_pipeline.drop_near_duplicates(spark, lines, "").collect()
    assert [(r.doc_id, r.text) for r in near if r.doc_id < 100] == [(0, story)] and len(near) == 61


def test_extra_columns_and_empty_tables(spark, docs):
    table = docs([(i, f"text number {i} of a few", "site") for i in range(20)])
    for name in ("repeated", "n", "kept_id", "site", "line_keys", "times", "content", "copy", "score", "size", "hash"):
        table = table.withColumn(name, table.doc_id)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        result = stage(spark, table, "")
        assert result.columns == table.columns and result.count() == 20
        assert stage(spark, table.filter("false"), "").count() == 0
