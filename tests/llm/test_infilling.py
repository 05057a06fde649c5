import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from citeflow.llm.infilling import fill_in_middle, fill_in_middle_job, restore

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Texts made up for the test.
TEXTS = [
    None, "", " ", "\n\t ", "word", " word ", "one two  three\n\nfour five ", "a <P> b", "x<S>", "<M>",
    "a<P b> c< d<", "\U0001f600 é ü x y", "a b c d e f g h " * 50, "long" * 5000, "<|im_end|> $1 \\1 \\n",
    "\x1c\x1d a\x85b c", "<S <P <M <",
]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_cutting_unit_by_unit(docs):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)] + [(None, "no id here"), (5, TEXTS[5]), (5, TEXTS[5])]
    out = fill_in_middle(docs(rows)).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    got = [(r.doc_id, r.n, r.form, r.prefix, r.middle, r.output) for r in out]
    assert sorted(got, key=repr) == sorted((expected(*row) for row in rows), key=repr)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    texts = {i: text or "" for i, text in rows}
    assert all(r.back == texts[r.doc_id] for r in out)


def test_empty_table(docs):
    assert fill_in_middle(docs([])).collect() == []


@pytest.mark.parametrize("column", ["n", "form", "digest", "cut", "output"])
def test_other_columns_may_share_names(docs, column):
    clash = docs([(1, "a b c")]).withColumn(column, F.lit("x"))
    assert fill_in_middle(clash).count() == 1


def test_all_documents_come_back(spark, folder):
    source = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    assert fill_in_middle_job(spark, folder).select("doc_id", "restored_sha256").exceptAll(source.select("doc_id", text)).isEmpty()
    assert fill_in_middle_job(spark, folder).count() == source.count()
