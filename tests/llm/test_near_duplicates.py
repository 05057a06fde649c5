import random

import numpy as np
import pytest
from citeflow.llm import near_duplicates as nd
from citeflow.llm.near_duplicates import bitmap, near_duplicates
from llm_helpers import words


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_hand(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = words(lower(text))
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def found(table, size=5, percent=80):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, size, percent).collect()}


def edited(pick, text, edits):
    w = text.split()
    for _ in range(edits):
        w[pick.randrange(len(w))] = pick.choice("pqrstu") * 3
    return " ".join(w)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, doc_id = [], 1000
    for _ in range(30):
        base = " ".join(pick.choices(vocabulary, k=pick.randint(3, 300)))
        for _ in range(pick.randint(1, 8)):
            rows.append((doc_id, edited(pick, base, pick.choice([0, 0, 1, 2, 5, 9]))))
            doc_id -= 1
    shared = " ".join(pick.choices(vocabulary, k=60))
    rows += [(2000 + i, shared + " " + " ".join(pick.choices(vocabulary, k=60))) for i in range(40)]
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "a b c"), (7, "A b\nc"), (8, "a b"), (9, "É a b"), (10, "é a b")]
    return rows + [(11, "long " * 30_000 + "end"), (12, "long " * 30_001 + "end"), (13, " ".join(map(str, range(20_000))))]


def test_components_match_comparing_all_pairs(spark, docs, rows):
    assert found(docs(rows), 4, 85) == by_hand(rows, 4, 85)
    assert found(docs(rows)) == by_hand(rows, 5, 80)


def test_large_groups_are_compared_in_blocks(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(nd, "TILE", 3)
    assert found(docs(rows), 4, 85) == by_hand(rows, 4, 85)


def test_bitmaps_never_exceed_the_difference():
    pick = np.random.default_rng(2)
    for n in (1, 5, 70, 900):
        a = np.unique(pick.integers(0, 2 * n, n, dtype=np.uint64))
        b = np.unique(pick.integers(0, 2 * n, n, dtype=np.uint64))
        assert np.bitwise_count(bitmap(a, 64) ^ bitmap(b, 64)).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("n", [63, 127, 255, 511])
def test_bitmaps_tell_unrelated_sets_apart(n):
    pick = np.random.default_rng(n)
    maps = [bitmap(pick.integers(0, 2**63, n, dtype=np.uint64)) for _ in range(200)]
    assert list(nd._groups(np.full(200, n), maps, 80, None)) == list(range(200))


def test_empty_table_and_repeated_rows(spark, docs):
    table = docs([(1, "a b c d e f")] * 3 + [(2, "a b c d e f")])
    assert sorted(r.component_id for r in near_duplicates(table).collect()) == [1] * 4
    assert near_duplicates(table.filter("false")).count() == 0


def test_whole_table(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.jaccard_join_job(spark, folder).collect()}
    assert got == by_hand(rows, 4, 85)
