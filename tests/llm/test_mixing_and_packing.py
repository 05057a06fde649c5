import random
from collections import defaultdict

import pytest
from citeflow.llm.mixing import mix
from citeflow.llm.packing import LENGTHS, pack
from llm_helpers import words


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    """Share by weight again and again until no source is above its ceiling."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    free, left, target = set(names), sum(sizes.values()), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_sources_meet_their_targets(spark, docs):
    pick = random.Random(4)
    rows = [(i, "w " * int(pick.lognormvariate(4, 1)), pick.choice(["a", "b", "b", "b", "c", "d", None, "é"])) for i in range(900)]
    rows += [(1000, "one two three", "tiny"), (1001, None, "a"), (1002, "", "empty"), (1003, "w " * 9000, "b")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    target = targets_by_hand(sizes)
    source = {i: s for i, _, s in rows}
    taken = defaultdict(int)
    got = mix(docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.size == len(words(rows[r.doc_id if r.doc_id < 900 else r.doc_id - 100][1])) and r.taken == r.size * r.copies <= 3 * r.size
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in sizes)
    assert sorted(got) == sorted(mix(docs(rows[::-1])).collect())


def test_empty_mix(spark, docs):
    assert mix(docs([(1, "a")]).filter("false")).count() == 0
    assert mix(docs([(1, None), (2, "")])).count() == 2


def test_every_word_is_packed_once(spark):
    pick = random.Random(8)
    rows = [(i, int(pick.lognormvariate(5, 1.5))) for i in range(3000)] + [(5000, 4096), (5001, 4097), (5002, 100_000), (5003, 0), (7, 10), (7, 10)]
    table = spark.createDataFrame(rows, "doc_id long, size long")
    pieces = pack(table, group=1000).collect()
    covered, content = defaultdict(int), defaultdict(list)
    for p in pieces:
        covered[p.doc_id] += p.length
        content[p.sequence_id, p.sequence_length].append((p.offset, p.length))
    want = defaultdict(int)
    for doc_id, size in rows:
        want[doc_id] += size
    assert covered == {i: n for i, n in want.items() if n}
    for (_, length), inside in content.items():
        end = 0
        for offset, size in sorted(inside):
            assert offset == end
            end += size
        assert length == min(x for x in LENGTHS if x >= end)
    assert len({s for s, _ in content}) == len(content)
    assert sum(covered.values()) > 0.97 * sum(length for _, length in content)
    assert sorted(pieces) == sorted(pack(table, group=1000).collect())


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([(1, 0)], "doc_id long, size long")).count() == 0
