import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citeflow.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn long, role string, text string"


def all_prefixes(conversations):
    """The trie of {conv_id: [(role, text), ...]}, prefix by prefix."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    rows, below = [], {}
    for prefix in sorted(members, key=len, reverse=True):
        found = members[prefix]
        saved = (len(found) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        leaves = sum(below[c][0] for c in children[prefix]) or 1
        below[prefix] = leaves, saved + sum(below[c][1] for c in children[prefix])
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(found), len(prefix), parent, len(found), len(children[prefix]), *below[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def check(spark, conversations, **sizes):
    turns = [(c, i, *turn) for c, found in conversations.items() for i, turn in enumerate(found)]
    random.Random(3).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(turns, TURN), ids, **sizes).collect()
    assert sorted((tuple(r) for r in got), key=repr) == all_prefixes(conversations)


# Conversations made up for the test: many share their first turns, some are copies, prefixes of others or empty.
def made_up(number, seed, hot=0.3):
    draw = random.Random(seed)
    same = [("user", "hello"), ("assistant", "é" * 9), ("user", "")]
    return {
        c: list(same) if draw.random() < hot else [(draw.choice("ua"), draw.choice(["x", "yy", "é"])) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))]
        for c in draw.sample(range(10 * number), number)
    }


@pytest.mark.parametrize("number, paths", [(1, 8), (2, 8), (60, 8), (400, 8), (400, 50), (900, 10_000)])
def test_matches_all_prefixes(spark, number, paths):
    check(spark, made_up(number, number), block_paths=paths)


def test_blocks_bounded_by_bytes(spark):
    check(spark, made_up(200, 5), block_bytes=64, block_paths=16)


def test_long_conversation_and_chain(spark):
    long = [("user", str(i)) for i in range(3000)]
    check(spark, {1: long, 2: long[:2000] + [("user", "other")], 3: long[:1000], 4: long, 5: []})


def test_odd_rows(spark):
    """Null texts are empty, null turns come first, repeated rows count, turns without a conv_id don't."""
    rows = [(1, None, "user", None), (1, 0, None, "a"), (2, None, "user", ""), (2, 5, "", "a"), (3, 1, "u", "r"), (3, 1, "u", "r"), (None, 0, "x", "y")]
    turns = spark.createDataFrame(rows, TURN).withColumn("path", F.lit(1)).withColumn("size", F.lit(2))
    expected = all_prefixes({1: [("user", ""), ("", "a")], 2: [("user", ""), ("", "a")], 3: [("u", "r"), ("u", "r")]})
    assert sorted((tuple(r) for r in prefix_trie(turns).collect()), key=repr) == expected


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURN)).collect() == []
