"""The prefix trie of conversations: which of them begin alike, and what sharing saves.

A node stands for one sequence of first turns; its members are the
conversations that begin with it. A server that keeps what it has read of a
prefix reads it once for all members.

Conversations are sorted by their turns, so those that share a prefix are
neighbours. Within a block of neighbours, edges between adjacent ones are taken
by the length of their common prefix, longest first, and a union-find joins the
two sides: each join is a node where paths branch. What continues outside the
block is contracted to its first and last path and merged with the other
blocks' in the next round. No task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import materialise

#: Bytes that stand for a turn in a path: the start of its SHA-256.
STEP = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

#: What hangs on a path at some depth: members, the smallest of them, and of the
#: subtrees below all children, leaves and saved bytes; `ends` if a conversation ends there.
HANGING = "array<struct<depth:long,members:long,smallest:long,children:long,leaves:long,saved:long,ends:string>>"
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, own_key binary, parent_key binary"
)
_HANGING_ARROW = pa.list_(
    pa.struct([(n, pa.int64()) for n in ("depth", "members", "smallest", "children", "leaves", "saved")] + [("ends", pa.string())])
)
_ROUND_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("own_key", pa.binary()), ("parent_key", pa.binary())]
    + [("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("hanging", _HANGING_ARROW)]
)
ROUND = f"{NODE}, path binary, sizes array<long>, hanging {HANGING}"


@dataclass
class Part:
    """A node as far as it is known, or what one block adds to it."""

    members: int = 0
    smallest: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    #: Rows of children, which still need the identifier of this node.
    waiting: list = field(default_factory=list)

    def add(self, other: Part) -> None:
        self.members += other.members
        if self.smallest is None or (other.smallest is not None and other.smallest < self.smallest):
            self.smallest = other.smallest
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.waiting += other.waiting


def common_turns(left: bytes, right: bytes) -> int:
    """With how many equal turns two paths begin."""
    length = min(len(left), len(right))
    if left[:length] == right[:length]:
        return length // STEP
    differs = np.frombuffer(left, np.uint8, length) != np.frombuffer(right, np.uint8, length)
    return int(differs.argmax()) // STEP


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for each depth of a path, equal wherever the turns up to that depth are."""
    running, keys = hashlib.sha256(), [b"root"]
    for start in range(0, len(path), STEP):
        running.update(path[start : start + STEP])
        keys.append(running.digest()[:STEP])
    return keys


class Block:
    """Sorted paths that one task merges. In the last round, nothing continues outside."""

    def __init__(self, paths: list[dict], last: bool, keyed: bool):
        self.paths, self.last, self.keyed = paths, last, keyed
        self.nodes: list[dict] = []
        self.root = list(range(len(paths)))
        self.hanging: list[dict[int, Part]] = [{} for _ in paths]
        for hanging, path in zip(self.hanging, paths):
            for part in path["hanging"]:
                hanging[part["depth"]] = Part(*(part[n] for n in ("members", "smallest", "children", "leaves", "saved", "ends")))
        self.depth = [len(path["path"]) // STEP for path in paths]
        self.top = [hanging.pop(depth, Part()) for hanging, depth in zip(self.hanging, self.depth)]
        self.keys: dict[int, list[bytes]] = {}

    def is_open(self, i: int) -> bool:
        return not self.last and i in (0, len(self.paths) - 1)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def key(self, i: int, depth: int) -> bytes:
        if i not in self.keys:
            self.keys[i] = prefix_keys(self.paths[i]["path"])
        return self.keys[i][depth]

    def climb(self, i: int, depth: int) -> None:
        """Write the nodes of path i that lie deeper than depth, which now are complete."""
        sizes, hanging = self.paths[i]["sizes"], self.hanging[i]
        while self.depth[i] > depth:
            node, at = self.top[i], self.depth[i]
            node.leaves = node.leaves if node.children else 1
            node.saved += (node.members - 1) * (sizes[at - 1] if at else 0)
            row = {
                "conv_id": node.smallest, "depth": at, "n_convs": node.members, "n_children": node.children, "n_leaves": node.leaves,
                "saved_tokens": node.saved, "ends_sha256": node.ends or NO_ENDS, "own_key": self.key(i, at) if self.keyed else None,
            }
            for child in node.waiting:
                child["parent_conv_id"] = node.smallest
            self.nodes.append(row)
            self.depth[i] = at - 1
            self.top[i] = Part(node.members, node.smallest, 1, node.leaves, node.saved, None, [row])
            if at - 1 in hanging:
                self.top[i].add(hanging.pop(at - 1))

    def hang(self, i: int, depth: int, part: Part) -> None:
        """Leave a part on path i, whose node at that depth continues outside the block."""
        for child in part.waiting:
            child["parent_key"] = self.key(i, depth)
        part.waiting = []
        self.hanging[i].setdefault(depth, Part()).add(part)

    def join(self, left: int, right: int, depth: int) -> None:
        """Make one component of two whose paths part after depth turns."""
        if self.is_open(left) and self.is_open(right):
            self.root[right] = left
            return
        if self.is_open(right):
            left, right = right, left
        self.climb(right, depth)
        if self.is_open(left):
            self.hang(left, depth, self.top[right])
        else:
            self.climb(left, depth)
            self.top[left].add(self.top[right])
        few, many = sorted((self.hanging[right], self.hanging[left]), key=len)
        for at, part in few.items():
            many.setdefault(at, Part()).add(part)
        self.hanging[left], self.root[right] = many, left

    def merge(self) -> list[dict]:
        """The complete nodes, and the first and last path with what hangs on them."""
        paths = self.paths
        common = [common_turns(a["path"], b["path"]) for a, b in zip(paths, paths[1:])]
        for i in sorted(range(len(common)), key=lambda i: -common[i]):
            self.join(self.find(i), self.find(i + 1), common[i])
        if self.last:
            self.climb(self.find(0), -1)
            return self.nodes
        for i in {0, len(paths) - 1}:
            self.hang(i, len(paths[i]["path"]) // STEP, self.top[i])
            hanging = [{"depth": d} | {k: v for k, v in vars(part).items() if k != "waiting"} for d, part in self.hanging[i].items()]
            self.nodes.append({"path": paths[i]["path"], "sizes": paths[i]["sizes"], "hanging": hanging})
        return self.nodes


def merge_blocks(last: bool, keyed: bool, block_paths: int, block_bytes: int):
    """A function for mapInArrow that merges sorted paths block by block, or all at once in the last round."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            # At least eight paths make a block, or it would not get smaller.
            if not last and (len(held) >= block_paths or (size > block_bytes and len(held) >= 8)):
                yield pa.RecordBatch.from_pylist(Block(held, last, keyed).merge(), _ROUND_ARROW)
                held, size = [], 0
            held.append(row)
            size += len(row["path"])
        if held:
            yield from pa.Table.from_pylist(Block(held, last, keyed).merge(), _ROUND_ARROW).to_batches(10_000)

    return merge


def digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by digest and conv_id: each digest's smallest conv_id, their number, and the SHA-256 of their list."""
    current, first, times, running = None, None, 0, None
    names = ["conv_id", "members", "ends"]
    for batch in batches:
        rows = []
        for digest, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if digest != current:
                if running:
                    rows.append((first, times, running.hexdigest()))
                current, first, times, running = digest, conv_id, 0, hashlib.sha256()
            running.update(f",{conv_id}".encode() if times else str(conv_id).encode())
            times += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (first, times, running.hexdigest())], names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (STEP bytes per turn) and sizes (bytes of each text)."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    whole = F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.substring(F.sha2(whole, 256), 1, 2 * STEP).alias("key"), F.octet_length(text("text")).cast("long").alias("size")
    )
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("has"), "turn", "key", "size"))).alias("turns"))
    if conversations is not None:
        found = conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct().join(found, "conv_id", "left")
    each = lambda name: F.coalesce(F.transform("turns", lambda t: t[name]), F.array())
    return found.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(each("key").cast("array<string>"), "")).alias("path"),
        each("size").cast("array<long>").alias("sizes"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_paths: int = 10_000, block_bytes: int = 1 << 26) -> DataFrame:
    """One row per node of the trie, from the root, which has no turn, down.

    turns needs conv_id, turn, role and text; other columns are ignored, null
    role and text count as empty. Turns are ordered by turn, null first, and
    equal ones alike in every conversation. `conversations` (conv_id) adds
    those without any turn. Turns without a conv_id belong to no conversation
    and are left out. Without any conversation there is no node.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in the
    subtree, the node included), saved_tokens (over the subtree, each node's
    members but one times the bytes of its last text) and ends_sha256 (of the
    comma-joined ascending conv_id of members that end here).

    Equal conversations are one path, so their number costs nothing; the list
    of their identifiers is digested as a stream. A conversation takes about 24
    bytes per turn in one row, whatever its texts. Smaller blocks only cost
    more rounds.
    """
    convs = materialise(conversation_paths(turns, conversations), "conversation_paths")
    equal = convs.select(F.sha2("path", 256).alias("digest"), "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
    groups = equal.mapInArrow(digest_ids, "conv_id long, members long, ends string")
    zero = F.lit(0).cast("long")
    hanging = F.struct(
        (F.octet_length("path") / STEP).cast("long").alias("depth"), "members", F.col("conv_id").alias("smallest"),
        zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), "ends",
    )
    paths = materialise(convs.join(groups, "conv_id").select("path", "sizes", F.array(hanging).alias("hanging")), "distinct_paths")
    rounds, dealt = [], paths.repartitionByRange("path")
    while not rounds or (number := paths.count()) > block_paths:
        if rounds:
            dealt = paths.repartitionByRange(number // block_paths, "path")
        merge = merge_blocks(False, bool(rounds), block_paths, block_bytes)
        done = materialise(dealt.sortWithinPartitions("path").mapInArrow(merge, ROUND), "trie_round")
        rounds.append(done.filter("path IS NULL"))
        paths = done.filter("path IS NOT NULL").select("path", "sizes", "hanging")
    top = paths.repartition(1).sortWithinPartitions("path").mapInArrow(merge_blocks(True, True, block_paths, block_bytes), ROUND)
    rounds.append(materialise(top, "trie_top"))
    return with_parents(rounds)


def with_parents(rounds: list[DataFrame]) -> DataFrame:
    """All nodes, those whose parent was completed in a later round joined with it."""
    columns = [F.col(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")]
    found = reduce(DataFrame.union, rounds)
    late = reduce(DataFrame.union, rounds[1:]).select(F.col("own_key").alias("parent_key"), F.col("conv_id").alias("late_id"))
    known = found.filter("parent_key IS NULL").select(*columns)
    joined = found.filter("parent_key IS NOT NULL").join(late, "parent_key").withColumn("parent_conv_id", F.col("late_id"))
    return known.union(joined.select(*columns))
