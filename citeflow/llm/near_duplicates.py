"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. Two sets that are similar enough must share one of their
rarest shingles, so documents meet in tiles, one per such shingle and band of
set sizes. There, hashed bitmaps bound the overlap of two sets from above by
counting bits, which leaves few pairs for the intersection of the sorted sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.llm.arrays import Reader, Words, find, shingles, texts_of
from citeflow.llm.text import documents
from citeflow.operators.components import connected_components
from citeflow.session import materialise

#: Frequent words whose counts order the shingles; they bound what is sent to every task.
FREQUENT_WORDS = 1 << 16
#: Documents that one task compares at once.
TILE = 4096


def word_counts(docs: DataFrame, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words as sorted hashes with their counts over all documents.

    Words that are rare in every block of text are left out, which only affects
    the order of rare shingles, never the result of a join.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for _, _, words in reader.blocks(texts_of(batch)):
                word, n = np.unique(words.hash, return_counts=True)
                common = n >= 8
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[common].view(np.int64)), pa.array(n[common])], names=["word", "n"]
                )

    top = (
        docs.select("text")
        .mapInArrow(count, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(most)
        .toPandas()
    )
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return word[order], top["n"].to_numpy(np.int64)[order]


def shingle_sets(words: Words, texts: int, size: int, counts: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted so that rare ones come first.

    The upper bits hold the logarithm of the count of a shingle's rarest word,
    the others its hash.
    """
    known, n = counts
    level = np.zeros(len(words.hash), dtype=np.uint64)
    at = find(known, words.hash)
    level[at >= 0] = 1 + np.log2(n[at[at >= 0]])
    text, hashes = shingles(words, size)
    full = max(0, len(level) - size + 1)
    rarest = level[:full]
    for k in range(1, size):
        rarest = np.minimum(rarest, level[k : k + full])
    rarest = rarest[words.text[:full] == words.text[size - 1 :]]
    rank = np.zeros(len(hashes), dtype=np.uint64)
    rank[: len(rarest)] = rarest
    key = (rank << np.uint64(57)) | (hashes >> np.uint64(7))
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    text, key = text[new], key[new]
    return np.split(key, np.searchsorted(text, np.arange(1, texts)))


def bitmap(keys: np.ndarray, bits: int = 0) -> np.ndarray:
    """The parity of the number of shingles that fall on each bit, as 64-bit words.

    Each shingle that only one of two sets has flips one bit, so the bits in
    which their bitmaps differ are at most the shingles in which the sets do.
    There are more bits than shingles. With fewer, unrelated sets often look
    alike, and these links grow with the square of the documents.
    """
    bits = bits or max(128, 1 << len(keys).bit_length())
    parity = np.bincount((keys % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def _fold(maps: np.ndarray, length: int) -> np.ndarray:
    """Halve bitmaps (last axis) until they have `length` words; parities add up."""
    while maps.shape[-1] > length:
        half = maps.shape[-1] // 2
        maps = maps[..., :half] ^ maps[..., half:]
    return maps


def _groups(sizes: np.ndarray, maps: list[np.ndarray], percent: int, exact: Callable[[int, int], bool] | None) -> np.ndarray:
    """For each member, sorted by size, the first member of its group.

    A group grows from one member at a time, which is compared only with those
    of similar size that no group has yet, so many near copies of one text take
    about one comparison each.
    """
    root = np.full(len(sizes), -1)
    widths = np.array([len(m) for m in maps])
    # Widths rise with sizes: for each, all members from the first that has it.
    begin = {width: int(np.searchsorted(widths, width)) for width in np.unique(widths)}
    folded = {width: np.stack([_fold(m, width) for m in maps[at:]]) for width, at in begin.items()}
    left = np.arange(len(sizes))
    while len(left):
        first, left = left[0], left[1:]
        root[first] = first
        queue = [first]
        while queue and len(left):
            i = queue.pop()
            near = slice(*np.searchsorted(sizes[left], [-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1]))
            others = left[near]
            if not len(others):
                continue
            width = min(widths[i], widths[others[0]])
            differ = np.bitwise_count(folded[width][others - begin[width]] ^ folded[width][i - begin[width]])
            total = sizes[others] + sizes[i]
            overlap = np.minimum((total - differ.sum(axis=1, dtype=np.int64)) // 2, np.minimum(sizes[others], sizes[i]))
            linked = 100 * overlap >= percent * (total - overlap)
            if exact:
                linked[linked] = [exact(i, j) for j in others[linked]]
            root[others[linked]] = first
            queue.extend(others[linked])
            left = np.concatenate([left[: near.start], others[~linked], left[near.stop :]])
    return root


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by `key`, cut into whole runs of equal keys, several at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            done = pa.Table.from_batches([*held, batch.slice(0, cut)])
            yield done
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys begins and ends."""
    edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])


def describe_sets(docs: DataFrame, size: int, percent: int, counts: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, n_shingles, digest of the set, its bitmap and its rarest shingles.

    A set similar to this one must share a shingle of `prefix`.
    """

    def prefix(n: int) -> int:
        return n - (percent * n + 99) // 100 + 1 if n else 0

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for first, last, words in reader.blocks(texts_of(batch)):
                sets = shingle_sets(words, last - first, size, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_digest(s) for s in sets], pa.int64()),
                        pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
                        pa.array([s[: prefix(len(s))].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "digest", "bits", "prefix"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest long, bits binary, prefix array<long>"
    )


def _digest(keys: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a similarity of `percent` or more.

    docs needs doc_id and text. Texts are compared as sets of `size`-word
    shingles after lower-casing A-Z; a text with fewer words is one shingle.
    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id that links reach. Null text, and text without words, has no
    shingles and no links.

    Equal sets are joined first and stand as one from there on. Components of
    possible links are compared in tiles of at most twice TILE sets.
    """
    counts = word_counts(docs)
    described = materialise(describe_sets(docs, size, percent, counts), "shingles")
    sets = materialise(
        described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "digest")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bits").alias("bits"), F.any_value("prefix").alias("prefix")),
        "sets",
    )
    possible = connected_components(_possible_links(sets, percent))
    links = connected_components(_true_links(docs, possible, sets, size, percent, counts))
    found = sets.join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "n_shingles", "digest", F.coalesce("component", "doc_id").alias("component")
    )
    return described.join(found, ["n_shingles", "digest"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, other) so that all sets which bitmaps allow to be similar hang together."""
    entries = sets.select(F.explode("prefix").alias("tile"), "doc_id", "n_shingles")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tiles with two sets or more, cut where sizes differ too much, under the hash of their members."""
        seen: set[int] = set()
        for rows in _runs(batches, "tile"):
            tile, doc, n = (rows.column(c).to_numpy() for c in ("tile", "doc_id", "n_shingles"))
            far = (tile[1:] != tile[:-1]) | (100 * n[:-1] < percent * n[1:])
            begin, end = _bounds(np.concatenate([[0], np.cumsum(far)]))
            out_tile, out_doc = [], []
            for b, e in zip(begin[end - begin > 1], end[end - begin > 1], strict=True):
                members = doc[b:e]
                name = _digest(np.sort(members))
                if name not in seen:
                    seen.add(name)
                    out_tile.append(np.full(e - b, name))
                    out_doc.append(members)
            if out_doc:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_tile)), pa.array(np.concatenate(out_doc))], names=["tile", "doc_id"]
                )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "tile"):
            tile, doc, n = (rows.column(c).to_numpy() for c in ("tile", "doc_id", "n_shingles"))
            maps = [np.frombuffer(b, np.uint64) for b in rows.column("bits").to_pylist()]
            to = np.empty_like(doc)
            for b, e in zip(*_bounds(tile), strict=True):
                to[b:e] = doc[b + _groups(n[b:e], maps[b:e], percent, None)]
            apart = doc != to
            yield pa.RecordBatch.from_arrays([pa.array(doc[apart]), pa.array(to[apart])], names=["doc_id", "other"])

    tiles = (
        entries.repartition("tile")
        .sortWithinPartitions("tile", "n_shingles", "doc_id")
        .mapInArrow(meet, "tile long, doc_id long")
        .distinct()
    )
    return (
        tiles.join(sets.select("doc_id", "n_shingles", "bits"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "n_shingles", "doc_id")
        .mapInArrow(link, "doc_id long, other long")
        .distinct()
    )


def _true_links(
    docs: DataFrame, possible: DataFrame, sets: DataFrame, size: int, percent: int, counts: tuple[np.ndarray, np.ndarray]
) -> DataFrame:
    """(doc_id, other) links that exact intersections confirm, enough to connect every component."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for rows in _runs(batches, "tile"):
            tile, doc = (rows.column(c).to_numpy() for c in ("tile", "doc_id"))
            texts = rows.column("text")
            for b, e in zip(*_bounds(tile), strict=True):
                keys = [
                    s
                    for first, last, words in reader.blocks(texts.slice(b, e - b).to_pylist())
                    for s in shingle_sets(words, last - first, size, counts)
                ]
                n = np.array([len(s) for s in keys])

                def exact(i: int, j: int, keys: list[np.ndarray] = keys) -> bool:
                    both = len(np.intersect1d(keys[i], keys[j], assume_unique=True))
                    return 100 * both >= percent * (len(keys[i]) + len(keys[j]) - both)

                to = doc[b + _groups(n, [bitmap(s) for s in keys], percent, exact)]
                apart = doc[b:e] != to
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[b:e][apart]), pa.array(to[apart])], names=["doc_id", "other"]
                )

    order = Window.partitionBy("component").orderBy("n_shingles", "doc_id")
    # Stored, so that the size is known: a few documents are picked without shuffling all texts.
    placed = materialise(
        possible.withColumnRenamed("node", "doc_id")
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("block", F.floor((F.row_number().over(order) - 1) / TILE)),
        "placed",
    )
    blocks = placed.groupBy("component").agg((F.max("block") + 1).alias("blocks"))
    tiles = (
        placed.join(blocks, "component")
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "doc_id",
            "n_shingles",
            F.xxhash64("component", F.least("block", "with"), F.greatest("block", "with")).alias("tile"),
        )
    )
    return (
        docs.select("doc_id", "text")
        .join(placed.select("doc_id"), "doc_id", "left_semi")
        .join(tiles, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "n_shingles", "doc_id")
        .select("tile", "doc_id", "text")
        .mapInArrow(verify, "doc_id long, other long")
    )


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of texts that share 85 % of their four-word shingles."""
    return near_duplicates(documents(spark, folder), size=4, percent=85)
