"""Best-fit packing of documents into training sequences of several lengths.

Pieces are placed from long to short, each into the open sequence with the
least room that holds it. Where none does, a new sequence opens, of the length
that costs least for the words it can expect to hold. In the end every
sequence shrinks to the smallest length that fits its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.text import body, count_words, documents

LENGTHS = (512, 1024, 2048, 4096)
#: Documents packed together; more would hardly fill sequences better.
GROUP = 50_000


def sequence_cost(length: int) -> float:
    """Cost of training on a sequence: a fixed part, one by length and one by its square."""
    return 32 + length + length * length / 16384


def pack_pieces(sizes: np.ndarray, lengths: Sequence[int], costs: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and final sequence length of each piece; `sizes` must fall and fit the longest length."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    # For each amount of room, the words in pieces that fit it.
    fitting = sums[-1] - sums[np.searchsorted(-sizes, -np.arange(max(lengths) + 1))]
    sequence, offset = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(max(lengths) + 1)]
    rooms = 0  # a bit for each amount of room that some sequence has
    opened: list[int] = []
    filled: list[int] = []
    for i, size in enumerate(sizes.tolist()):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            into = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            left = sums[-1] - sums[i + 1]
            expected = lambda length: size + min(length - size, left, int(fitting[length - size]))
            _, room = min((cost / expected(length), length) for length, cost in zip(lengths, costs, strict=True) if length >= size)
            into = len(opened)
            opened.append(room)
            filled.append(0)
        sequence[i], offset[i] = into, filled[into]
        filled[into] += size
        room -= size
        if room:
            open_by_room[room].append(into)
            rooms |= 1 << room
    final = np.array(sorted(lengths))
    return sequence, offset, final[np.searchsorted(final, np.array(filled, dtype=np.int64))][sequence] if len(sizes) else sequence


def pack(sizes: DataFrame, lengths: Sequence[int] = LENGTHS, group: int = GROUP) -> DataFrame:
    """Place documents of (doc_id, size) rows into sequences.

    Returns one row per piece: doc_id, start (words of the document before the
    piece), length, sequence_id, offset (words of the sequence before it) and
    sequence_length. A document longer than the longest sequence is cut into
    pieces of that length and a rest; every word is in exactly one piece. Rows
    without words have no piece; repeated rows are packed once each, and so are
    rows without a doc_id. The same input gives the same sequences.

    Documents are dealt at random into groups of about `group`, packed apart.
    """
    longest = max(lengths)
    costs = [sequence_cost(length) for length in lengths]
    groups = max(1, round(sizes.count() / group))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        doc, size = rows.column("doc_id").combine_chunks(), rows.column("size").to_numpy()
        pieces = -(-size // longest)
        row = np.repeat(np.arange(len(doc)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        length = np.minimum(longest, size[row] - start)
        order = np.lexsort((start, doc.fill_null(-1).to_numpy()[row], -length))
        row, start, length = row[order], start[order], length[order]
        sequence, offset, final = pack_pieces(length, lengths, costs)
        number = rows.column("part")[0].as_py() * (1 << 32) + sequence
        yield pa.RecordBatch.from_arrays(
            [doc.take(pa.array(row)), *(pa.array(x) for x in (start, length, number, offset, final))],
            names=["doc_id", "start", "length", "sequence_id", "offset", "sequence_length"],
        )

    return (
        sizes.filter("size > 0")
        .select(F.col("doc_id").cast("long"), F.col("size").cast("long"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
        .groupBy("part")
        .applyInArrow(
            place, "doc_id long, start long, length long, sequence_id long, offset long, sequence_length long"
        )
    )


def word_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", count_words(body()).alias("size"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's words stand in the training sequences."""
    return pack(word_sizes(documents(spark, folder)))
