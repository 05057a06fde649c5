"""Words of many texts at once, as numpy arrays.

Texts are laid out as one array of code points; words, their documents and
their hashes come from a few passes over it. A word is a run of characters
other than space and the controls tab to carriage return.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Characters handled at once, which bounds the memory of a task; a longer text is a block of its own.
BLOCK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of a block of texts: where each begins and ends in `codes`, its text's number and its hash.

    `sums` are the running sums from which the hash of any stretch follows.
    """

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    sums: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@functools.cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


class Reader:
    """Cuts lists of texts into blocks of words.

    By default words stand between white space and only A-Z become lower case.
    With `by_letters`, they are runs of letters, all in lower case.
    """

    def __init__(self, by_letters: bool = False):
        self.by_letters = by_letters
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def blocks(self, texts: list[str | None]) -> Iterator[tuple[int, int, Words]]:
        """(first, last + 1, words) of each block; `words.text` counts from first."""
        first, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text or "") > BLOCK:
                yield first, i, self.read(texts[first:i])
                first, size = i, 0
            size += len(text or "") + 1
        if first < len(texts):
            yield first, len(texts), self.read(texts[first:])

    def read(self, texts: list[str | None]) -> Words:
        texts = [(text or "").lower() if self.by_letters else text or "" for text in texts]
        codes = np.frombuffer("".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        inside = np.zeros(len(codes) + 1, dtype=np.int8)
        if self.by_letters:
            inside[1:] = letters()[codes]
        else:
            codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
            inside[1:] = (codes != 32) & ((codes < 9) | (codes > 13))
        edges = np.diff(inside)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        begins = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        if len(self.up) < len(codes) + 1:
            n = max(len(codes) + 1, BLOCK + 2)
            self.up, self.down = powers(_BASE, n), powers(_INVERSE, n)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * self.up[: len(codes)], out=sums[1:])
        text = np.searchsorted(begins, start, side="right") - 1
        return Words(codes, start, end, text, self.hash(sums, start, end), sums)

    def hash(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of stretches of a block; equal stretches have equal hashes wherever they stand."""
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of n words; a text with fewer has its whole sequence as one."""
    count = np.bincount(words.text, minlength=1) if len(words.text) else np.zeros(1, dtype=np.int64)
    first = np.cumsum(count) - count
    full = max(0, len(words.hash) - n + 1)
    run = np.zeros(full, dtype=np.uint64)
    for k in range(n):
        run = run * _BASE + words.hash[k : k + full]
    whole = words.text[:full] == words.text[n - 1 :]
    short = np.flatnonzero((count > 0) & (count < n))
    few = np.zeros(len(short), dtype=np.uint64)
    for k in range(n - 1):
        there = count[short] > k
        few[there] = few[there] * _BASE + words.hash[first[short[there]] + k]
    text = np.concatenate([words.text[:full][whole], short])
    return text, mix(np.concatenate([run[whole], few + count[short].astype(np.uint64)]))


def find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted array `known`, -1 if it isn't there."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str | None]:
    return batch.column(column).to_pylist()
