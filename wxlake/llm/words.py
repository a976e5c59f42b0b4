"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes outside space, tab, line feed, vertical tab,
form feed and carriage return.  UTF-8 never uses those bytes inside a
character, so splitting bytes and splitting characters agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MASK = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
_SPACES = r" \t\n\x0B\f\r"


def word_count(text: Column) -> Column:
    """Number of words, as a column expression; null counts as an empty text."""
    # Every word with the white space before it becomes one mark; what follows the last word is cut.
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{_SPACES}]*+[^{_SPACES}]++", "x")
    return F.length(F.rtrim(marks, F.lit(" \t\n\x0b\x0c\r"))).cast("long")


def texts_of(column: pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; null becomes an empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def batches(texts: list[bytes], size: int = 4 << 20):
    """Slices of ``texts`` of about ``size`` bytes, so that arrays over them stay small."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class Words:
    """Words of several texts: ``first[i]`` is the number of words before text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: list[bytes]) -> Words:
    data = b"\n".join([*texts, b"\n" * 8])
    inside = (~_SPACE[np.frombuffer(data, np.uint8)]).view(np.int8)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash per word, reading eight bytes of every word at a time."""
    lanes = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    at, left = words.starts, words.ends - words.starts
    hashes = left.astype(np.uint64) + np.uint64(seed)
    active = np.arange(len(at))
    while active.size:
        lane = lanes[at] & _MASK[np.minimum(left, 8)]
        hashes[active] = mix(hashes[active] * np.uint64(0x9E3779B97F4A7C15) + lane)
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return hashes


def hash_windows(hashes: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash for every ``size`` consecutive word hashes, by position of the first."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        total = total * np.uint64(factor) + hashes[i : i + n]
    return mix(total)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Positions of the first words of those windows that lie within one text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(words.first[-1])
    return np.flatnonzero(left >= size)


def covered(positions: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that starts at one of ``positions``."""
    change = np.zeros(n + 1, np.int32)
    change[positions] += 1
    np.subtract.at(change, positions + size, 1)
    return np.cumsum(change[:-1]) > 0
