"""Keeps documents that pass fixed rules and look like documents people rated as good.

Every document gets a few statistics of the kind that quality rules test.  Two
fixed rules reject outright.  For the rest, an isolation forest (trees of random
splits) is grown over rated good documents: an unusual document is alone after
few splits, so its paths are short.  The path length below which a document is
rejected is set from rated documents that the trees have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.words import (
    batches,
    covered,
    hash_windows,
    hash_words,
    mix,
    split_words,
    texts_of,
    whole_windows,
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_MARKS = np.isin(np.arange(256), list(b"!?=_{}[]\\/~^"))
_CONTINUED = (np.arange(256) & 0xC0) == 0x80


def count_rules(texts: list[bytes]) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    out = [np.zeros((0, len(COUNTS)), np.int64)]
    for part in batches(texts):
        some = texts[part]
        words = split_words(some)
        data = np.frombuffer(words.data, np.uint8)
        ends = np.cumsum([0, *(len(t) + 1 for t in some)])

        def per_text(flags: np.ndarray, ends=ends) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends])

        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.starts] = 1
        inside[words.ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
        hashes = hash_words(words)
        salt = words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        whole = whole_windows(words, 5)
        windows = mix(hash_windows(hashes, 5)[whole] + salt[whole])
        order = np.argsort(windows, kind="stable")
        same = np.diff(windows[order]) == 0
        twice = np.zeros(len(whole), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        repeated = covered(whole[twice], 5, len(hashes))
        by_word = np.concatenate([[0], np.cumsum(repeated)])
        distinct = np.bincount(words.text[np.unique(mix(hashes + salt), return_index=True)[1]], minlength=len(some))
        lines = []
        for text in some:
            full = [x for x in text.split(b"\n") if x.strip()]
            lines.append(len(full) - len(set(full)))
        out.append(
            np.column_stack(
                [words.counts, per_text(inside & ~_CONTINUED[data]), per_text(_SYMBOLS[data]), lines, np.diff(by_word[words.first]), per_text(_CAPITALS[data]), per_text(_MARKS[data]), distinct]
            )
        )
    return np.concatenate(out).astype(np.int64)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in runs of five that occur twice."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def features(counts: np.ndarray) -> np.ndarray:
    """Shares that do not depend on the length of a text."""
    n, chars = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    return np.column_stack(
        [
            np.minimum(counts[:, 1] / n, 30),
            counts[:, 2] / n,
            counts[:, 3] / n,
            counts[:, 4] / n,
            counts[:, 5] / chars,
            counts[:, 6] / n,
            np.log(np.maximum(counts[:, 7], 1)) / np.log(np.maximum(n, 2)),
        ]
    )


def _mean_path(n: np.ndarray | float):
    """Mean depth at which one of ``n`` rows is alone in a random tree."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1.0)


@dataclass
class IsolationForest:
    """Trees of equal depth, stored by level: node ``i`` leads to ``2 i + 1`` and ``2 i + 2``."""

    column: np.ndarray  # tree, node; -1 at leaves
    split: np.ndarray
    length: np.ndarray  # path length of rows that end at a leaf
    shortest: float = 0.0  # rows with a shorter mean path are unusual

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(2, min(sample, len(rows))))))
        column = np.full((trees, 2 ** (depth + 1) - 1), -1)
        split, length = np.zeros(column.shape), np.zeros(column.shape)
        low, high = rows.min(axis=0), rows.max(axis=0)
        margin = np.maximum(high - low, 0.05)  # leaves room to cut off values that good rows never have
        for t in range(trees):
            todo = [(0, 0, rows[rng.permutation(len(rows))[:sample]], low - margin, high + margin)]
            while todo:
                node, level, some, lo, hi = todo.pop()
                if level == depth or len(some) == 0:
                    length[t, node] = level + _mean_path(len(some)) if len(some) else level
                    continue
                c = rng.integers(rows.shape[1])
                at = rng.uniform(lo[c], hi[c])
                column[t, node], split[t, node] = c, at
                over = some[:, c] > at
                hi_left, lo_right = hi.copy(), lo.copy()
                hi_left[c] = lo_right[c] = at
                todo += [(2 * node + 1, level + 1, some[~over], lo, hi_left), (2 * node + 2, level + 1, some[over], lo_right, hi)]
        return cls(column, split, length)

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of every row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, split, length in zip(self.column, self.split, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            while True:
                c = column[node]
                inner = c >= 0
                if not inner.any():
                    break
                node = np.where(inner, 2 * node + 1 + (rows[every, c] > split[node]), node)
            total += length[node]
        return total / len(self.column)


def fit_forest(
    docs: DataFrame, labels: DataFrame, *, max_labelled: int = 6000, trees: int = 100, sample: int = 256, spared: float = 0.998, seed: int = 7
) -> IsolationForest | None:
    """A forest over at most ``max_labelled`` rated documents, chosen by a seeded hash of their ids.

    Half of the good ones grow the trees.  The other half set the shortest
    allowed path, so that the share ``spared`` of them stays.
    None if there are not enough rated good documents (20).
    """
    rated = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = rated.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_labelled)
    counted = count_documents(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality")
    rows = sorted(tuple(r) for r in counted.select("doc_id", "quality", *COUNTS).collect())
    if not rows:
        return None
    table = np.array(rows, np.int64)
    table = table[~base_failed(table[:, 2:])]
    good = features(table[table[:, 1] == 1][:, 2:])
    if len(good) < 20:
        return None
    forest = IsolationForest.grow(good[::2], trees, sample, seed)
    held_out = np.sort(forest.paths(good[1::2]))
    forest.shortest = float(held_out[int((1 - spared) * len(held_out))])
    return forest


def count_documents(docs: DataFrame, *carried: str, forest: IsolationForest | None = None) -> DataFrame:
    """doc_id, the ``carried`` columns, ``COUNTS``, base_failed and kept."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = count_rules(texts_of(pa.chunked_array([part["text"]])))
            failed = base_failed(counts)
            kept = ~failed
            if forest is not None and len(counts):
                kept &= forest.paths(features(counts)) >= forest.shortest
            yield pa.record_batch(
                [part["doc_id"], *(part[c] for c in carried), *(pa.array(c) for c in counts.T), pa.array(failed), pa.array(kept)],
                ["doc_id", *carried, *COUNTS, "base_failed", "kept"],
            )

    kinds = dict(docs.dtypes)
    schema = ", ".join(
        [f"doc_id {kinds['doc_id']}", *(f"{c} {kinds[c]}" for c in carried), *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean"]
    )
    return docs.select("doc_id", "text", *carried).mapInArrow(count, schema)


def judge_documents(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """One row per document with its rule statistics and ``kept``; ``fit`` goes to ``fit_forest``.

    Null texts count as empty and fail the word rule.  Null ids and repeated
    rows are judged like any other; ratings that are null are not used.  Without
    enough ratings only the fixed rules decide.  Other columns are ignored.
    """
    return count_documents(docs, forest=fit_forest(docs, labels, **fit))
