"""Removes long passages that a document with a smaller id already holds.

Every run of ``k`` words is an edge of a De Bruijn graph (its nodes are the
runs of ``k - 1`` words), and every document is a walk through that graph.

1. Documents are dealt into chunks by ranges of ids.  Each chunk lists its
   distinct edges as hashes, packed by hash bucket, so that a passage shared by
   any number of documents travels once per chunk.
2. Each bucket finds the first chunk that holds an edge.  As chunks follow the
   ids, that chunk holds the smallest id with the edge.
3. Each chunk joins the answers to its documents.  Neighbouring repeated edges
   with the same source compact to one path, the longest passage that came
   from there, and the words on it are removed.
4. Each path is joined to the chunk it came from, where the edges lead to
   source coordinates (document and word).  The words found there must be the
   same; otherwise two edges have shared a hash and the job stops with an
   error that names the seed to change.  A hash has 64 bits beside its bucket's, so for
   ``n`` edges in ``b`` buckets the chance of that is about n^2 / (b * 2^65).

Texts move once: all steps that read them share one exchange.
"""

from __future__ import annotations

import hashlib
import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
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

_LAST = np.iinfo(np.int64).max
_OUT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, target int, paths binary"


def _chunks(docs: DataFrame, chunk_chars: int) -> tuple[DataFrame, int]:
    """``docs`` with ``chunk``, which rises with doc_id; null ids come last."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / chunk_chars) + 1
    shares = [i / n for i in range(1, n)]
    bounds = docs.approxQuantile("doc_id", shares, 0.1 / n) if shares else []
    splits = [-math.inf, *(sorted(set(bounds)) or [0.0]), math.inf]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="chunk", handleInvalid="keep").transform(
        docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("place"))
    )
    return dealt.select(F.col("chunk").cast("int").alias("chunk"), "doc_id", "text"), n


class _Edges:
    """The edges of one chunk: distinct hashes in order, and where each window leads."""

    def __init__(self, table: pa.Table, k: int, seed: int, buckets: int):
        ids = table["doc_id"].fill_null(_LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], order
        texts = texts_of(table["text"])
        self.texts = [texts[i] for i in order]
        hashes, buckets_of, at, self.n_words = [], [], [], []
        before = 0
        for part in batches(self.texts):
            words = split_words(self.texts[part])
            of_words = hash_words(words, seed)
            whole = whole_windows(words, k)
            hashes.append(hash_windows(of_words, k)[whole])
            other = hash_windows(mix(of_words), k, 0xC2B2AE3D27D4EB4F)[whole]
            buckets_of.append((other % np.uint64(buckets)).astype(np.int32))
            at.append(whole + before)
            before += int(words.first[-1])
            self.n_words.append(words.counts)
        self.n_words = np.concatenate([np.zeros(0, np.int64), *self.n_words])
        self.first_word = np.concatenate([[0], np.cumsum(self.n_words)])
        self.at = np.concatenate([np.zeros(0, np.int64), *at])
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        buckets_of = np.concatenate([np.zeros(0, np.int32), *buckets_of])
        order = np.lexsort((hashes, buckets_of))  # stable: the smallest id comes first
        hashes, buckets_of = hashes[order], buckets_of[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (buckets_of[1:] != buckets_of[:-1])
        self.hashes, self.bucket = hashes[new], buckets_of[new]
        self.source = self.at[order[new]]  # word at which the edge first appears
        self.edge = np.empty(len(order), np.int64)
        self.edge[order] = np.cumsum(new) - 1
        self.bounds = np.searchsorted(self.bucket, np.arange(buckets + 1))

    def documents(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_word, words, "right") - 1


def _planes(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences, byte by byte, which leaves long runs of zeros to compress."""
    steps = np.diff(numbers, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _first_chunks(table: pa.Table) -> pa.Table:
    """For every edge of a bucket and chunk: 1 + the first chunk with it, or 0 if that is its own."""
    chunks = table["chunk"].to_numpy()
    order = np.argsort(chunks, kind="stable")
    lists = [_from_planes(table["edges"][int(i)].as_py()) for i in order]
    sizes = [len(x) for x in lists]
    edges = np.concatenate(lists)
    owner = np.repeat(chunks[order], sizes)
    by_edge = np.argsort(edges, kind="stable")
    ordered = edges[by_edge]
    new = np.ones(len(edges), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.empty(len(edges), np.int32)
    first[by_edge] = owner[by_edge[new]][np.cumsum(new) - 1]
    answer = np.where(first < owner, first + 1, 0).astype(np.int32)
    parts = np.split(answer, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "chunk": pa.array(chunks[order], pa.int32()),
            "bucket": table["bucket"].combine_chunks().take(pa.array(order)).cast(pa.int32()),
            "first": pa.array([x.tobytes() for x in parts], pa.binary()),
        }
    )


def _paths(edges: _Edges, positions: np.ndarray, sources: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring windows whose source is the same (or moves along with them), as ranges of ``positions``."""
    if not len(positions):
        return []
    breaks = np.flatnonzero((np.diff(positions) != 1) | (np.diff(sources) != 0) | (np.diff(edges.documents(positions)) != 0)) + 1
    return list(zip([0, *breaks], [*breaks, len(positions)], strict=True))


def _same_words(own: list[bytes], source: list[bytes], k: int, starts, at, seed: int) -> None:
    """Stop unless the windows at ``starts`` of ``own`` hold the words at ``at`` of ``source``."""
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(at) != 1)) + 1
    for a, b in zip([0, *breaks], [*breaks, len(starts)], strict=True):
        if b > a and own[starts[a] : starts[b - 1] + k] != source[at[a] : at[b - 1] + k]:
            raise ValueError(f"two passages share a hash under seed {seed}; run again with another seed")


def remove_repeated_passages(
    docs: DataFrame, k: int = 13, *, with_text: bool = False, seed: int = 1, chunk_chars: int = 5_000_000
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 (and kept_text if asked for).

    A word goes if it lies in a window of ``k`` words whose word sequence also
    starts in a document with a smaller ``doc_id``.  All windows are judged on
    the input texts.  The kept words are joined by one space.

    Null texts count as empty.  Null ids count as larger than any other and as
    equal to each other; rows with equal ids never remove each other's words.
    Texts under ``k`` words stay whole.  Other columns are ignored.
    """
    texts, buckets = _chunks(docs, chunk_chars)
    texts = texts.repartition(buckets, "chunk")

    def list_edges(table: pa.Table) -> pa.Table:
        edges, b = _Edges(table, k, seed, buckets), range(buckets)
        full = [i for i in b if edges.bounds[i] < edges.bounds[i + 1]]
        packed = [_planes(edges.hashes[edges.bounds[i] : edges.bounds[i + 1]]) for i in full]
        chunk = table["chunk"][0].as_py()
        return pa.table({"chunk": pa.array([chunk] * len(full), pa.int32()), "bucket": pa.array(full, pa.int32()), "edges": pa.array(packed, pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_batches([], out_schema)
        chunk = table["chunk"][0].as_py()
        edges = _Edges(table, k, seed, buckets)
        first = np.zeros(len(edges.hashes), np.int32)
        for bucket, answer in zip(answers["bucket"].to_pylist(), answers["first"].to_pylist(), strict=True):
            first[edges.bounds[bucket] : edges.bounds[bucket + 1]] = np.frombuffer(answer, np.int32)
        far = first[edges.edge] - 1
        own = edges.source[edges.edge]
        near = (far < 0) & (edges.ids[edges.documents(own)] < edges.ids[edges.documents(edges.at)])
        gone = covered(edges.at[(far >= 0) | near], k, int(edges.first_word[-1]))

        lists = [t.split() for t in edges.texts]
        every = [w for x in lists for w in x]
        _same_words(every, every, k, edges.at[near], own[near], seed)
        asked: dict[int, set[bytes]] = {}
        distant = far >= 0
        positions, sources = edges.at[distant], far[distant]
        for a, b in _paths(edges, positions, sources):
            asked.setdefault(int(sources[a]), set()).add(b" ".join(every[positions[a] : positions[b - 1] + k]))

        ids, removed, digests, kept_texts = [], [], [], []
        for i, words in enumerate(lists):
            a, b = edges.first_word[i], edges.first_word[i + 1]
            kept = b" ".join(compress(words, ~gone[a:b]))
            removed.append(int(gone[a:b].sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            kept_texts.append(kept.decode() if with_text else None)
            ids.append(None if edges.ids[i] == _LAST else int(edges.ids[i]))
        n, m = len(ids), len(asked)
        return pa.table(
            [
                ids + [None] * m,
                list(edges.n_words) + [None] * m,
                removed + [None] * m,
                digests + [None] * m,
                kept_texts + [None] * m,
                [chunk] * n + list(asked),
                [None] * n + [b"\n".join(sorted(x)) for x in asked.values()],
            ],
            schema=out_schema,
        )

    def verify(table: pa.Table, found: pa.Table) -> pa.Table:
        asked = [p for x in found["paths"].drop_null().to_pylist() for p in x.split(b"\n")]
        if asked:
            edges = _Edges(table, k, seed, buckets)
            every = [w for t in edges.texts for w in t.split()]
            paths = _Edges(pa.table({"doc_id": pa.array(range(len(asked)), pa.int64()), "text": pa.array(asked, pa.binary())}), k, seed, buckets)
            at = np.zeros(len(paths.hashes), np.int64)
            for b in range(buckets):
                lo, hi = edges.bounds[b], edges.bounds[b + 1]
                mine = slice(paths.bounds[b], paths.bounds[b + 1])
                at[mine] = edges.source[lo + np.searchsorted(edges.hashes[lo:hi], paths.hashes[mine])]
            _same_words([w for t in paths.texts for w in t.split()], every, k, paths.at, at[paths.edge], seed)
        return found.filter(found["n_words"].is_valid()).select(result_schema.names)

    out_schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string()), ("target", pa.int32()), ("paths", pa.binary())]
    )
    result_schema = pa.schema(list(out_schema)[:5])
    listed = texts.groupBy("chunk").applyInArrow(list_edges, "chunk int, bucket int, edges binary")
    answers = listed.groupBy("bucket").applyInArrow(_first_chunks, "chunk int, bucket int, first binary")
    found = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, _OUT)
    checked = texts.groupBy("chunk").cogroup(found.groupBy("target")).applyInArrow(
        verify, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
    return checked if with_text else checked.drop("kept_text")
