"""Packs documents into training sequences of equal length with little padding.

A document longer than a sequence first fills whole sequences.  What is left of
each document is dealt into lots of some hundred sequences by a hash, and every
lot is balanced by itself with multiway differencing: each piece starts as a
partial partition of its own, and the two partitions with the greatest imbalance
are merged again and again so that the fullest sequence of one meets the
emptiest of the other.  The result is nearly equal sequences.  If one of them
exceeds the capacity, the lot is balanced again with one sequence more.

Differencing needs some small pieces to even out the last tokens.  Of every
``cut_every`` documents one is therefore cut into ever smaller halves; the
others stay whole.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxlake.session import shared_root

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
LEAST_PIECE = 8

_PIECES = "piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


class ByteEncoder:
    """Ids of whole texts under the byte-level vocabulary ``byte_bpe_50k`` of a folder."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.patient = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # very long runs of white space are too deep for its pattern matcher
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, "<u4")


@cache
def shared_encoder(folder: str) -> ByteEncoder:
    return ByteEncoder(folder)


def balance(sizes: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` parts each size goes to, so that the parts' sums are nearly equal.

    A partial partition is held as its sums in ascending order, less the smallest,
    and one piece of every part that has any; pieces of one part form a tree.
    """
    tree = np.arange(len(sizes))
    heap: list[tuple] = [(-int(size), i, None, None) for i, size in enumerate(sizes)]
    heapq.heapify(heap)

    def parts(spread: int, number: int, sums: np.ndarray | None, heads: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        if sums is None or heads is None:
            sums, heads = np.zeros(n, np.int64), np.full(n, -1)
            sums[-1], heads[-1] = -spread, number
        return sums, heads

    for number in range(len(sizes), 2 * len(sizes) - 1):
        (sums, heads), (other_sums, other_heads) = parts(*heapq.heappop(heap)), parts(*heapq.heappop(heap))
        sums, other_heads = sums + other_sums[::-1], other_heads[::-1]
        both = (heads >= 0) & (other_heads >= 0)
        tree[other_heads[both]] = heads[both]
        order = np.argsort(sums, kind="stable")
        heads = np.where(heads >= 0, heads, other_heads)[order]
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), number, sums, heads))
    while not np.array_equal(tree, above := tree[tree]):
        tree = above
    return np.unique(tree, return_inverse=True)[1]


def fill_sequences(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: full pieces have one each, the others share as few as balancing allows."""
    sequence = np.arange(len(lengths))
    small = np.flatnonzero(lengths < capacity)
    n = -(-int(lengths[small].sum()) // capacity)
    while small.size:
        dealt = balance(lengths[small], n)
        if np.bincount(dealt, lengths[small]).max() <= capacity:
            sequence[small] = len(lengths) + dealt
            break
        n += 1
    return sequence


def cut(n_tokens: int, capacity: int, halve: bool) -> list[int]:
    """Where the pieces of a document start, and its end."""
    starts = list(range(0, n_tokens, capacity))
    rest = n_tokens - starts[-1]
    while halve and LEAST_PIECE < rest < capacity:
        starts.append(n_tokens - rest // 2)
        rest //= 2
    return [*starts, n_tokens]


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
    capacity: int = 2048,
    *,
    sequences_per_lot: int = 256,
    cut_every: int = 4,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset (and ids if asked for).

    ``start`` and ``doc_tokens`` count ids of the document, ``end_id`` included,
    which follows the ids of every text.  ``offset`` is the piece's place in its
    sequence; sequence ids are unique but not consecutive.  Null texts count as
    empty and give one piece, the end id.  Rows with one doc_id, or none, are
    separate documents.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = pa.schema([(c.split()[0], pa.list_(pa.int32()) if "array" in c else pa.int64()) for c in _PIECES.split(", ")])

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, piece = shared_encoder(folder), TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4")
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                ids = np.concatenate([encoder.encode(text or ""), end])
                bounds = cut(len(ids), capacity, zlib.crc32(ids, (doc_id or 0) & 0xFFFFFFFF) % cut_every == 0)
                for a, b in zip(bounds, bounds[1:], strict=False):
                    rows.append((piece, doc_id, a, b - a, zlib.crc32(ids[a:b]), len(ids), ids[a:b] if with_ids else None))
                    piece += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    pieces = docs.select("doc_id", "text").mapInArrow(encode, _PIECES).checkpoint()
    shared = pieces.where(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    lots = max(1, round(shared / (capacity * sequences_per_lot)))

    def fill(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("piece")  # so that a repeated task gives the same
        lengths = lot["length"].to_numpy()
        sequence = fill_sequences(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(sequence[order]) > 0]
        offset = np.empty_like(lengths)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        numbers = (lot["lot"].to_numpy() << 32) + sequence
        return lot.drop_columns(["piece", "lot"]).append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))

    filled = _PIECES.removeprefix("piece long, ") + ", sequence_id long, offset long"
    packed = pieces.withColumn("lot", F.pmod(F.xxhash64("piece"), F.lit(lots))).groupBy("lot").applyInArrow(fill, filled)
    return packed if with_ids else packed.drop("ids")


def sequences(pieces: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """The training sequences of packed pieces with ids: sequence_id, n_tokens, ids (padded to ``capacity``)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence holds
    ids = F.flatten(F.transform(parts, lambda p: p["ids"]))
    padding = F.array_repeat(F.lit(pad_id), F.lit(capacity) - F.size("ids"))
    return pieces.groupBy("sequence_id").agg(ids.alias("ids")).select("sequence_id", F.size("ids").alias("n_tokens"), F.concat("ids", padding).alias("ids"))
