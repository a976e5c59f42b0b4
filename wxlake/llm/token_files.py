"""Stores a corpus as token ids in compressed byte planes, and reads it back.

The files are Parquet files, so that any store Spark can write to will do.  A
row is a chunk: some whole documents in ascending order of doc_id.

=============  ==============================================================
``part``       file order: all ids of a part come before those of the next
``chunk``      order within the part
``doc_ids``    the documents, in order
``lengths``    their numbers of ids, the end id included
``planes``     sizes of the compressed planes, four for each block of ids
``data``       the compressed planes one after the other
=============  ==============================================================

A block holds ``BLOCK`` ids of 32 bits (the last one of a chunk may be shorter).
It is transposed into four planes: the lowest byte of every id, then the next,
and so on.  Each plane is compressed by itself with zstandard; the upper ones
are nearly constant and shrink to almost nothing.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxlake.llm.words import texts_of

BLOCK = 1 << 16
CHUNK = 1 << 20  # a chunk ends with the document that fills it
#: Words that each worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Bytes of the longest word remembered; texts without spaces have longer ones that never come back.
LONGEST = 64

#: Letters with one code point and a lower case of their own, and the words made of them.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
_PLAIN = re.compile(f"[{_LETTERS}]+")
#: Punctuation between such a letter and white space, which many tokenizers split from the word.
_MARKS = re.compile(rb"[!-&(-/:;=?@\[-`{}~](?:(?<=[A-Za-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))[!-&(-/:;=?@\[-`{}~]*(?=[ \n\r\t])")

_FILE = "part int, chunk int, doc_ids array<long>, lengths array<long>, planes array<int>, data binary"


class WordEncoder:
    """Ids of whole texts, as little-endian 32-bit numbers.

    The tokenizer must drop white space between words, so that words can be
    encoded one by one; the ids of frequent words are kept.  If it also splits
    punctuation from words, words of plain letters are encoded without the marks
    after them and go straight to its model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}
        self.letters = self._letters()

    def _letters(self) -> dict[int, str]:
        """What the model gets for each plain letter; empty if plain words can't be told apart without the tokenizer."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or self.tokenizer.post_processor is not None:
            return {}
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if any(_PLAIN.fullmatch(token) or _MARKS.search(f"{token} ".encode()) for token in added):
            return {}  # such a token may lie inside a word

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

        letters, marks = {ord(c): "".join(parts(c)) for c in _LETTERS}, "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
        return letters if parts(_LETTERS + marks) == [_LETTERS.translate(letters), marks] else {}

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        others = []
        for word in words:
            text = word.decode()
            if self.letters and _PLAIN.fullmatch(text):
                ids = [token.id for token in self.model.tokenize(text.translate(self.letters))]
                yield word, struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append((word, text))
        found = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        yield from ((word, np.array(f.ids, "<u4").tobytes()) for (word, _), f in zip(others, found, strict=True))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            words = (_MARKS.sub(rb" \g<0>", text) if self.letters else text).split()
            unknown = list(set(words).difference(self.ids))
            if unknown:
                if len(self.ids) > REMEMBERED:
                    self.ids.clear()
                    unknown = list(set(words))
                self.ids.update(self._encode_words(unknown))
            yield b"".join(map(self.ids.__getitem__, words))
            for word in unknown:
                if len(word) > LONGEST:
                    del self.ids[word]


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later ones know the words already."""
    return WordEncoder(path)


def pack(ids: bytes) -> tuple[list[int], bytes]:
    """Sizes of the compressed planes, and the planes."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for start in range(0, len(ids), 4 * BLOCK):
        block = np.frombuffer(ids, np.uint8, min(4 * BLOCK, len(ids) - start), start)
        planes += [compress(plane.tobytes()) for plane in block.reshape(-1, 4).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack(sizes: list[int], data: bytes) -> bytes:
    decompress = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum([0, *sizes])
    planes = [np.frombuffer(decompress(data[a:b]), np.uint8) for a, b in zip(ends, ends[1:], strict=False)]
    return b"".join(np.stack(planes[i : i + 4], axis=1).tobytes() for i in range(0, len(planes), 4))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1) -> None:
    """Encode all texts and store them at ``path`` in ascending order of doc_id, null first.

    ``end_id`` follows the ids of every document; null texts have no other id.
    """
    model = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part_no, chunk = shared_encoder(model), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, bytes]] = []
        size = 0

        def full() -> pa.RecordBatch:
            planes, data = pack(b"".join(ids for _, ids in held))
            row = {"part": part_no, "chunk": chunk, "doc_ids": [i for i, _ in held], "lengths": [len(ids) // 4 for _, ids in held], "planes": planes, "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for part in parts:
            texts = texts_of(pa.chunked_array([part["text"]]))
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= CHUNK:
                    yield full()
                    chunk, held, size = chunk + 1, [], 0
        if held:
            yield full()

    schema = pa.schema(
        [("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.int32())), ("data", pa.binary())]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _FILE).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str, *, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 (and ids if asked for).

    ``start`` is the number of ids of all documents before it.
    """
    files = spark.read.schema(_FILE).parquet(path)

    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                ids, lengths = unpack(row["planes"], row["data"]), row["lengths"]
                ends = np.cumsum([0, *lengths])
                each = [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)]
                n = len(each)
                yield pa.record_batch(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["chunk"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends[:-1], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([zlib.crc32(x) for x in each], pa.int64()),
                        pa.array([np.frombuffer(x, "<u4") if with_ids else None for x in each], pa.list_(pa.int64())),
                    ],
                    ["part", "chunk", "doc_id", "within", "n_tokens", "ids_crc32", "ids"],
                )

    found = files.mapInArrow(decode, "part int, chunk int, doc_id long, within long, n_tokens long, ids_crc32 long, ids array<long>")
    sizes = files.select("part", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier, before = [], 0
    for part, n in sorted(sizes.groupBy("part").agg(F.sum("n")).collect()):  # one number per file
        earlier.append((part, before))
        before += n
    parts = spark.createDataFrame(earlier, "part int, before long")
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = sizes.withColumn("n", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(parts), "part").select("part", "chunk", (F.col("before") + F.col("n")).alias("before"))
    out = found.join(chunks, ["part", "chunk"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")
    return out if with_ids else out.drop("ids")
