"""Finds word sequences that occur together more often than their parts would suggest.

Phrases are counted in two passes over shards of the texts.  A phrase that
occurs ``min_count`` times in all must reach its proportional share of that in at
least one shard, so the first pass mines every shard completely at that lower
support, from single words to longer phrases.  What is frequent in any shard is a
candidate, unless its counts there and the most that the other shards can hold
unseen stay below ``min_count`` together.  The second pass counts all candidates in
all shards, which gives exact totals.

Candidates are passed on as a bitmap over phrase hashes whose size doesn't depend
on the data.  It can let rare phrases through, never lose a frequent one; totals
are taken over the phrases' own words.  A shard is as large as a task can hold.
With more shards than ``min_count`` all phrases are frequent somewhere; then the
first pass moves some four bytes for each between executors and finds those that are
frequent in all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.words import Words, batches, hash_words, mix, texts_of
from wxlake.operators.sizing import broadcast_if_small
from wxlake.session import shared_root

SHARD_BYTES = 4 << 20
#: The bitmap has 2 to the power of this many bits; it is sent to every worker.
BITMAP = 27

#: For every byte: 0 in a word, 1 between words, 2 at the end of a phrase.
_KIND = bytes(1 if b in b" \t" else 2 if b in b".,;:!?\n\x0b\x0c\r" else 0 for b in range(256))
_LOWER = bytes(range(256)).lower()  # A-Z only
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hash_array(strings: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each string of a dictionary."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    text = (data.to_pybytes() if data else b"") + bytes(8)
    return hash_words(Words(text, bounds[:-1], bounds[1:], np.array([0, len(strings)])))


def _split(texts: list[bytes], lang: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words one after the other, and per word its length, language and whether a piece starts there."""
    data = b"\n".join([*texts, b""]).translate(_LOWER)
    kind = np.frombuffer(data.translate(_KIND), np.uint8)
    edges = np.flatnonzero(np.diff((kind == 0).view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    letters = np.frombuffer(data, np.uint8)[kind == 0]
    return letters, (ends - starts).astype(np.int32), lang[text].astype(np.int32), np.diff(piece, prepend=-1) > 0


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    is_first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    bounds = np.r_[np.flatnonzero(is_first), len(keys)]
    return keys[bounds[:-1]], np.diff(bounds)


def _places(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each key among the ordered ``known`` ones, or -1."""
    places = np.full(len(keys), -1, np.int32)
    for start in range(0, len(keys) if len(known) else 0, 1 << 18):  # so that temporary arrays stay small
        some = keys[start : start + (1 << 18)]
        at = np.minimum(np.searchsorted(known, some), len(known) - 1)
        places[start : start + (1 << 18)] = np.where(known[at] == some, at, -1)
    return places


def count_phrases(
    texts: list[bytes], langs: list[str], longest: int, keep: Callable[[np.ndarray, np.ndarray], np.ndarray], with_text: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, list[str], pa.Array | None]]:
    """For phrases of one word, two words and so on: hashes, counts, languages and words of those kept.

    ``keep`` takes hashes and counts.  Only phrases whose shorter parts were kept are
    looked at.  Phrases never cross a punctuation mark, a line or a text.  The empty
    phrase comes first, as often as there are words.
    """
    names, lang = np.unique(np.array(langs, object), return_inverse=True)
    letters, lengths, before, piece = (np.concatenate(c) for c in zip(*(_split(texts[b], lang[b]) for b in batches(texts)), strict=True))
    if not len(lengths):
        return
    piece = np.cumsum(piece, dtype=np.int32)
    offsets = np.r_[np.int32(0), np.cumsum(lengths, dtype=np.int32)]
    words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    word, vocabulary = words.indices.to_numpy(), words.dictionary
    word_hash, base = _hash_array(vocabulary), len(vocabulary)
    del words, offsets, letters, lengths

    at = np.arange(len(word), dtype=np.int32)
    hashes = _hash_array(pa.array([n.encode() for n in names], pa.binary()))
    tongue, text = np.arange(len(names)), pa.array([b""] * len(names), pa.binary())
    yield hashes, np.bincount(before, minlength=len(names)), names, text
    for size in range(1, longest + 1):
        keys = before.astype(np.int64) * base + word[at + (size - 1)]
        found, counts = _tally(keys)
        first, last = np.divmod(found, base)
        hashes = mix(hashes[first] * _FACTOR + word_hash[last])
        kept = keep(hashes, counts)
        found, first, last, hashes, tongue = found[kept], first[kept], last[kept], hashes[kept], tongue[first[kept]]
        if with_text:
            own = vocabulary.take(pa.array(last))
            text = own if size == 1 else pc.binary_join_element_wise(text.take(pa.array(first)), own, b" ")
        yield hashes, counts[kept], names[tongue], text
        phrase = np.full(len(word) + 1, -1, np.int32)
        phrase[at] = _places(keys, found)
        del keys
        longer = (phrase[:-1] >= 0) & (phrase[1:] >= 0)
        if size == 1:
            longer[:-1] &= piece[:-1] == piece[1:]
        at = np.flatnonzero(longer).astype(np.int32)
        before = phrase[at]


def _shards(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts with their languages, about ``size`` bytes at a time."""
    texts: list[bytes] = []
    langs: list[str] = []
    held = 0
    for part in parts:
        for text, lang in zip(texts_of(pa.chunked_array([part["text"]])), part["lang"].to_pylist(), strict=True):
            texts.append(text)
            langs.append(lang)
            held += len(text)
            if held >= size:
                yield texts, langs
                texts, langs, held = [], [], 0
    if texts:
        yield texts, langs


def _reach(support: int, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts >= support


def _dealt(hashes: np.ndarray, counts: np.ndarray, slices: int) -> pa.RecordBatch:
    """Hashes by their first ``slices`` bits; the next 32 bits of each and its count are kept as lists."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    part = (hashes >> np.uint64(64 - slices)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = pa.array(np.r_[first, len(part)], pa.int32())
    lists = ((hashes >> np.uint64(32 - slices)).astype(np.uint32).view(np.int32), counts.astype(np.int32))
    return pa.record_batch([pa.array(part[first]), *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in lists)], ["slice", "hashes", "counts"])


def _bitmap(mined: DataFrame, slices: int, least: int) -> bytes:
    """One bit for each value of the first ``BITMAP`` bits of a hash, set where counts add up to ``least``."""
    width = 1 << (BITMAP - slices)

    def fill(key: tuple, group: pa.Table) -> pa.Table:
        hashes = pc.list_flatten(group["hashes"]).to_numpy().view(np.uint32)
        counts = pc.list_flatten(group["counts"]).to_numpy()
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        enough = first[np.add.reduceat(counts, first, dtype=np.int64) >= least]
        bits = np.zeros(width, np.uint8)
        bits[hashes[enough] >> np.uint32(32 - BITMAP + slices)] = 1
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bitmap = bytearray(1 << BITMAP - 3)
    for part, bits in mined.groupBy("slice").applyInArrow(fill, "slice int, bits binary").collect():
        bitmap[part * width // 8 : (part + 1) * width // 8] = bits
    return bytes(bitmap)


def frequent_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """lang, phrase, size, n: all phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    A row of size 0 holds the number of words of each language.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.coalesce(1 + total // shard_bytes)
    slices = min(20, max(6, (total >> 24).bit_length()))  # so that one task can add up the counts of a slice

    def support(texts: list[bytes]) -> int:
        return max(1, math.ceil(min_count * sum(map(len, texts)) / total * (1 - 1e-9)))

    def overlook(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in _shards(parts, shard_bytes):
            yield pa.record_batch([pa.array([support(texts) - 1])], ["n"])

    def mine(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _shards(parts, shard_bytes):
            least = support(texts)
            for hashes, counts, *_ in count_phrases(texts, langs, longest, partial(_reach, least), with_text=False):
                yield _dealt(hashes, np.minimum(counts - least + 1, min_count), slices)

    # The most that a phrase can occur in all shards without being found in any.
    unseen = rows.mapInArrow(overlook, "n long").agg(F.sum("n")).first()[0] or 0
    mined = rows.mapInArrow(mine, "slice int, hashes array<int>, counts array<int>")
    candidates = spark.sparkContext.broadcast(_bitmap(mined, slices, min_count - unseen))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(candidates.value, np.uint8)

        def known(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
            bit = hashes >> np.uint64(64 - BITMAP)
            return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0

        for texts, langs in _shards(parts, shard_bytes):
            for size, (_, counts, tongues, text) in enumerate(count_phrases(texts, langs, longest, known, with_text=True)):
                columns = [pa.array(tongues, pa.string()), text.cast(pa.string()), pa.array(np.full(len(counts), size, np.int32)), pa.array(counts, pa.int64())]
                yield pa.record_batch(columns, ["lang", "phrase", "size", "n"])

    counted = rows.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()


def _exact(value: Column | str) -> Column:
    """A number whose products may pass 64 bits."""
    return F.col(value).cast("decimal(19,0)") if isinstance(value, str) else value.cast("decimal(19,0)")


def _parts(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def score_phrases(counted: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, score for every phrase of several words that isn't just part of a longer one.

    A phrase that occurs ``a`` times is cut in two places or fewer parts that occur
    ``l`` and ``r`` times; its score is 2,000,000 a / (l + r), rounded down, at the
    cut where that is lowest (the first of several).  A phrase is left out if at
    least 80% of its occurrences lie in one longer phrase.
    """
    known = broadcast_if_small(counted.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times")), 16 << 20)
    several = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = several.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _parts(1, F.col("cut")).alias("left"), _parts(F.col("cut") + 1, F.col("size")).alias("right"))
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(side), F.col("times").alias(times)), ["lang", side])
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * _exact("a"), _exact("l") + _exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    def of_length(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: _parts(start, n))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), of_length))
    around = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (_exact("longer") * 5 < _exact("a") * 4)
    return scored.join(around, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased.  Words are separated by blanks and tabs, and phrases end at
    ``.,;:!?`` and line ends.  ``n`` is the number of words of the language; texts
    without one count as ``und``, and null texts have no words.  Equal scores are
    ordered by ``a``, greatest first, then by the phrase's bytes.
    """
    counted = frequent_phrases(docs, min_count, longest)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    scored = score_phrases(counted).withColumn("lot", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # Every lot gives its best, so that no language is ranked in one task as a whole.
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "lot").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counted.where("size = 0").select("lang", F.col("n"))
    return ranked.join(broadcast_if_small(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
