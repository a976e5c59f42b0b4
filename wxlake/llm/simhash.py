"""Groups documents whose SimHash fingerprints differ in a few bits only.

All pairs of fingerprints within the distance are found exactly with
vantage-point trees.  A node of such a tree has a vantage point and a radius:
members closer than the radius go one way, the others the other way.  By the
triangle inequality a search may skip a side whose members must be too far from
the query; a query near the boundary visits both.

Two fingerprints that differ in at most ``d`` bits agree in at least one of
``d + 1`` parts.  So every fingerprint goes to one shard for each of its parts,
where it meets all others with the same part, and each shard has a tree of its
own.  That is ``d + 1`` copies at any size of the corpus.  Where more
fingerprints agree in a part than one shard should hold, the top of a tree,
grown on a bounded sample, deals them to several shards, and queries near a
boundary also go to the shard beyond it.

Only distinct fingerprints are searched, and a shard reports for each linked
fingerprint the smallest one it is connected to there, never all pairs of a
group.  Components over these links then give the groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.graph import components, local_components
from wxlake.llm.words import batches, split_words, texts_of
from wxlake.session import shared_root

#: Members of a node that are compared with all its queries at once.
LEAF = 128


def fingerprints(texts: list[bytes], shingle: int, seed: int) -> np.ndarray:
    """SimHash of each lower-cased text: a bit is set if it is in over half the shingle hashes."""
    out = [np.zeros(0, np.uint64)]
    for part in batches(texts, 1 << 20):
        some = [t.lower() for t in texts[part]]
        hashes, counts = [], []
        for text in some:
            text = b" ".join(text.split())
            words = split_words([text])
            n = len(words.starts)
            last = words.ends[min(shingle, n) - 1 :] if n else words.ends
            starts = words.starts[: len(last)]
            hashes += [xxhash.xxh64_intdigest(text[a:b], seed) for a, b in zip(starts.tolist(), last.tolist(), strict=True)]
            counts.append(len(last))
        counts = np.array(counts)
        found = np.array(hashes, np.uint64)
        print_of = np.zeros(len(some), np.uint64)
        full = np.flatnonzero(counts)
        first = (np.cumsum(counts) - counts)[full]
        for bit in range(64 if len(full) else 0):
            ones = np.add.reduceat((found >> np.uint64(bit) & np.uint64(1)).astype(np.int64), first)
            print_of[full] |= (2 * ones > counts[full]).astype(np.uint64) << np.uint64(bit)
        out.append(print_of)
    return np.concatenate(out)


def fingerprint_documents(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed 64-bit number."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = fingerprints(texts_of(pa.chunked_array([part["text"]])), shingle, seed)
            yield pa.record_batch([part["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {dict(docs.dtypes)['doc_id']}, bits long")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


@dataclass
class Node:
    """Members within ``radius`` of ``vantage`` are ``near``; a side is a node or a shard number."""

    vantage: np.uint64
    radius: int
    near: Node | int
    far: Node | int


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """The vantage point, of a few tried, whose middle distance parts the points best."""
    best = (np.inf, points[0], 0)
    for vantage in rng.choice(points, 6):
        away = _distance(points, vantage)
        radius = int(np.median(away))
        for r in (radius - 1, radius):
            boundary = np.mean(np.abs(away - (r + 0.5)) < 3.5)  # queries that must visit both sides
            uneven = abs(np.mean(away <= r) - 0.5)
            best = min(best, (boundary + 2 * uneven, vantage, r), key=lambda x: x[0])
    return best[1], best[2]


def grow_top(sample: np.ndarray, levels: int, seed: int = 5) -> tuple[Node | int, int]:
    """The top ``levels`` of a tree and its number of shards."""
    rng, shards = np.random.default_rng(seed), iter(range(1 << 60))

    def grow(points: np.ndarray, left: int) -> Node | int:
        if left == 0 or len(points) < 16:
            return next(shards)
        vantage, radius = _split(points, rng)
        near = _distance(points, vantage) <= radius
        if near.all() or not near.any():
            return next(shards)
        return Node(vantage, radius, grow(points[near], left - 1), grow(points[~near], left - 1))

    return grow(sample, levels), next(shards)


def deal(top: Node | int, points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, points, which of them are its members): the others are near its boundary."""
    todo = [(top, points, np.ones(len(points), bool))]
    while todo:
        node, some, members = todo.pop()
        if not len(some):
            continue
        if isinstance(node, int):
            yield node, some, members
            continue
        away = _distance(some, node.vantage).astype(np.int64)
        near, far = away <= node.radius + bits, away > node.radius - bits
        todo += [(node.near, some[near], (members & (away <= node.radius))[near]), (node.far, some[far], (members & (away > node.radius))[far])]


def find_links(points: np.ndarray, members: np.ndarray, queries: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indices into ``points`` (a member, a query) that differ in at most ``bits`` bits."""
    rng = np.random.default_rng(len(points))
    todo = [(members, queries)]
    while todo:
        own, asked = todo.pop()
        if not len(own) or not len(asked):
            continue
        parts = None
        if len(own) > LEAF:
            vantage, radius = _split(points[own] if len(own) < 2000 else points[rng.choice(own, 2000)], rng)
            near = _distance(points[own], vantage) <= radius
            if near.any() and not near.all():
                away = _distance(points[asked], vantage).astype(np.int64)
                parts = [(own[near], asked[away <= radius + bits]), (own[~near], asked[away > radius - bits])]
        if parts:
            todo += parts
            continue
        for i in range(0, len(asked), 1 << 13):
            some = asked[i : i + (1 << 13)]
            for j in range(0, len(own), LEAF):
                block = own[j : j + LEAF]
                a, b = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[some][None, :]) <= bits)
                a, b = block[a], some[b]
                yield a[a != b], b[a != b]


@dataclass
class Places:
    """Where fingerprints go by their parts: ``place`` and ``levels`` per part and value of that part."""

    place: np.ndarray
    levels: np.ndarray
    stride: int

    def values(self, points: np.ndarray, part: int) -> np.ndarray:
        return (points >> np.uint64(part * self.stride) & np.uint64(self.place.shape[1] - 1)).astype(np.int64)


def place_parts(sizes: np.ndarray, stride: int, shard_size: int) -> Places:
    """Neighbouring values of a part share a place until it is full; ``sizes`` counts fingerprints per part and value."""
    before = (np.cumsum(sizes, axis=1) - sizes) // shard_size
    first = np.concatenate([[0], np.cumsum(before.max(axis=1) + 1)[:-1]])
    levels = np.ceil(np.log2(np.maximum(1, sizes / shard_size))).astype(np.int8)
    return Places((before + first[:, None]).astype(np.int64), levels, stride)


def spread_points(places: Places, tops: dict[int, Node | int], points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """(places, shard, points, which of them are its members) for every part of ``points``."""
    for part in range(len(places.place)):
        values = places.values(points, part)
        levels = places.levels[part][values]
        for level in np.unique(levels).tolist():
            for shard, some, members in deal(tops[level], points[levels == level], bits):
                yield places.place[part][places.values(some, part)], shard, some, members


def _part_sizes(prints: DataFrame, parts: int, stride: int, width: int) -> np.ndarray:
    """Fingerprints per part and value: at most ``parts`` times 65,536 numbers, whatever the size of ``prints``."""
    value = [F.shiftrightunsigned("bits", i * stride).bitwiseAND(F.lit((1 << width) - 1)) + (i << width) for i in range(parts)]
    counted = prints.select(F.explode(F.array(*value)).alias("slot")).groupBy("slot").count().toArrow()
    sizes = np.zeros(parts << width, np.int64)
    sizes[counted["slot"].to_numpy()] = counted["count"].to_numpy()
    return sizes.reshape(parts, -1)


def link_fingerprints(prints: DataFrame, bits: int = 3, *, shard_size: int = 25_000, sample: int = 20_000) -> DataFrame:
    """(bits, low): every fingerprint of ``prints`` that has another within the distance, linked to a smaller one.

    ``prints`` holds distinct fingerprints.  Following the links gives the same
    groups as all pairs would.  At most ``sample`` fingerprints place the shards
    of values that are too frequent for one.
    """
    stride = 64 // (bits + 1)
    sizes = _part_sizes(prints, bits + 1, stride, min(16, stride))
    if sizes[0].sum() <= shard_size:
        sizes = sizes[:1]  # all meet in one shard, whatever the part
    places = place_parts(sizes, stride, shard_size)
    deepest = int(places.levels.max())
    chosen = prints.orderBy(F.xxhash64("bits"), "bits").limit(sample).collect() if deepest else []
    points_of = np.array([r.bits for r in chosen], np.int64).view(np.uint64)
    tops = {level: grow_top(points_of, level)[0] for level in range(deepest + 1)}

    def spread(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for place, shard, points, members in spread_points(places, tops, part["bits"].to_numpy().view(np.uint64), bits):
                yield pa.record_batch(
                    [pa.array(place), pa.array(np.full(len(points), shard, np.int32)), pa.array(points.view(np.int64)), pa.array(members)],
                    ["place", "shard", "bits", "member"],
                )

    def link(table: pa.Table) -> pa.Table:
        points = table["bits"].to_numpy().view(np.uint64)
        order = np.argsort(points.view(np.int64))
        points, member = points[order], table["member"].to_numpy()[order]
        label = np.arange(len(points))
        some, held = [], 0
        for a, b in find_links(points, np.flatnonzero(member), np.arange(len(points)), bits):
            some.append((a, b))
            held += len(a)
            if held > 1_000_000:
                label, some, held = local_components(len(points), *map(np.concatenate, zip(*some, strict=True)), label), [], 0
        if some:
            label = local_components(len(points), *map(np.concatenate, zip(*some, strict=True)), label)
        linked = np.flatnonzero(label != np.arange(len(points)))
        return pa.table({"bits": points[linked].view(np.int64), "low": points[label[linked]].view(np.int64)})

    dealt = prints.select("bits").mapInArrow(spread, "place long, shard int, bits long, member boolean")
    return dealt.groupBy("place", "shard").applyInArrow(link, "bits long, low long")


def group_near_duplicates(docs: DataFrame, bits: int = 3, shingle: int = 3, *, seed: int = 42, shard_size: int = 25_000) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to.  A text of
    fewer words than ``shingle`` is one shingle.  Texts without words, null
    ones included, have fingerprint 0 and are linked like any other.  Null ids
    get the component of their fingerprint, and a component of only null ids
    is null.  Repeated rows stay.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    prints = fingerprint_documents(docs, shingle, seed).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    grouped = components(link_fingerprints(distinct, bits, shard_size=shard_size), "bits", "low")
    classes = distinct.join(grouped.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = classes.join(smallest, "component").select("bits", "component_id")
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(by_print, "bits").select("doc_id", hexed.alias("fingerprint"), "component_id")
