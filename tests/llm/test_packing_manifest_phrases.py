"""Packing, the dataset manifest and phrases against plain versions, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxlake.llm import merkle
from wxlake.llm.packing import balance, pack_documents, sequences
from wxlake.llm.phrases import collocations, frequent_phrases
from wxlake.llm.queries import manifest_proofs

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size int, n long, place long, piece long, phrase string, lot int"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, s, g, None if t is None else len(t), 1, 2, 3, 4, "x", 5) for i, t, s, g in rows], SCHEMA).repartition(3)


def _rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "日本", "a.b", "x,", "end.", "\x1c", "don't", "<|endoftext|>", "12", "Ärger"]
    texts = [None, "", " ", "word", "\n\n  a\t\tb ", " " * 300_000, "日本語" * 5000, "ab" * 6000]
    texts += [" ".join(rng.choices(words, k=rng.choice([3, 40, 400, 5000]))) for _ in range(120)]
    texts += [rng.choice(["in New York City", "new york. city"]) for _ in range(80)]
    return [(i * 3 % 1009, t, rng.choice([None, "", "a", "b", "ü"]) if i else "only one", rng.choice([None, "und", "en", "fr"])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def table(spark, rows):
    return _table(spark, rows).cache()


def test_balanced_parts_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 900, 600)
    sums = np.bincount(balance(sizes, 20), sizes)
    assert len(sums) == 20 and sums.max() - sums.min() <= 3


def test_pieces_cover_every_document_and_fit(table, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    packed = pack_documents(table, with_ids=True).cache()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in packed.collect():
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4")) and p.doc_tokens == len(wanted[p.doc_id])
        by_doc[p.doc_id].append((p.start, p.ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in by_doc.items()} == wanted
    for parts in by_sequence.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(parts[-1]) <= 2048
    total = sum(map(len, wanted.values()))
    assert 1 - total / (2048 * len(by_sequence)) < 0.02
    made = sequences(packed, pad_id=-1).collect()
    assert len(made) == len(by_sequence) and all(len(s.ids) == 2048 and s.ids[: s.n_tokens].count(-1) == 0 for s in made)
    assert sum(s.n_tokens for s in made) == total


def _h(*values):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top of some nodes, and for each of them the siblings on the way there with their side."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 16, len(nodes))) for s in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    proofs[leaf].append(([nodes[j] for j in run if j < at], [nodes[j] for j in run if j > at]))
        groups = [[leaf for at in run for leaf in groups[at]] for run in runs]
        nodes = [hashlib.sha256("".join(nodes[j] for j in run).encode()).hexdigest() for run in runs]
    return nodes[0], proofs


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("sources", ["mixed", "one", "each its own"])
def test_proofs_equal_a_plain_tree(spark, rows, tmp_path, sources):
    given = [(i, t, {"mixed": s, "one": "s", "each its own": f"s{i}"}[sources], g) for i, t, s, g in rows]
    _table(spark, given).write.parquet(f"{tmp_path}/documents.parquet")
    shards = defaultdict(list)
    for i, t, s, g in sorted(given, key=lambda r: r[0]):
        shards[s].append((i, t, s, g))
    names = sorted(shards, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: _tree([_h(i, s, g, None if t is None else len(t), t) for i, t, s, g in shards[s]]) for s in names}
    root, above = _tree([tops[s][0] for s in names])
    found = {r.doc_id: r for r in manifest_proofs(spark, str(tmp_path)).collect()}
    assert len(found) == len(given)
    for s, way in zip(names, above, strict=True):
        for (i, t, _, g), proof in zip(shards[s], tops[s][1], strict=True):
            row, steps = found[i], proof + way
            assert (row.subroot, row.root) == (tops[s][0], root)
            assert row.proof_sha256 == hashlib.sha256("".join(x for a, b in steps for x in a + b).encode()).hexdigest()
            changed = t if t is None or zlib.crc32(str(i).encode()) % 5 else _lower(t)
            node = _h(i, s, g, None if t is None else len(t), changed)
            for a, b in steps:
                node = hashlib.sha256("".join([*a, node, *b]).encode()).hexdigest()
            assert (row.folded_root, row.verified) == (node, changed == t)


def test_manifests_of_odd_tables(spark):
    rows = [(None, "a", 1), (None, "a", 1), (5, None, 2), (5, "b", 2)]
    leaves = spark.createDataFrame(rows, "id long, text string, part int").withColumn("leaf", merkle.digest(F.col("id"), F.col("text")))
    manifest = merkle.build_manifest(leaves, "part", "id")
    assert manifest.rows.where(merkle.fold(F.col("leaf"), F.col("proof")) == manifest.root).count() == 4
    empty = merkle.build_manifest(leaves.where("false"), "part", "id")
    assert empty.root is None and empty.rows.count() == 0


def _phrases(rows, least):
    counts = defaultdict(Counter)
    for _, text, _, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[j : j + n]) for j in range(len(words) - n + 1))
    return {lang: {p: n for p, n in found.items() if n >= least} for lang, found in counts.items()}


def _collocations(rows, least, top):
    out = []
    for lang, f in _phrases(rows, least).items():
        scored = []
        for p, a in f.items():
            if len(p) < 2 or any(len(q) > len(p) and 100 * b >= 80 * a and any(q[j : j + len(p)] == p for j in range(len(q))) for q, b in f.items()):
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, x, y, f[()], -score) for i, (score, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1000, 100_000, 1 << 25])
def test_no_frequent_phrase_is_lost_in_shards(table, rows, shard_bytes):
    found = {(r.lang, r.phrase): r.n for r in frequent_phrases(table, 30, shard_bytes=shard_bytes).collect()}
    assert found == {(lang, " ".join(p)): n for lang, f in _phrases(rows, 30).items() for p, n in f.items()}


def test_collocations(table, rows):
    assert sorted(map(tuple, collocations(table, top=300).collect())) == _collocations(rows, 30, 300)


def test_empty_tables(table):
    for operator in (pack_documents, collocations):
        assert operator(table.where("false")).count() == 0
        assert operator(table.where("text is null")).count() == (1 if operator is pack_documents else 0)
