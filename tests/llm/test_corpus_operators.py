"""Each corpus operator against a plain version of it, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from wxlake.llm import license_scan, mixing, quality_forest, sentencepiece_codec, simhash, token_files
from wxlake.llm.exact_dedup import group_equal_texts
from wxlake.llm.graph import components, local_components
from wxlake.llm.html_extract import extract_main_text, main_text
from wxlake.llm.personal_data import find_personal_data
from wxlake.llm.sentencepiece_codec import encode_documents
from wxlake.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, row long, size long, chunk int, bits long, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["the", "Ärger", "été", "naïve", "word,", "x.", "C3PO", " ", "日本", "é", "\x1c", "#a", "|"] + [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    texts: list[str | None] = [None, "", "  ", "one", passage, passage.upper(), passage + " end", "\n".join([passage] * 3), "a b " * 400, "ab" * 5000]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "\t  "]).join([*parts, passage] if rng.random() < 0.3 else parts))
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", None, i, 0, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, chunk_chars=3000, with_text=True).collect()}
    assert len(found) == len(texts)
    for i, w in enumerate(words):
        gone = {x for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for x in range(j, j + 13)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256, found[i].kept_text) == (len(w), len(gone), _sha(kept), kept)


def test_sentencepiece_ids_equal_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in encode_documents(docs, with_ids=True, with_text=True).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.n_tokens, r.ids_sha256) == (ids, len(ids), _sha(",".join(map(str, ids))))
        assert r.decoded_text == library.decode(ids) if ids else r.decoded_text == ""


def test_rule_counts(texts):
    counts = quality_forest.count_rules([(t or "").encode() for t in texts])
    for text, row in zip(texts, counts.tolist(), strict=True):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {x for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for x in range(i, i + 5)}
        assert row[:5] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)]


def test_forest_rejects_unusual_documents_only(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_forest.judge_documents(docs.where("doc_id % 2 = 0"), labels.where("doc_id % 4 = 0"))
    held_out = judged.join(labels.where("doc_id % 4 = 2"), "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in held_out if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.97
    assert np.mean(bad) <= 0.3


def test_bad_ratings_do_not_loosen_the_limit(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    every, good = (quality_forest.fit_forest(docs, some).shortest for some in (labels, labels.where("quality = 1")))
    assert every == good


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs, rows_per_lot=7).collect()
    again = mixing.mix_sources(docs, rows_per_lot=7).collect()
    assert sorted(map(tuple, map(str, rows))) == sorted(map(tuple, map(str, again)))
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert 0 <= r.copies <= 3 and r.target <= 3 * r.source_size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())


def test_similar_documents_share_a_component(docs, texts):
    found = simhash.group_near_duplicates(docs, shard_size=8).collect()

    def fingerprint(text: str) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([fingerprint(t or "") for t in texts], np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    expected = local_components(len(prints), a, b)
    assert sorted((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found) == [(i, int(p), int(expected[i])) for i, p in enumerate(prints)]


def test_vantage_point_search_finds_all_pairs():
    rng = random.Random(1)
    points = [rng.getrandbits(64) for _ in range(1500)]
    points += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in points[:300]]
    points = np.unique(np.array(points, np.uint64))
    every = np.arange(len(points))
    found = {(int(a), int(b)) for x, y in simhash.find_links(points, every, every, 3) for a, b in zip(x, y, strict=True)}
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    assert found == {(int(i), int(j)) for i, j in zip(a, b, strict=True) if i != j}


def _sizes(points: np.ndarray) -> np.ndarray:
    return np.array([np.bincount((points >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16) for i in range(4)])


@pytest.mark.parametrize("n", [10_000, 100_000, 1_000_000])
def test_fingerprints_are_copied_four_times_at_any_size(n):
    points = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
    places = simhash.place_parts(_sizes(points), 16, 5000)
    sent = list(simhash.spread_points(places, {0: 0}, points, 3))
    held = np.bincount(np.concatenate([place for place, *_ in sent]))
    assert held.sum() == 4 * n and held.max() < 2 * 5000


def test_fingerprints_with_a_frequent_part_are_linked(spark):
    rng = random.Random(8)
    points = {rng.getrandbits(48) << 16 | 7 for _ in range(600)} | {rng.getrandbits(64) for _ in range(300)}
    points |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in sorted(points)[::3]}
    points = np.sort(np.array(sorted(points), np.uint64).view(np.int64))
    table = spark.createDataFrame([(int(p),) for p in points], "bits long")
    found = {r.node: r.component for r in components(simhash.link_fingerprints(table, shard_size=50), "bits", "low").collect()}
    a, b = np.nonzero(np.bitwise_count(points.view(np.uint64)[:, None] ^ points.view(np.uint64)[None, :]) <= 3)
    expected = points[local_components(len(points), a, b)]
    assert [found.get(int(p), int(p)) for p in points] == expected.tolist()


def test_equal_texts(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    for r in group_equal_texts(docs).collect():
        text = (texts[r.doc_id] or "").encode().lower()
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), r.doc_id == max(same), hashlib.sha256(text).hexdigest())


def test_page_text():
    page = """<html><body class="with-sidebar"><header>Top</header><div class="cookie-notice">We use cookies, many of them, on this page.</div>
    <div id=wrap><h1>Title</h1><div><p>First &amp; best,
    a   line that is long enough to count.<p>Second, also long enough, with a <a href="x">link</a>.</div></div>
    <ul class=menu><li><a href=1>One</a></ul><div class="comments"><p>I think, as a reader, that this is long enough.</p></div><script>"</p>"</script><footer>End</foot"""
    assert main_text(page) == "Title\n\nFirst & best, a line that is long enough to count.\n\nSecond, also long enough, with a link."
    assert main_text("") == main_text("<p") == main_text("<nav><p>Only a menu</nav>") == ""


def test_attribute_values_do_not_hide_page_text():
    page = """<div style="overflow:hidden" data-x='id=menu'><p>See <a href="/the-hidden-valley">the valley</a> and <a href=/a?id=ad>its river</a>, both of them near.</p>
    <p hidden>Not shown to any reader.</p><p aria-hidden=true>Nor is this line.</p><p aria-hidden="false">But this line is.</p></div>"""
    assert main_text(page) == "See the valley and its river, both of them near.\n\nBut this line is."


def test_names_do_not_leave_out_the_article():
    story = '<h2 class="section-header">Part one</h2><p>The river rose, and by noon it had reached the lower road.</p>'
    read = "Part one\n\nThe river rose, and by noon it had reached the lower road."
    more = '<div class="sidebar-left"><p>Other pages, such as this one, to read.</p></div><div id="comments"><article class="comment-body"><p>Well, yes, I saw it, too, and so did we all, over here.</p></article></div>'
    for name in ("content no-sidebar", "has-sidebar", "widget"):
        assert main_text(f'<div class="{name}"><article>{story}</article></div>{more}') == read
        assert main_text(f'<div class="{name}">{story}<p>Nobody, it seems, was there to see it, or to tell.</p></div>{more}') == read + "\n\nNobody, it seems, was there to see it, or to tell."
    assert main_text('<div class="ad">Buy a boat now, before the river rises again.</div><article><p>It rained.</p></article>{more}') == "It rained."


def test_text_beside_the_longest_part_stays():
    page = """<body><div><p>A short introduction.</p></div><div><p>The river rose, and by noon, after rain, it had reached the lower road.</p><p>Nobody, it seems, was there to see it.</p></div>
    <h4>Levels</h4><table><tr><td>Noon<td>3 m</table><dl><dt>Low<dd>1 m</dl>Read <a href="/x">more</a> on this river and on others.<section>The end.</section><div><a href="/a">Older</a> <a href="/b">Newer</a></div></body>"""
    assert main_text(page).split("\n\n") == [
        "A short introduction.", "The river rose, and by noon, after rain, it had reached the lower road.", "Nobody, it seems, was there to see it.",
        "Levels", "Noon 3 m", "Low", "1 m", "Read more on this river and on others.", "The end.",
    ]


def test_an_article_in_a_form_or_in_several_rows_is_kept_whole():
    first, second = "The river rose, and by noon it had reached the lower road.", "Nobody, it seems, was there to see it, or to tell."
    login = "<form action=/in><label>Name, and password, please, to read on here</label><input><button>Go</button></form>"
    rows = "".join(f"<div class=row><div><p>{text}</p></div></div>" for text in (first, second, "The end."))
    for page in (f"<body><form id=aspnet>{login}<div><p>{first}</p><p>{second}</p><p>The end.</p></div></form>", f"<body>{login}<div>{rows}</div>", f"<form><main>{rows}</main></form>"):
        assert main_text(page) == f"{first}\n\n{second}\n\nThe end."


def test_articles_side_by_side_belong_together_only_in_a_main_element():
    first, second = "<p>The river rose, and by noon it had reached the lower road, and the mill.</p>" * 2, "<p>Another story, told in short.</p>"
    pair = f"<article><div>{second}</div></article><article><div>{first}</div></article>"
    assert "Another" not in main_text(f"<div>{pair}</div>")
    assert "Another" in main_text(f"<main>{pair}</main>")


def _layout(rng, blocks):
    """Markup around some blocks that a page may use, with menus, forms and adverts between them."""
    extra = ["<nav><a href=/a>Home page</a> <a href=/b>All of the news</a></nav>", '<div class="ad">Buy a boat, now, before the river rises again.</div>', "<form><p>Write to us, please, with your name.</p></form>", "<script>var a = '<p>';</script>", ""]
    if len(blocks) == 1:
        tag = rng.choice(["p", "p", "div", "h2", "blockquote"])
        return f"<{tag}>{blocks[0]}</{tag}>"
    cut = rng.randrange(1, len(blocks))
    parts = [_layout(rng, blocks[:cut]), rng.choice(extra), _layout(rng, blocks[cut:])]
    return rng.choice(["{}", "<div>{}</div>", "<section class='row'>{}</section>", "<div id=content><div>{}</div></div>"]).format("".join(parts))


def test_random_layouts_around_a_known_article():
    rng = random.Random(8)
    for _ in range(300):
        blocks = [" ".join(rng.choices(["river", "rose,", "and", "the", "road", "was", "under", "water."], k=rng.choice([2, 8, 30, 60]))) for _ in range(rng.randrange(2, 9))]
        blocks[0] += " and so it went on, from one day to the next, until the rain was over."
        whole = _layout(rng, blocks)
        page = rng.choice(["<body>{}", "<body><form method=post>{}</form>", "<body><header>Top</header><main>{}</main><footer>End</footer>", "<article>{}</article>"]).format(whole)
        assert main_text(page) == "\n\n".join(blocks), page


def test_tokens_survive_the_files(spark, docs, texts, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "ids"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for r in sorted(token_files.read_tokens(spark, str(tmp_path / "ids"), with_ids=True).collect()):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    blob = np.arange(150_000, dtype="<u4").tobytes()
    assert token_files.unpack(*token_files.pack(blob)) == blob


def test_long_words_are_not_remembered():
    texts = ["日本語の文章" * n for n in range(1, 60)] + ["a b ab", "x" * 100_000]
    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece_codec.PieceEncoder(f"{folder}/piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    assert [pieces.encode(t)[0] for t in texts * 2] == [library.encode(t) for t in texts] * 2
    assert max(map(len, [*pieces.after_space, *pieces.segments])) <= sentencepiece_codec.LONGEST
    words = token_files.WordEncoder(f"{folder}/word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(words.encode([t.encode() for t in texts * 2])) == expected * 2
    assert max(map(len, words.ids)) <= token_files.LONGEST


def test_words_are_encoded_once_whatever_mark_follows():
    rng, folder = random.Random(3), os.environ["TOKENIZER_DIR"]
    marks = ["river", "Été", "12", "'s", "日本", *",.;:!?'()<>|$*~²×", " ", "  ", "\n", "\t", "\0", "<|endoftext|>"]  # made up for the test
    texts = ["river river, river. river!\nriver\n"] + ["".join(rng.choices(marks, k=rng.randrange(1, 20))) for _ in range(3000)]
    pieces = sentencepiece_codec.PieceEncoder(f"{folder}/piece_bpe_32k.model")
    words = token_files.WordEncoder(f"{folder}/word_bpe_49k.json")
    pieces.encode(texts[0]), list(words.encode([texts[0].encode()]))
    assert sum("river" in word for word in pieces.after_space) == 2  # after a space and after a line's end
    assert sum(b"river" in word for word in words.ids) == 1
    assert [pieces.encode(t)[0] for t in texts] == [pieces.library.encode(t) for t in texts]
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([t.encode() for t in texts])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_license_notices(spark):
    texts = [None, "x CC-BY, cc by 4.0", "Some text.\nReleased under the MIT license!", "released it under the licence of MIT", "All rights\nreserved. " * 2, "w " * 500 + "licensed under the Apache License, Version 2.0 " + "w " * 500]
    found = sorted(license_scan.label_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [(0, None, None, ""), (2, 1, 3, "cc-by"), (0, None, None, ""), (0, None, None, ""), (2, 0, 3, "reserved"), (0, None, None, "")]
    assert [r.labels for r in found] == ["", "cc-by", "mit", "", "reserved", "apache-2.0"]


def test_wrapped_license_notices(spark):
    mit = "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files (the "
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    short = "w " * 61 + "\nReleased under\nthe MIT\nLicense"
    apart = "Licensed under the Apache\nLicense, Version 2.0\n" + "and so on\n" * 4 + "Written at MIT"
    rows = spark.createDataFrame(list(enumerate([mit, mpl, short, apart])), "doc_id long, text string")
    assert [r.labels for r in sorted(license_scan.label_licenses(rows).collect())] == ["mit", "mpl-2.0", "mit", "apache-2.0"]


def test_a_notice_counts_wherever_it_stands(spark):
    """Every run of words against every template, over notices with words left out, put in and around them."""
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        words = [w for w in rng.choice(license_scan.TEMPLATES)[1].split() if rng.random() < 0.97]
        for _ in range(rng.choice([0, 3, 9, 30])):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["really", "license", "the", "of"]))
        texts.append(rng.choice(["", "and so on " * 30, "x\n"]) + rng.choice([" ", "\n"]).join(words) + rng.choice(["", " etc." * 40]))
    found = {r.doc_id: r.labels for r in license_scan.label_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", text.lower())
        labels = {label for phrase, label in license_scan.PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
        for label, wording in license_scan.TEMPLATES:
            sought = re.findall("[a-z0-9]+", wording.lower())
            runs = (set(words[j : j + 3 * len(sought)]) for j in range(len(words)))
            if any(len(run & set(sought)) >= 0.9 * len(set(sought)) for run in runs):
                labels.add(label)
        assert found[i] == ",".join(sorted(labels)), text
    assert sum(map(bool, found.values())) > 90


_PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) < 256 for n in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and not sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_fixed_kinds_equal_a_plain_search(spark):
    rng = random.Random(6)  # all identifiers are made up
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111", "+1 (212) 555-0100", "+12", " ", " ", "é", "日", "key: ", "id AB12-9981", ".", "\n", "@", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(200)] + ["10.0.0.1 " * 30_000, "é" * 200_000 + "=10.0.0.1"]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(_PLAIN.values()) for m in re.finditer(pattern, text) if valid(m[0]))
        kinds = list(_PLAIN)
        base = [f"{kinds[k]}:{a}:{b}" for a, k, b in spans]
        assert found[i].base_sha256 == _sha(",".join(base)), text[:200]
        assert [found[i][f"n_{kind}"] for kind in kinds] == [sum(k == n for _, k, _ in spans) for n in range(4)]
        more = [x.split(":") for x in found[i].spans.split(",") if x and x not in set(base)]
        assert all(k in ("key", "identifier") for k, *_ in more)
        assert not any(a < int(stop) and int(start) < b for _, start, stop in more for a, _, b in spans)


def test_long_words_before_an_identifier_count_whole(spark):
    # Two patterns with the same last 40 characters: only one of them introduces known addresses.
    tail = "x" * 60
    texts = [f"good{tail}: 10.0.0.{i}" for i in range(9)] + [f"good{tail}: AB-1777-1xyz", f"poor{tail}: AB-1777-2xyz"] + [f"poor{tail}: CD-{i}-1234567" for i in range(9)]
    found = sorted(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [r.spans.split(":")[0] for r in found[9:]] == ["identifier"] + [""] * 10


def test_personal_data(spark):
    keys = [f'{i} é account no: "AB-{i}77-{i}xyz" here' for i in range(5)]
    hexed = [f'account no: "{hashlib.md5(str(i).encode()).hexdigest()}"' for i in range(9)]
    texts = ["é a.b@c.de, 10.0.0.255 10.0.0.256; 4111 1111 1111 1111 and 4111111111111112 +1 (212) 555-0100.", None, *keys, *hexed, "the room 12345678-a is free"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(find_personal_data(rows).collect())
    known = {"email": "a.b@c.de", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (212) 555-0100"}
    base = ",".join(f"{kind}:{texts[0].index(x)}:{texts[0].index(x) + len(x)}" for kind, x in known.items())
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone, found[0].base_sha256) == (1, 1, 1, 1, _sha(base))
    assert found[0].spans.startswith(base[:20]) and found[1].spans == found[-1].spans == ""
    assert all(r.spans.startswith("identifier:17:") for r in found[2:7])
    assert all(r.spans == "key:13:45" for r in found[7:16])


def test_words_without_a_sign_announce_identifiers(spark):
    # Keys and account numbers are made up for the test.
    known = [f"my account number {hashlib.md5(str(i).encode()).hexdigest()} is in {hashlib.md5(str(-i).encode()).hexdigest()}" for i in range(1, 10)]
    texts = ["Use account number AB-1777-1xyz today", "made in plant-20 or in room-1234", *known, "in the end, in time, in part, in use, " * 5]
    found = sorted(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [r.spans for r in found[:2]] == ["identifier:19:31", ""]
    assert all(r.spans.count("key:") == 2 for r in found[2:11])


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_passages, encode_documents, mixing.mix_sources, simhash.group_near_duplicates, group_equal_texts, license_scan.label_licenses, find_personal_data],
)
def test_empty_tables_null_ids_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = spark.createDataFrame([(None, None, None, 1, 1, 1, 1, "")] * 2 + [(1, "same text", "s", 1, 1, 1, 1, "")] * 2, SCHEMA)
    assert sorted(str(r.doc_id) for r in operator(odd).collect()) == ["1", "1", "None", "None"]


def test_empty_pages_labels_and_files(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, None), (1, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == ["", ""]
    assert extract_main_text(pages.limit(0)).collect() == []
    docs, labels = spark.createDataFrame([(None, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in quality_forest.judge_documents(docs, labels).collect()] == [False]
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []
