"""Finds license notices by a set-similarity join of text blocks with notice templates.

A block matches a template if it contains at least ``share`` of the template's
distinct words.  The join is exact and rarely looks at a block: the words of
each template are put in order of their frequency in the corpus, rarest first.
A block that matches must hold one of the first few (the prefix), so blocks
without any are passed over.  For the others, the number of words in the block
and the place of the first shared word bound what they can still share, and
only what passes is compared in full.

Notices are often wrapped, and some have more words put in.  So every run of words
in the whole text that is ``RUN`` times as long as a template is a block for it,
wherever lines begin and end.
Fixed phrases are found as well, wherever their words stand side by side.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.words import texts_of

RUN = 3

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual wordings of license notices.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# A-Z become lower case; ASCII characters other than letters and digits part words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class NoticeFinder:
    """Templates indexed by the words of their prefixes, given how often each word occurs."""

    def __init__(self, frequency: dict[bytes, int], share: float):
        self.templates, self.prefixes = [], {}  # label, words, how many are needed, length of a run
        for label, wording in TEMPLATES:
            words = sorted(set(words_of(wording.encode())), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(share * len(words) - 1e-9)
            for place, word in enumerate(words[: len(words) - needed + 1]):
                self.prefixes.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((label, words, needed, RUN * len(words_of(wording.encode()))))

    def match(self, block: list[bytes]) -> Iterator[tuple[int, int]]:
        """The templates that the block contains, with the number of their words in it."""
        held = set(block)
        first: dict[int, int] = {}
        for word in held & self.prefixes.keys():
            for template, place in self.prefixes[word]:
                first[template] = min(place, first.get(template, place))
        for template, place in first.items():
            _, words, needed, _ = self.templates[template]
            if len(held) < needed or len(words) - place < needed:
                continue
            shared = sum(w in held for w in words[place:])
            if shared >= needed:
                yield template, shared

    def scan(self, words: list[bytes]) -> tuple[set[str], float]:
        """Labels of all templates that a block of the text contains, and the largest share of their words."""
        possible = [template for template, _ in self.match(words)]  # a block holds no word that the text does not
        if not possible:
            return set(), 0.0
        found = [(template, most_together(words, set(self.templates[template][1]), self.templates[template][3])) for template in possible]
        matches = [(self.templates[t][0], shared / len(self.templates[t][1])) for t, shared in found if shared >= self.templates[t][2]]
        return {label for label, _ in matches}, max((share for _, share in matches), default=0.0)


def most_together(words: list[bytes], sought: set[bytes], length: int) -> int:
    """The most different words of ``sought`` in any run of ``length`` words."""
    places = [(at, word) for at, word in enumerate(words) if word in sought]
    near: Counter[bytes] = Counter()
    most = first = 0
    for at, word in places:
        near[word] += 1
        while places[first][0] <= at - length:
            gone = places[first][1]
            near[gone] -= 1
            if not near[gone]:
                del near[gone]
            first += 1
        most = max(most, len(near))
    return most


def find_phrases(words: list[bytes]) -> Iterator[tuple[str, int]]:
    """Label and first word of every place where the words of a phrase stand side by side."""
    joined = b" " + b" ".join(words) + b" "
    for phrase, label in PHRASES.items():
        sought, at, place, before = f" {phrase} ".encode(), -1, 0, 0
        while (at := joined.find(sought, at + 1)) >= 0:
            place += joined.count(b" ", before, at)
            before = at
            yield label, place


def template_word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word of the templates occurs in all texts."""
    wanted = {w for _, wording in TEMPLATES for w in words_of(wording.encode())}

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for part in parts:
            for text in texts_of(pa.chunked_array([part["text"]])):
                total.update(filter(wanted.__contains__, words_of(text)))
        yield pa.record_batch([pa.array([w.decode() for w in total], pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def label_licenses(docs: DataFrame, share: float = 0.9) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of fixed phrases, ``first_word`` and
    ``last_word`` are the first and last of their positions (null without any).
    ``labels`` adds those of templates found in a block.  ``score`` is 1 with a
    fixed phrase, else the largest share of a matching template, else 0.  Null
    texts count as empty; null ids and repeated rows stay; other columns are ignored.
    """
    counts = template_word_counts(docs).collect()  # at most one row for each word of the templates
    finder = NoticeFinder({r.word.encode(): r.n for r in counts}, share)

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text in texts_of(pa.chunked_array([part["text"]])):
                words = words_of(text)
                places = list(find_phrases(words))
                base = {label for label, _ in places}
                more, score = finder.scan(words)
                at = [place for _, place in places]
                rows.append((len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if base else score))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64())
            yield pa.record_batch([part["doc_id"], *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
