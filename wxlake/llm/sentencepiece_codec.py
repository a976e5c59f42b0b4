"""Encodes texts into the ids of a SentencePiece merge model, and decodes them again.

Merging the best neighbouring pair until none is left gives one result, and
that result has a local property: every two neighbouring tokens, merged again
from their characters alone, give the same two tokens.  So a text is encoded
from left to right without a merge queue.  At each position the longest token
that an Aho-Corasick automaton finds there is tried first; it is kept if it is
compatible with the token before it.  If no length fits, the last token is
dropped, its start is marked in a bitfield as failed, and a shorter one is
tried there.

No token of such a model reaches over the start of a new word or over a
character that only stands alone, so texts are encoded word by word and the
ids of frequent words are kept.  Where no token joins a letter to the punctuation
after it, words are cut there too, so that a word is encoded once and not again
with each mark that follows it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from string import punctuation

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from wxlake.llm.words import texts_of

SPACE = "▁"  # stands for a space inside tokens
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
CUT = "\0"  # begins a part of a text that no space stands before

#: Words, or pairs of tokens, that each worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Characters of the longest word remembered; texts without spaces have longer ones that never come back.
LONGEST = 48


class _Remembered(dict):
    """Results of a function, by its argument."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= LONGEST:
            self[key] = value
        return value


class PieceEncoder:
    """A merge model, with the ids of the words met so far."""

    def __init__(self, model_file: str):
        self.segments = _Remembered(self.ids_of)
        self.after_space = _Remembered(lambda word: self.ids_of(word[1:] if word.startswith(CUT) else SPACE + word))
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        sp = self.library
        kept = (i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)))
        self.ids = {sp.id_to_piece(i): i for i in kept}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fits: dict[tuple[str, str], bool] = {}
        tokens = {piece for piece in self.ids if self.merged(piece) == [piece]}  # others never come out of merging
        # Spelt backwards, so that tokens are found where they start: each with those that begin it, the longest first.
        self.tokens = ahocorasick.Automaton()
        for token in tokens:
            self.tokens.add_word(token[::-1], tuple(token[:n] for n in range(len(token), 0, -1) if n == 1 or token[:n] in tokens))
        self.tokens.make_automaton()
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        alone = "".join(c for c in "\n\r\t" if c not in joined)
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        if not self.by_word:
            self.word = re.compile(r"(?s).+")
        else:
            self.word = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.alone = alone
        touching = {mark for piece in self.ids for letter, mark in zip(piece, piece[1:], strict=False) if letter in LETTERS}
        marks = re.escape("".join(c for c in punctuation if c not in touching))
        self.marked = re.compile(f"[{marks}](?<=[{LETTERS}].)" if marks else "(?!)")

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by definition: merge the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, a: str, b: str) -> bool:
        fits = self.fits.get((a, b))
        if fits is None:
            fits = self.fits[a, b] = a + b not in self.ids and self.merged(a + b) == [a, b]
        return fits

    def backtrack(self, text: str) -> list[str]:
        """Tokens of a text by longest matches; characters that no token holds stand alone."""
        found = list(self.tokens.iter(text[::-1]))
        found.reverse()
        starting = dict(found)  # by the number of characters after the first; of several tokens the longest stays
        left = len(text)
        failed = bytearray(left + 1)
        tokens: list[str] = []
        tried: list[Iterator[str]] = []  # per token: what is left to try at its start
        before, options = "", iter(starting.get(left - 1) or text[:1])
        while left:
            for token in options:
                after = left - len(token)
                if not failed[after] and (not before or self.compatible(before, token)):
                    tokens.append(token)
                    tried.append(options)
                    before, left = token, after
                    options = iter(starting.get(left - 1) or text[-left])
                    break
            else:
                if not tokens:
                    return self.merged(text)
                failed[left] = 1
                left += len(tokens.pop())
                options, before = tried.pop(), tokens[-1] if tokens else ""
        return tokens

    def ids_of(self, text: str) -> tuple[tuple[int, ...], str]:
        ids: list[int] = []
        for word in self.word.findall(text):
            for token in self.backtrack(word):
                known = self.ids.get(token)
                ids += [known] if known is not None else [self.bytes[b] for b in token.encode()]
        return tuple(ids), ",".join(map(str, ids))

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids of a whole text, as numbers and as text joined by commas."""
        for known in (self.segments, self.after_space, self.fits):
            if len(known) > REMEMBERED:
                known.clear()
        normal = self.library.normalize(text)
        if self.by_word and normal[:1] == SPACE and SPACE * 2 not in normal and CUT not in normal:
            parts = self.marked.sub(rf"{SPACE}{CUT}\g<0>", normal[1:])
            for c in self.alone:
                parts = parts.replace(c, f"{SPACE}{CUT}{c}{SPACE}{CUT}")
            found = list(map(self.after_space.__getitem__, parts.split(SPACE)))
        else:
            found = list(map(self.segments.__getitem__, self.word.findall(normal)))
        return list(chain.from_iterable([ids for ids, _ in found])), ",".join([listed for _, listed in found if listed])

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


@cache
def shared_encoder(model_file: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that later ones know the words already."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None, *, with_ids: bool = False, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 (and ids, decoded_text if asked for).

    ``ids_sha256`` is the digest of the decimal ids joined by commas, and
    ``decoded_sha256`` that of the text decoded from them.  No begin or end ids
    are added.  Null and empty texts have no ids.  Null doc_ids and repeated
    rows are passed on; other columns are ignored.  ``model_file`` is a path that
    every executor can open, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for part in parts:
            rows = []
            for text in texts_of(pa.chunked_array([part["text"]])):
                ids, listed = encoder.encode(text.decode())
                decoded = encoder.decode(ids)
                rows.append(
                    (len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), ids if with_ids else None, decoded if with_text else None)
                )
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch(
                [part["doc_id"], *(pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()), strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded_text"],
            )

    out = docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>, decoded_text string"
    )
    return out.drop(*([] if with_ids else ["ids"]), *([] if with_text else ["decoded_text"]))
