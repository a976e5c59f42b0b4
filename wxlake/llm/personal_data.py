"""Finds personal data in texts, by fixed patterns and by the words that announce it.

Emails, IP addresses, card and phone numbers have fixed patterns with a check
each.  Other identifiers, such as keys and account numbers, have no form of
their own, but stand in the same places as known ones.  So the search is
bootstrapped: known identifiers are seeds, and the words before them are lexical
patterns.  Patterns and the identifiers they introduce form a graph.  A pattern
is trusted as far as its identifiers are, an identifier as far as its best
pattern, and a few rounds over the graph spread that trust.  Whatever a trusted
pattern introduces is reported.  Words like ``the`` may stand before anything, so
words without a sign such as a colon are patterns only if identifiers usually
follow them.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.operators.sizing import broadcast_if_small
from wxlake.session import shared_root

# Possessive quantifiers and the starts given by \G or a look-behind keep the
# search linear in texts of any form; they change no match.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Words with a digit, of eight characters or more.
_IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{8})[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
# Long hexadecimal numbers are keys wherever they stand.
_KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ["email", "ip", "card", "phone", "key", "identifier"]

_SPANS = "array<struct<start:int,kind:int,stop:int>>"
_MATCHES = "array<struct<gap:int,value:string,patterns:array<string>>>"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _is_kind(number: int, span: Column) -> Column:
    return span["kind"] == number


def _announced_by(before: Column) -> Column:
    """What may announce an identifier: the word and the sign before it, as in ``account no: ``.

    Without a sign, these are the last word, the last two and the last three.  The
    text is searched from its end, which takes no longer for long texts and words.
    """
    ending = F.reverse(F.lower(before))
    signed = F.reverse(F.regexp_extract(ending, r"^([\"'(]?+[ \t]*+[:=#][ \t]*+[^\s0-9]{2,})", 1))
    words = F.split(F.reverse(F.regexp_extract(ending, r"^[\"'(]?+\s++(\S++(?:\s++\S++){0,2}+)", 1)), r"\s+")
    runs = F.array(*(F.when(F.size(words) >= n, F.array_join(F.slice(words, -n, n), " ")) for n in (1, 2, 3)))
    bare = F.when(F.element_at(words, -1).rlike(r"[^\W\d_]"), F.filter(runs, lambda run: F.length(run) > 0)).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(signed) > 0, F.array(signed)).otherwise(bare)


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """All matches with the length of the text since the one before, and what may announce them."""
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    found = F.transform(
        F.filter(pairs, lambda p: p["value"].isNotNull()),
        lambda p: F.struct(F.length(p["gap"]).alias("gap"), p["value"].alias("value"), _announced_by(p["gap"]).alias("patterns")),
    )
    return F.when(possible, found).otherwise(F.array().cast(_MATCHES))


def _placed(searched: DataFrame) -> DataFrame:
    """row, kind, start, stop, value, patterns of all valid matches; other identifiers only where they overlap no fixed kind."""
    found = None
    for number, kind in enumerate([*KINDS[:4], "other"], 1):
        rows = searched.where(F.size(kind) > 0).select("row", F.posexplode(kind).alias("i", "m"))
        valid = _is_valid(kind, F.col("m.value"))
        rows = rows.select("row", F.lit(number).alias("kind"), "i", "m.gap", "m.value", "m.patterns", valid.alias("valid"))
        found = rows if found is None else found.unionByName(rows)
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    length = F.length("value")
    stop = F.sum(F.col("gap") + length).over(so_far).cast("int")
    placed = found.withColumn("stop", stop).where("valid").withColumn("start", F.col("stop") - length)
    # An identifier overlaps if, of the fixed spans that start before its end, one ends after its start.
    is_other = F.col("kind") == 5
    earlier = Window.partitionBy("row").orderBy("edge").rangeBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(~is_other, F.col("stop"))).over(earlier)
    placed = placed.withColumn("edge", F.when(is_other, F.col("stop")).otherwise(F.col("start"))).withColumn("reached", reached)
    return placed.where(~is_other | F.col("reached").isNull() | (F.col("reached") <= F.col("start"))).select("row", "kind", "start", "stop", "value", "patterns")


def _usual_patterns(seen: DataFrame, docs: DataFrame, trust: float, support: int) -> DataFrame:
    """(pattern): those before ``support`` different identifiers or more.

    Patterns without a sign also need an identifier after the share ``trust`` of
    all places where their words stand in the texts.
    """
    frequent = (
        seen.groupBy("pattern", "value")
        .count()
        .groupBy("pattern")
        .agg(F.count("*").alias("n_values"), F.sum("count").alias("introduces"))
        .where(F.col("n_values") >= support)
        .select("pattern", "introduces", F.col("pattern").rlike(r"[:=#][ \t]*[\"'(]?$").alias("signed"))
        .checkpoint()
    )
    bare = frequent.where("not signed")
    if bare.isEmpty():
        return frequent.select("pattern")
    words = docs.select(F.split(F.lower("text"), r"\s+").alias("a"))
    rest = [F.slice("a", n, F.greatest(F.size("a"), F.lit(0))).alias(name) for n, name in ((2, "b"), (3, "c"))]
    places = words.select(F.explode(F.arrays_zip("a", *rest)).alias("w")).select("w.*")
    pair = F.concat("a", F.lit(" "), "b")
    runs = places.select(F.explode(F.array("a", pair, F.concat(pair, F.lit(" "), "c"))).alias("pattern"))
    stands = runs.join(broadcast_if_small(bare.select("pattern")), "pattern").groupBy("pattern").agg(F.count("*").alias("stands"))
    usual = bare.join(stands, "pattern").where(F.col("introduces") >= trust * F.col("stands"))
    return frequent.where("signed").select("pattern").unionByName(usual.select("pattern"))


def _trusted_patterns(seen: DataFrame, usual: DataFrame, rounds: int, trust: float) -> DataFrame:
    """Those of the ``usual`` patterns whose identifiers are trusted on average.

    ``seen`` has (pattern, value, seed).
    """
    edges = seen.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    edges = edges.join(usual, "pattern").checkpoint()
    values = edges.groupBy("value").agg(F.max("seed").alias("trusted"))
    for _ in range(rounds):
        patterns = edges.join(values, "value").groupBy("pattern").agg(F.avg("trusted").alias("score"))
        best = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.max("score")).alias("trusted"))
        values = best.checkpoint()
    return patterns.where(F.col("score") >= trust).select("pattern")


def _listed(spans: Column) -> Column:
    """kind:start:end of all spans, by start and then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame, *, rounds: int = 3, trust: float = 0.5, support: int = 5) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``spans`` lists kind:start:end of everything found, in code points with the
    end exclusive; ``base_sha256`` is the digest of the list of the four fixed
    kinds alone.  Matches of a kind do not overlap, and a match that fails its
    check is dropped.  Kinds ``key`` and ``identifier`` are added where they
    overlap none of those: keys by their form, identifiers because a pattern
    with at least ``support`` different values and mean trust of ``trust``
    introduces them; if it has no sign, it must also stand before identifiers in
    that share of its places.  Null texts count as empty; null ids and repeated rows stay;
    other columns are ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    digit = text.rlike("[0-9]")
    searched = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        _matches(text, _EMAIL, F.contains(text, F.lit("@"))).alias("email"),
        _matches(text, _IP, digit).alias("ip"),
        _matches(text, _CARD, digit).alias("card"),
        _matches(text, _PHONE, F.contains(text, F.lit("+"))).alias("phone"),
        _matches(text, _IDENTIFIER, digit).alias("other"),
    ).checkpoint()
    placed = _placed(searched).withColumn("seed", (F.col("kind") < 5) | F.col("value").rlike(_KEY)).checkpoint()
    seen = placed.select(F.explode("patterns").alias("pattern"), "value", "seed").checkpoint()
    trusted = _trusted_patterns(seen, _usual_patterns(seen, docs, trust, support), rounds, trust)
    sure = placed.where("seed").select("row", "start", "kind", "stop")
    announced = placed.where("not seed").select("row", "start", F.lit(6).alias("kind"), "stop", F.explode("patterns").alias("pattern")).join(trusted, "pattern", "left_semi")
    spans = sure.unionByName(announced.drop("pattern").distinct()).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("spans"))
    every = F.coalesce("spans", F.array().cast(_SPANS))
    base = F.filter(every, lambda s: s["kind"] < 5)
    counts = (F.size(F.filter(every, partial(_is_kind, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS[:4], 1))
    return searched.select("doc_id", "row").join(spans, "row", "left").select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(every).alias("spans"))
