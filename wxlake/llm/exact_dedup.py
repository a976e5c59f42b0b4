"""Finds documents with equal texts by comparing short recipes instead of long texts.

A text is cut into chunks at places that its own content defines (the end of a
sentence or line), so equal texts have equal chunks.  A chunk gets a 64-bit hash.
All distinct chunks are gathered once, and where two different ones share a
hash they are numbered; hash and number identify a chunk for certain.  A
document is then an ordered list of chunk identifiers, its recipe, and texts are
equal exactly if their recipes are.  Only distinct chunks and short lists are
moved between executors, never whole documents.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.session import shared_root

# 1 to 4 KiB up to the next sentence end or line feed; what has none is cut at 4 Ki characters.
_CHUNK = r"(?s).{1024,4095}?[.\n]|.{1,4096}"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _clashes(chunks: DataFrame) -> Callable[[Column], Column]:
    """Gives a chunk its number among the different chunks with its hash: 0 unless there are several.

    Of n distinct chunks about n^2 / 2^65 share a hash (under 300 of 10^11), so
    those few are held in the plan itself.
    """
    distinct = chunks.select(F.xxhash64("chunk").alias("hash"), "chunk").distinct()
    shared = [r.hash for r in distinct.groupBy("hash").count().where("count > 1").collect()]
    if not shared:
        return lambda chunk: F.lit(0)
    order = Window.partitionBy("hash").orderBy("chunk")
    found = distinct.where(F.col("hash").isin(shared)).select("chunk", F.row_number().over(order).alias("number")).collect()
    numbers = F.create_map(*(F.lit(x) for r in found for x in (r.chunk, r.number)))
    return lambda chunk: F.coalesce(numbers[chunk], F.lit(0))


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z only; null
    counts as empty.  ``keep_id`` is the largest doc_id of the group and ``kept``
    marks its row.  Null ids are never kept unless the whole group has none
    (then ``keep_id`` is null and its rows are kept).  Rows with the same id and
    text are all marked alike.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(_CHUNK), F.lit(0))
    numbers = _clashes(texts.select(F.explode(chunks).alias("chunk")))

    def identifier(chunk: Column) -> Column:
        return F.struct(F.xxhash64(chunk).alias("hash"), numbers(chunk).alias("number"))

    recipes = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.transform(chunks, identifier).alias("recipe")).checkpoint()
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
