"""Landed responses: parsing, reject classification and the newest good response per code.

A landed response is good when its body is one JSON object that parses under
the declared raw schema and carries both ``city`` and ``list``.  Everything
else is a reject with the first reason that applies:

* ``empty``        the body is empty or only white space
* ``unreadable``   not one JSON object, or a present leaf of the wrong type
                   (a fractional humidity, a truncated document, an HTML page)
* ``no_forecast``  valid JSON without ``city`` or ``list`` (service error bodies)

The HTTP status plays no part: only the body decides.

The object key identifies a landing object; repeated deliveries of a key are
copies, so deduplication happens on narrow key projections after parsing,
never by shuffling whole bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions import is_blank, strip_blanks
from wxlake.operators.sizing import broadcast_if_small
from wxlake.schemas import CORRUPT_COLUMN, RAW_SCHEMA

EMPTY, UNREADABLE, NO_FORECAST = "empty", "unreadable", "no_forecast"

# JSON's insignificant white space around a document.
_JSON_BLANKS = " \t\n\r"

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
_WRAPPED = T.StructType([T.StructField("documents", T.ArrayType(RAW_SCHEMA)), T.StructField(CORRUPT_COLUMN, T.StringType())])

META_COLUMNS = [
    "object_key", "run_id", "zip_code", "country_code", "fetched_at", "landed_at", "http_status",
]


def parse_body(body: Column) -> Column:
    """The body parsed under the declared raw schema; null unless it is exactly one such document.

    The body is read as the only element of a list, so text after the document
    or a second document makes the whole list invalid or longer than one.
    """
    wrapped = F.from_json(F.concat(F.lit('{"documents":['), body, F.lit("]}")), _WRAPPED, _PARSE_OPTIONS)
    sound = wrapped.getField(CORRUPT_COLUMN).isNull() & (F.size(wrapped["documents"]) == 1)
    return F.when(sound, wrapped["documents"][0])


def _has_nested_text(body: Column, doc: Column) -> Column:
    """True when an object or a list stands where the schema has a text."""

    def nested(value: Column, key: str) -> Column:
        # A condition's "main" shares its key with the object that holds the measures, so there a text is looked for.
        stands = ~body.rlike(rf'"{key}"\s*:\s*"[\[{{]') if key == "main" else body.rlike(rf'"{key}"\s*:\s*[\[{{]')
        return F.coalesce(value.rlike(r"^[\[{]") & stands, F.lit(False))

    def in_condition(condition: Column) -> Column:
        return nested(condition["description"], "description") | nested(condition["icon"], "icon") | nested(condition["main"], "main")

    def in_slot(slot: Column) -> Column:
        return F.coalesce(F.exists(slot["weather"], in_condition), F.lit(False)) | nested(slot["sys"]["pod"], "pod") | nested(slot["dt_txt"], "dt_txt")

    city = nested(doc["city"]["name"], "name") | nested(doc["city"]["country"], "country")
    return city | nested(doc["cod"], "cod") | nested(doc["message"], "message") | F.coalesce(F.exists(doc["list"], in_slot), F.lit(False))


def reject_reason(body: Column, doc: Column) -> Column:
    """The reject reason of a body and its parsed document; null for a good response."""
    trimmed = F.btrim(body, F.lit(_JSON_BLANKS))
    one_object = trimmed.startswith("{") & trimmed.endswith("}")
    return (
        F.when(is_blank(body), F.lit(EMPTY))
        .when(
            ~one_object | doc.isNull() | _has_nested_text(body, doc),
            F.lit(UNREADABLE),
        )
        .when(doc.getField("city").isNull() | doc.getField("list").isNull(), F.lit(NO_FORECAST))
    )


def classify(landed: DataFrame) -> DataFrame:
    """Landed rows with ``zip`` (trimmed code), ``doc`` (parsed body) and ``reason``.

    One output row per input row; repeated deliveries stay repeated.  The body
    is parsed exactly once here and everything downstream reads ``doc``.
    """
    parsed = landed.select(*landed.columns, parse_body(F.col("body")).alias("doc"))
    return parsed.select(
        *landed.columns,
        strip_blanks(F.col("zip_code")).alias("zip"),
        F.col("doc"),
        reject_reason(F.col("body"), F.col("doc")).alias("reason"),
    )


def response_index(landed: DataFrame) -> DataFrame:
    """One narrow row per distinct landing object: metadata, trimmed zip, reason and city id.

    The bodies are parsed once, then dropped before the deduplicating shuffle,
    so only small key columns move between executors.
    """
    c = classify(landed)
    return c.select(
        *META_COLUMNS,
        "zip",
        "reason",
        F.col("reason").isNull().alias("good"),
        F.when(F.col("reason").isNull(), F.col("doc.city.id")).alias("city_id"),
    ).dropDuplicates(["object_key"])


def quarantine_rejects(landed: DataFrame) -> DataFrame:
    """Every rejected landing object once, with its metadata and reason."""
    return (
        response_index(landed)
        .where(F.col("reason").isNotNull())
        .select("object_key", "zip_code", "run_id", "http_status", "fetched_at", "reason")
    )


def newest_good_per_zip(index: DataFrame) -> DataFrame:
    """Per trimmed postal code, the good response with the greatest fetch time.

    Ties on fetch time go to the greatest object key.  Rejects never compete,
    however new; landing time plays no part.  ``n_good`` counts the distinct
    good objects of the code.  Built from partial aggregates, so a code holding
    a large share of all responses is combined map-side before the shuffle.
    """
    best = F.max(F.struct("fetched_at", "object_key", "run_id"))
    return (
        index.where(F.col("good"))
        .groupBy("zip")
        .agg(best.alias("best"), F.count("object_key").alias("n_good"))
        .select(
            F.col("zip").alias("zip_code"),
            F.col("best.object_key").alias("object_key"),
            F.col("best.run_id").alias("run_id"),
            F.col("best.fetched_at").alias("fetched_at"),
            "n_good",
        )
    )


def chosen_documents(landed: DataFrame, chosen_keys: DataFrame) -> DataFrame:
    """The parsed documents of the chosen object keys, one row per object.

    Only the chosen objects' bodies are read again and parsed: the key set is
    joined to the landed rows as a semi-join, broadcast when its checked size
    allows and shuffled on the key otherwise.
    """
    keys = broadcast_if_small(chosen_keys.select("object_key").distinct())
    rows = landed.join(keys, "object_key", "left_semi").dropDuplicates(["object_key"])
    return rows.select(
        "object_key",
        "run_id",
        "fetched_at",
        strip_blanks(F.col("zip_code")).alias("zip_code"),
        parse_body(F.col("body")).alias("doc"),
    )


def latest_documents(landed: DataFrame) -> DataFrame:
    """The newest good document of every postal code (see ``newest_good_per_zip``)."""
    winners = newest_good_per_zip(response_index(landed))
    return chosen_documents(landed, winners)
