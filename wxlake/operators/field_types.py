"""Which types the fields of landed bodies hold, whatever fields there are.

Every body is parsed and walked once, inside the task that reads it.  Only the
number of values per field and type leaves the task, never a body or a value.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.session import ship_package

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


@lru_cache(100_000)
def _number(text: str) -> int | float:
    """An integer if a number with a fraction or an exponent has a whole value, else a float; only the type matters."""
    digits, _, power = text.lower().partition("e")
    whole, _, fraction = digits.lstrip("-").partition(".")
    significant = (whole + fraction).rstrip("0")
    zeros = len(whole + fraction) - len(significant)
    return 0 if not significant or int(power or 0) - len(fraction) + zeros >= 0 else 0.5


def _object(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key stands twice in an object")
    return found


def _constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_float=_number, parse_constant=_constant, object_pairs_hook=_object)


def _count_types(body: bytes | None) -> Counter:
    """Number of values per (path, type) of a body; none unless it is one JSON object."""
    found: Counter = Counter()
    try:
        document = _DECODER.decode((body or b"").decode("utf-8", "replace"))
    except (ValueError, RecursionError):
        return found
    unopened = [("", [document])] if isinstance(document, dict) else []
    while unopened:
        path, values = unopened.pop()
        inner = defaultdict(list)  # by key, with None for the elements of lists
        for value in values:
            if type(value) is dict:
                for key, v in value.items():
                    inner[key].append(v)
            else:
                inner[None].extend(value)
        for key, those in inner.items():
            place = f"{path}[]" if key is None else f"{path}.{key}" if path else key
            for kind, n in Counter(map(type, those)).items():
                found[place, kind] += n
            unopened.append((place, [v for v in those if type(v) in (dict, list)]))
    return found


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, paths, types, counts = [], [], [], []
        for row, body in enumerate(batch["body"].cast(pa.binary())):
            for (path, kind), n in _count_types(body.as_py()).items():
                rows.append(row)
                paths.append(path.encode("utf-8", "replace"))
                types.append(_TYPES[kind])
                counts.append(n)
        columns = [batch["object_key"].take(pa.array(rows, pa.int64())), pa.array(paths, pa.binary()).cast(pa.string()), pa.array(types, pa.string()), pa.array(counts, pa.int64())]
        yield pa.record_batch(columns, ["object_key", "path", "json_type", "n"])


def body_field_types(landed: DataFrame) -> DataFrame:
    """path, json_type, n_values, n_objects for all bodies that are one JSON object.

    A path is the chain of keys, with ``[]`` for the elements of a list.  Copies of an
    object count once: each delivery is summed up by itself, so that only counts are
    compared, not bodies.
    """
    ship_package(landed.sparkSession)
    counts = landed.select("object_key", "body").mapInArrow(_summaries, "object_key string, path string, json_type string, n bigint")
    once = counts.groupBy("object_key", "path", "json_type").agg(F.max("n").alias("n"))
    return once.groupBy("path", "json_type").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_objects"))
