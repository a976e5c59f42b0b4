"""Bronze: parsed forecast documents flattened to one row per slot and weather condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.schemas import BRONZE_COLUMNS

# Envelope columns lifted from the document: (output name, path in the document).
ENVELOPE = [
    ("latitude", "city.coord.lat"),
    ("longitude", "city.coord.lon"),
    ("country", "city.country"),
    ("city_id", "city.id"),
    ("city_name", "city.name"),
    ("sunrise", "city.sunrise"),
    ("sunset", "city.sunset"),
    ("timezone", "city.timezone"),
    ("cnt", "cnt"),
    ("cod", "cod"),
    ("message", "message"),
]

# Slot columns: (output name, path in one element of ``list``).
SLOT_FIELDS = [
    ("dt", "dt"),
    ("main_temp", "main.temp"),
    ("main_feels_like", "main.feels_like"),
    ("main_temp_min", "main.temp_min"),
    ("main_temp_max", "main.temp_max"),
    ("main_pressure", "main.pressure"),
    ("main_sea_level", "main.sea_level"),
    ("main_grnd_level", "main.grnd_level"),
    ("main_humidity", "main.humidity"),
    ("main_temp_kf", "main.temp_kf"),
    ("clouds_all", "clouds.all"),
    ("wind_speed", "wind.speed"),
    ("wind_deg", "wind.deg"),
    ("wind_gust", "wind.gust"),
    ("visibility", "visibility"),
    ("pop", "pop"),
    ("sys_pod", "sys.pod"),
    ("dt_txt", "dt_txt"),
    ("rain_3h", "rain.3h"),
]

# Condition columns: (output name, field of one element of ``weather``).
# The main label keeps the published bronze spelling ``wather_main``.
CONDITION_FIELDS = [
    ("weather_description", "description"),
    ("weather_icon", "icon"),
    ("weather_id", "id"),
    ("wather_main", "main"),
]


def _path(root: Column, path: str) -> Column:
    c = root
    for part in path.split("."):
        c = c.getField(part)
    return c


def project_envelope(docs: DataFrame, doc: str = "doc") -> list[Column]:
    """The city fields and ``cnt``, ``cod``, ``message`` of each document as flat columns."""
    return [_path(F.col(doc), p).alias(n) for n, p in ENVELOPE]


def explode_slots(docs: DataFrame, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``list``; a null or empty list gives no row.

    Carries the flattened envelope, the columns named in ``keep`` and the slot
    struct as ``slot``.
    """
    keep = keep or []
    return docs.select(
        *keep,
        *project_envelope(docs, doc),
        F.explode(F.col(doc).getField("list")).alias("slot"),
    )


def flatten_slots(slots: DataFrame) -> list[Column]:
    """The slot leaves as flat columns, ``rain_3h`` null when the slot has no rain."""
    return [_path(F.col("slot"), p).alias(n) for n, p in SLOT_FIELDS]


def explode_conditions(slots: DataFrame) -> DataFrame:
    """One row per weather condition, repeating the slot's measures.

    A slot whose ``weather`` is null or empty gives no row.
    """
    others = [c for c in slots.columns if c != "slot"]
    return slots.select(
        *others,
        *flatten_slots(slots),
        F.explode(F.col("slot.weather")).alias("condition"),
    )


def project_bronze(conditions: DataFrame) -> DataFrame:
    """The 34 bronze columns in their published order, then ``zip_code``."""
    cond = [F.col("condition").getField(f).alias(n) for n, f in CONDITION_FIELDS]
    wide = conditions.select(*[c for c in conditions.columns if c != "condition"], *cond)
    return wide.select(*BRONZE_COLUMNS)


def to_bronze(docs: DataFrame) -> DataFrame:
    """Parsed documents (``zip_code``, ``doc``) to bronze rows.

    One row per slot times condition; repeated elements give repeated rows.
    Values are copied as parsed: nothing is rounded, re-cased or trimmed.
    """
    slots = explode_slots(docs, keep=["zip_code"])
    return project_bronze(explode_conditions(slots))


def slot_rows(docs: DataFrame) -> DataFrame:
    """One row per forecast slot, before conditions are split out.

    ``n_conditions`` is the number of weather elements, 0 when empty or null.
    """
    slots = explode_slots(docs, keep=["zip_code"])
    weather = F.col("slot.weather")
    return slots.select(
        "zip_code",
        "city_id",
        F.col("slot.dt").alias("dt"),
        F.col("slot.dt_txt").alias("dt_txt"),
        F.col("slot.main.temp").alias("main_temp"),
        F.col("slot.pop").alias("pop"),
        F.col("slot.rain").getField("3h").alias("rain_3h"),
        F.when(weather.isNull(), F.lit(0)).otherwise(F.size(weather)).alias("n_conditions"),
    )
