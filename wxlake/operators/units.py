"""Finds responses whose temperatures are in another unit than the lake's, Kelvin.

Nothing in a response names its unit.  A city's usual level, the median over known
responses, and the median distance from it tell what is plausible there; neither is
moved by a few wrong responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.operators.responses import classify
from wxlake.operators.sizing import broadcast_if_small

#: Distances from the usual level, in median distances, that are still plausible.
PLAUSIBLE = 10


def response_levels(landed: DataFrame) -> DataFrame:
    """object_key, city_id, level: the median temperature over the slots of every good response that has any."""
    good = F.col("reason").isNull()
    temperatures = F.array_sort(F.filter(F.transform("doc.list", lambda s: s["main"]["temp"]), lambda t: t.isNotNull()))
    rows = classify(landed).select("object_key", F.when(good, F.col("doc.city.id")).alias("city_id"), F.when(good, temperatures).alias("t"))
    n = F.size("t")
    level = (F.element_at("t", F.floor((n + 1) / 2).cast("int")) + F.element_at("t", F.floor(n / 2 + 1).cast("int"))) / 2
    # Rows are dropped after the aggregation; before it the filter would parse every body again.
    return rows.dropDuplicates(["object_key"]).where(F.size("t") > 0).select("object_key", "city_id", level.alias("level"))


def usual_levels(levels: DataFrame) -> DataFrame:
    """city_id, usual_level, spread (1 at least) per city."""
    levels = levels.where("city_id is not null").select("city_id", "level").checkpoint()
    usual = levels.groupBy("city_id").agg(F.percentile("level", F.lit(0.5)).alias("usual_level"))
    apart = levels.join(broadcast_if_small(usual), "city_id").withColumn("apart", F.abs(F.col("level") - F.col("usual_level")))
    return apart.groupBy("city_id", "usual_level").agg(F.greatest(F.percentile("apart", F.lit(0.5)), F.lit(1.0)).alias("spread"))


def judge_units(levels: DataFrame, usual: DataFrame) -> DataFrame:
    """Every response with the first unit under which its level is plausible in its city, else ``unknown``."""
    level = F.col("level")
    kelvin = {"kelvin": level, "celsius": level + 273.15, "fahrenheit": (level - 32) / 1.8 + 273.15}
    unit = F.coalesce(*(F.when(F.abs(value - F.col("usual_level")) <= PLAUSIBLE * F.col("spread"), name) for name, value in kelvin.items()), F.lit("unknown"))
    return levels.join(broadcast_if_small(usual), "city_id", "left").select("object_key", "city_id", "level", "usual_level", "spread", unit.alias("unit"))
