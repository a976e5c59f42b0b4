"""Finds places that lie close to each other, without comparing all with all.

Places are points on a sphere in space, sorted into cubes as wide as the distance
sought.  Whatever is near a place lies in its own cube or in one of the 26 around it,
at the poles and on both sides of the 180th meridian as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions import city_key
from wxlake.operators.responses import classify
from wxlake.session import shared_root

RADIUS_KM = 6371.0


def seen_places(landed: DataFrame) -> DataFrame:
    """The distinct (latitude, longitude, country) of the cities of all good responses, none of them null.

    They are stored before those with a null are left out.  Otherwise Spark tests for
    nulls on the bodies already, and parses each of them again for every test.
    """
    shared_root(landed.sparkSession)
    city, good = F.col("doc.city"), F.col("reason").isNull()
    fields = {"latitude": city["coord"]["lat"], "longitude": city["coord"]["lon"], "country": city["country"]}
    rows = classify(landed).select(*(F.when(good, value).alias(name) for name, value in fields.items()))
    return rows.distinct().checkpoint().dropna()


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in km between two places with latitude and longitude in radians."""
    half = [F.sin((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2) for c in ("lat", "lon")]
    return 2 * RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half[0] * half[0] + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * half[1] * half[1])))


def near_places(places: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Every place that has others within a distance: its nearest one, and how many there are.

    Pairs are summed up where they are found and never stored.
    """
    shared_root(places.sparkSession)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = F.array(*(F.floor(RADIUS_KM * axis / within_km) for axis in axes))
    key = city_key(F.col("latitude"), F.col("longitude"), F.col("country"))
    placed = places.select(F.struct("latitude", "longitude", "country", lat.alias("lat"), lon.alias("lon"), key.alias("key")).alias("place"), cube.alias("cube")).checkpoint()
    steps = F.array(*(F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    around = placed.select("place", F.explode(F.transform(steps, lambda step: F.zip_with("cube", step, lambda a, b: a + b))).alias("cube"))
    pairs = around.join(placed.withColumnRenamed("place", "other"), "cube").where(F.col("place") != F.col("other"))
    pairs = pairs.withColumn("km", _distance("place", "other")).where(F.col("km") <= within_km)
    nearest = pairs.groupBy("place").agg(F.min(F.struct("km", "other.key")).alias("nearest"), F.count("*").alias("n_near"))
    return nearest.select(
        F.col("place.key").alias("city_key"), "place.latitude", "place.longitude", "place.country",
        F.col("nearest.key").alias("near_city_key"), F.col("nearest.km").alias("distance_km"), "n_near",
    )
