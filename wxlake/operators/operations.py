"""Operational views of collection and landing: locations, runs, codes, delays and references.

All of them work on the narrow response index (one row per landing object,
bodies already parsed and dropped), so their shuffles move keys and
timestamps, never bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import city_key, lower_country, strip_blanks, well_formed_zip
from wxlake.operators.sizing import broadcast_if_small
from wxlake.session import shared_root

LATE_SECONDS = 3600


def clean_locations(locations: DataFrame) -> DataFrame:
    """Distinct (zip, country) pairs to request: surrounding blanks removed, country lower-cased.

    Malformed codes are kept and flagged, never repaired; leading zeros count.
    """
    pairs = locations.select(
        strip_blanks(F.col("zip_code")).alias("zip_code"),
        lower_country(F.col("country_code")).alias("country_code"),
    ).distinct()
    return pairs.select("zip_code", "country_code", well_formed_zip(F.col("zip_code")).alias("well_formed"))


def delay_seconds(landed_at: str = "landed_at", fetched_at: str = "fetched_at"):
    """Landing delay in seconds as a double, microseconds included."""
    return (F.unix_micros(F.col(landed_at)) - F.unix_micros(F.col(fetched_at))) / F.lit(1e6)


def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """Object keys delivered more than once, and whether all their deliveries are identical.

    Deliveries are compared through two independent row hashes (with null
    markers, so a null never collides with a shifted value) instead of moving
    whole bodies through the shuffle.
    """
    cols = landed.columns
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    h1 = F.xxhash64(*parts)
    h2 = F.hash(*reversed(parts))
    per_key = landed.select("object_key", h1.alias("h1"), h2.alias("h2")).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("identical"),
    )
    return per_key.where(F.col("n_deliveries") > 1)


def landing_delay_profile(index: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per UTC fetch date: objects, late objects, greatest delay and out-of-order objects.

    An object is out of order when some object fetched strictly later landed
    strictly earlier.  That needs, per object, the least landing time among
    objects fetched after it: a suffix minimum over fetch time.  It is computed
    in two levels so no task sees all rows: within a fetch-time bucket by a
    window over that bucket, and across buckets from a per-bucket summary that
    has one row per bucket.
    """
    objs = index.select(
        "object_key",
        "fetched_at",
        "landed_at",
        F.unix_micros("fetched_at").alias("f_us"),
        F.floor(F.unix_seconds("fetched_at") / bucket_seconds).alias("bucket"),
    )
    summary = objs.groupBy("bucket").agg(F.min("landed_at").alias("bucket_min_landed"))
    later = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after_bucket = summary.select("bucket", F.min("bucket_min_landed").over(later).alias("later_min"))
    within = Window.partitionBy("bucket").orderBy(F.col("f_us").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    flagged = objs.withColumn("within_min", F.min("landed_at").over(within)).join(
        broadcast_if_small(after_bucket), "bucket", "left"
    )
    earliest_later = F.least(F.col("within_min"), F.col("later_min"))
    delay = delay_seconds()
    return (
        flagged.select(
            F.to_date("fetched_at").alias("fetch_date"),
            delay.alias("delay"),
            F.coalesce(F.col("landed_at") > earliest_later, F.lit(False)).alias("out_of_order"),
        )
        .groupBy("fetch_date")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.count_if(F.col("delay") > LATE_SECONDS).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if("out_of_order").alias("n_out_of_order"),
        )
    )


def run_health(index: DataFrame, runs: DataFrame) -> DataFrame:
    """Per collection run: objects, good and rejected objects, late landings and codes covered.

    Runs with no objects are kept with zero counts; objects outside runs are not counted.
    """
    per_run = (
        index.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_rejects"),
            F.count_if(delay_seconds() > LATE_SECONDS).alias("n_late"),
            F.count_distinct(F.when(F.col("good"), F.col("zip"))).alias("n_zips"),
            F.min("fetched_at").alias("first_fetch_at"),
            F.max("fetched_at").alias("last_fetch_at"),
        )
    )
    joined = runs.select("run_id", "scheduled_for", "status").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_id",
        "scheduled_for",
        "status",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_objects", "n_good", "n_rejects", "n_late", "n_zips"]],
        "first_fetch_at",
        "last_fetch_at",
    )


def zip_activity(index: DataFrame) -> DataFrame:
    """Per trimmed postal code: objects, good objects, runs, on-demand fetches and traffic share."""
    total = index.agg(F.count(F.lit(1))).scalar()
    return index.groupBy(F.col("zip").alias("zip_code")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if("good").alias("n_good"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if(F.col("run_id").isNull()).alias("n_adhoc"),
        (F.count(F.lit(1)) / total).alias("share"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected objects per reason and HTTP status, with codes and fetch-time span."""
    return rejects.groupBy("reason", "http_status").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_distinct(strip_blanks(F.col("zip_code"))).alias("n_zips"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def orphan_responses(index: DataFrame, locations: DataFrame, runs: DataFrame) -> DataFrame:
    """Objects whose code is not listed, whose run is not logged, or both."""
    listed = broadcast_if_small(
        locations.select(strip_blanks(F.col("zip_code")).alias("zip")).distinct().withColumn("listed", F.lit(True))
    )
    logged = broadcast_if_small(runs.select("run_id").distinct().withColumn("logged", F.lit(True)))
    flagged = index.join(listed, "zip", "left").join(logged, "run_id", "left")
    no_location = F.col("listed").isNull()
    no_run = F.col("run_id").isNotNull() & F.col("logged").isNull()
    missing = (
        F.when(no_location & no_run, "both").when(no_location, "location").when(no_run, "run")
    )
    return flagged.where(no_location | no_run).select(
        "object_key", "zip_code", "run_id", missing.alias("missing")
    )


def stale_locations(index: DataFrame, clean: DataFrame, stale_hours: float = 24.0) -> DataFrame:
    """Per clean location: newest good fetch, hours since it, staleness and rejected objects.

    ``as_of`` is the greatest fetch time of any landed object.
    """
    as_of = index.agg(F.max("fetched_at")).scalar()
    per_loc = index.groupBy(
        F.col("zip").alias("zip_code"), lower_country(F.col("country_code")).alias("country_code")
    ).agg(
        F.max(F.when(F.col("good"), F.col("fetched_at"))).alias("last_good_at"),
        F.count_if(~F.col("good")).alias("n_rejects"),
    )
    joined = clean.select("zip_code", "country_code").join(per_loc, ["zip_code", "country_code"], "left")
    hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_good_at")) / F.lit(3.6e9)
    return joined.select(
        "zip_code",
        "country_code",
        "last_good_at",
        hours.alias("hours_since"),
        (F.col("last_good_at").isNull() | (hours > stale_hours)).alias("is_stale"),
        F.coalesce(F.col("n_rejects"), F.lit(0).cast("bigint")).alias("n_rejects"),
    )


def zip_city_map(chosen: DataFrame) -> DataFrame:
    """Per code, the city of its newest good response and how many codes share that city key.

    ``chosen``: ``zip_code`` and the parsed ``doc`` of each code's chosen response.
    """
    shared_root(chosen.sparkSession)
    cities = chosen.select(
        "zip_code",
        F.col("doc.city.id").alias("city_id"),
        F.col("doc.city.name").alias("city_name"),
        city_key(F.col("doc.city.coord.lat"), F.col("doc.city.coord.lon"), F.col("doc.city.country")).alias(
            "city_key"
        ),
    ).checkpoint()
    per_key = cities.where(F.col("city_key").isNotNull()).groupBy("city_key").agg(
        F.count(F.lit(1)).alias("n_zips_same_city")
    )
    return cities.join(per_key, "city_key", "left").select(
        "zip_code", "city_id", "city_name", "city_key", "n_zips_same_city"
    )


def unanswered_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """What each run asked for without getting a good response, and when the gap closed.

    One row per run and location (code and country, trimmed, the country in lower
    case).  ``outcome`` tells whether anything landed; ``closed_at`` is the first good
    response for the location after the last request, from whichever run.
    """
    location = [strip_blanks(F.col("zip_code")).alias("zip_code"), F.lower(strip_blanks(F.col("country_code"))).alias("country_code")]
    asked = requests.select("run_id", *location, "requested_at").distinct().groupBy("run_id", "zip_code", "country_code")
    asked = asked.agg(F.count("*").alias("n_requests"), F.max("requested_at").alias("last_requested_at"))
    landed = index.select("run_id", *location, "fetched_at", "good").checkpoint()
    answers = landed.where("run_id is not null").groupBy("run_id", "zip_code", "country_code").agg(F.bool_or("good").alias("answered"))
    outcome = F.when(F.col("answered").isNull(), "nothing_landed").otherwise("rejected")
    gaps = asked.join(answers, ["run_id", "zip_code", "country_code"], "left").where("not coalesce(answered, false)").withColumn("outcome", outcome).drop("answered")
    closed = _next_good(gaps, landed.where("good")).select("run_id", "zip_code", "country_code", "closed_at")
    return gaps.join(closed, ["run_id", "zip_code", "country_code"]).select(
        "run_id", "zip_code", "country_code", "n_requests", "last_requested_at", "outcome", "closed_at"
    )


def _next_good(gaps: DataFrame, good: DataFrame) -> DataFrame:
    """Every gap with ``closed_at``, the first good response for its location after the last request.

    It is looked for in the same month, then among the first ones of later months, so
    that a location with a large share of all responses isn't gathered in one task.
    """
    location = ["zip_code", "country_code"]
    month = F.trunc("at", "month").alias("month")
    answers = good.select(*location, F.col("fetched_at").alias("at"), F.lit(True).alias("good")).select("*", month)
    events = gaps.withColumn("at", F.col("last_requested_at")).select("run_id", *location, "at", month).unionByName(answers, allowMissingColumns=True)
    after = Window.partitionBy(*location, "month").orderBy(F.unix_micros("at")).rangeBetween(1, Window.unboundedFollowing)
    same_month = events.withColumn("in_month", F.min(F.when(F.col("good"), F.col("at"))).over(after)).where("good is null")

    later = Window.partitionBy(*location).orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    months = events.groupBy(*location, "month").agg(F.min(F.when(F.col("good"), F.col("at"))).alias("first"))
    months = months.select(*location, "month", F.min("first").over(later).alias("in_later_month"))
    return same_month.join(months, [*location, "month"]).withColumn("closed_at", F.coalesce("in_month", "in_later_month"))
