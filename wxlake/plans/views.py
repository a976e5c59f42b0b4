"""Operational, quality, analytic and history views as named queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import analytics, field_types, history, operations, places, quality, responses, series, units
from wxlake.plans import layers
from wxlake.session import fresh_dir, pin_utc
from wxlake.sources.tables import fetch_runs, landed_responses, later_responses, locations, read_table


def _landed(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return landed_responses(spark, root)


def _index(spark: SparkSession, root: str) -> DataFrame:
    return responses.response_index(_landed(spark, root))


# --- collection and landing ---------------------------------------------------


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned (zip, country) pairs the collector should request."""
    pin_utc(spark)
    return operations.clean_locations(locations(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Object keys delivered more than once and whether the copies are identical."""
    return operations.duplicate_deliveries(_landed(spark, root))


def landing_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch date: landing delays, late objects and out-of-order arrivals."""
    return operations.landing_delay_profile(_index(spark, root))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Per collection run: what landed, good and rejected, late, and codes covered."""
    return operations.run_health(_index(spark, root), fetch_runs(spark, root))


def zip_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed postal code: traffic, good responses, runs and share of all objects."""
    return operations.zip_activity(_index(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected objects per reason and HTTP status."""
    return operations.reject_summary(responses.quarantine_rejects(_landed(spark, root)))


def orphan_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects whose postal code is not listed or whose run is not logged."""
    idx = _index(spark, root)
    return operations.orphan_responses(idx, locations(spark, root), fetch_runs(spark, root))


def stale_locations(spark: SparkSession, root: str) -> DataFrame:
    """Clean locations whose newest good forecast is old or missing."""
    idx = _index(spark, root)
    return operations.stale_locations(idx, operations.clean_locations(locations(spark, root)))


def zip_city_map(spark: SparkSession, root: str) -> DataFrame:
    """The city each postal code resolves to in its newest good response."""
    return operations.zip_city_map(responses.latest_documents(_landed(spark, root)))


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects as a manifest: run and code from each path, size and landing time."""
    from wxlake.sources.landing import manifest_from_objects

    return manifest_from_objects(_landed(spark, root))


# --- quality --------------------------------------------------------------------


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(layers.silver_frame(spark, root))


def measure_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.measure_ranges(layers.silver_frame(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows per published rule that would break the table limits."""
    return quality.check_constraints(layers.gold_frames(spark, root))


def city_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_key_conflicts(layers.dim_city(spark, root))


def city_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_key_collisions(layers.silver_frame(spark, root))


def duplicate_fact_slots(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_fact_slots(layers.bronze_frame(spark, root))


def dim_time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.dim_time_gaps(layers.dim_time(spark, root))


def cnt_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Good documents whose declared slot count differs from their slots."""
    good = (
        responses.classify(_landed(spark, root))
        .select(
            "object_key",
            "zip",
            F.col("reason").isNull().alias("good"),
            F.col("doc.cnt").alias("cnt"),
            F.size(F.col("doc.list")).cast("int").alias("n_slots"),
        )
        .dropDuplicates(["object_key"])
        .where(F.col("good"))
    )
    return quality.cnt_mismatch(good)


def _good_objects(spark: SparkSession, root: str, *cols) -> DataFrame:
    """Narrow columns of every good object once.

    Deduplicated before the filter on the reason, so the filter cannot be
    pushed under the aggregation and cause a second parse of every body.
    """
    c = responses.classify(_landed(spark, root))
    good = F.col("reason").isNull()
    return (
        c.select("object_key", good.alias("good"), *cols)
        .dropDuplicates(["object_key"])
        .where(F.col("good"))
    )


def condition_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Weather condition codes seen in every good response, with labels and ambiguity."""
    good = _good_objects(
        spark,
        root,
        F.col("doc.city.id").alias("city_id"),
        F.flatten(F.transform(F.col("doc.list"), lambda s: F.coalesce(s["weather"], F.array()))).alias("w"),
    )
    conds = good.select("city_id", F.explode("w").alias("c")).select(
        F.col("c.id").alias("weather_id"),
        F.col("c.main").alias("main"),
        F.col("c.description").alias("description"),
        "city_id",
    )
    return quality.condition_catalog(conds)


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City ids seen under more than one name, and how many forms those names reduce to."""
    cities = _good_objects(
        spark, root, F.col("doc.city.id").alias("city_id"), F.col("doc.city.name").alias("city_name")
    )
    return quality.city_name_variants(cities)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Field paths in landed JSON objects that the declared raw schema does not know."""
    return quality.schema_drift(_landed(spark, root))


# --- analytics over the fact and report ----------------------------------------


def daily_city_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_city_summary(layers.fact_frame(spark, root))


def hottest_cities_top_k(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hottest_cities_top_k(layers.fact_frame(spark, root), k=10)


def wind_direction_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wind_direction_distribution(layers.fact_frame(spark, root))


def condition_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.condition_frequency(layers.fact_frame(spark, root))


def rain_probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rain_probability_calibration(layers.fact_frame(spark, root))


def report_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.report_weekday_profile(layers.forecast_report(spark, root))


def next_slot_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the first forecast instant at or after the newest good fetch."""
    idx = _index(spark, root)
    as_of = idx.where(F.col("good")).agg(F.max("fetched_at")).scalar()
    return analytics.next_slot_per_city(layers.fact_frame(spark, root), as_of)


def hourly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The current forecasts hour by hour for each city."""
    return series.hourly_forecast(layers.fact_frame(spark, root))


def rain_periods(spark: SparkSession, root: str) -> DataFrame:
    """When the current forecasts expect rain: every unbroken rainy period of a city."""
    return series.rain_periods(layers.fact_frame(spark, root))


def approx_distinct_cities_per_day(spark: SparkSession, root: str) -> DataFrame:
    idx = _index(spark, root)
    return analytics.approx_distinct_cities_per_day(idx.where(F.col("good")))


# --- history -----------------------------------------------------------------


def _history(spark: SparkSession, root: str) -> DataFrame:
    return history.forecast_history(history.compact_good_objects(_landed(spark, root)))


def forecast_history(spark: SparkSession, root: str) -> DataFrame:
    """Every slot of every good response with issue time and lead."""
    return _history(spark, root)


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    return history.forecast_revisions(_history(spark, root)).drop("last_object_key")


def revision_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root).checkpoint(eager=True)
    return history.revision_by_lead_time(h, history.forecast_revisions(h))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_temperature_quantiles(_history(spark, root))



def upsert_latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Good responses merged into a latest-forecast table in two batches split by fetch time.

    The second merge touches only the forecast dates its rows fall on; the
    result equals resolving all responses at once.
    """
    from wxlake.plans.layers import BATCH_SPLIT
    from wxlake.streaming.landing_stream import merge_latest_forecast, read_latest_forecast

    landed = _landed(spark, root)
    split = F.lit(BATCH_SPLIT).cast("timestamp")
    table = fresh_dir(spark, "latest-forecast")
    merge_latest_forecast(landed.where(F.col("fetched_at") < split), table)
    merge_latest_forecast(landed.where(F.col("fetched_at") >= split), table)
    return read_latest_forecast(spark, table)


def land_raw_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landing object written as one file at its key, then the landing folder read back."""
    from wxlake.sources.landing import land_all, read_landing

    landing_root = fresh_dir(spark, "landing")
    land_all(_landed(spark, root), landing_root)
    return read_landing(spark, landing_root).select("object_key", "body")


# --- responses of other collectors, and places ------------------------------------


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    """What runs asked for and didn't get, as the list for refetching."""
    landed = _landed(spark, root).unionByName(later_responses(spark, root))
    return operations.unanswered_requests(read_table(spark, root, "fetch_requests"), responses.response_index(landed))


def body_field_types(spark: SparkSession, root: str) -> DataFrame:
    """The types that every field of the landed bodies holds."""
    return field_types.body_field_types(_landed(spark, root))


def near_city_keys(spark: SparkSession, root: str) -> DataFrame:
    """Places within 2 km of each other, which stand under several city keys."""
    landed, partner = _landed(spark, root), read_table(spark, root, "partner_responses")
    return places.near_places(places.seen_places(landed).union(places.seen_places(partner)).distinct())


def wrong_unit_responses(spark: SparkSession, root: str) -> DataFrame:
    """The unit of every partner response; those not in Kelvin are set aside, apart from the lake."""
    partner = read_table(spark, root, "partner_responses")
    usual = units.usual_levels(units.response_levels(_landed(spark, root)))
    judged = units.judge_units(units.response_levels(partner), usual).checkpoint()
    wrong = judged.where("unit != 'kelvin'").select("object_key", "unit")
    partner.dropDuplicates(["object_key"]).join(wrong, "object_key").write.partitionBy("unit").parquet(fresh_dir(spark, "set-aside"))
    return judged
