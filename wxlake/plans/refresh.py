"""The hourly refresh, and what a new batch of responses changes in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import city_history, gold, history, responses
from wxlake.plans import jobs
from wxlake.schemas import FACT_COLUMNS
from wxlake.session import fresh_dir, pin_utc
from wxlake.sources import keyed, lake
from wxlake.sources.archive import LandingFolder, read_archive
from wxlake.sources.landing import land_all, list_landing, manifest_from_files
from wxlake.sources.tables import landed_responses, later_responses, read_table
from wxlake.streaming.landing_stream import ingest_incremental

_BUILT_SCHEMA = "n_codes bigint, digest bigint, built_at timestamp"


def refresh_lake(
    spark: SparkSession, log_dir: str, lake_root: str, checkpoint: str, archive_dir: str | None = None
) -> DataFrame:
    """Take new landing files into bronze, rebuild silver and gold if bronze changed, and return the report.

    What silver and gold were last built from is noted after they are written.
    So a refresh that stopped half way is made good by the next one, and one
    without news writes no layer.
    """
    ingest_incremental(spark, log_dir, lake_root, checkpoint, archive_dir)
    paths = jobs.LakePaths(lake_root)
    built = f"{lake_root}/built_from"
    versions = lake.read_versions(spark, paths.versions)
    now = versions.agg(F.count("*").alias("n_codes"), F.coalesce(F.bit_xor(F.xxhash64("zip_code", "object_key")), F.lit(0)).alias("digest")).first()
    last = keyed.read_or_empty(spark, built, _BUILT_SCHEMA).agg(F.max_by(F.struct("n_codes", "digest"), "built_at")).first()[0]
    if last is None or tuple(last) != tuple(now):
        jobs.rebuild_downstream(spark, paths)
        row = spark.createDataFrame([tuple(now)], "n_codes bigint, digest bigint")
        row.withColumn("built_at", F.current_timestamp()).write.mode("append").parquet(built)
    return jobs.report_from_gold(spark, paths)


LAYERS = {
    "bronze": "bronze",
    "silver": "silver",
    "weather_prediction": "gold/weather_prediction",
    "dim_city": "gold/dim_city",
    "dim_time": "gold/dim_time",
}


def layer_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """layer, path, time of last change and digest of every data file of the lake's layers, as they are now."""
    files = None
    for layer, folder in LAYERS.items():
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{lake_root}/{folder}")
        found = found.select(F.lit(layer).alias("layer"), "path", "modificationTime", F.sha2("content", 256).alias("digest"))
        files = found if files is None else files.unionByName(found)
    return files.checkpoint()


def layer_rows(spark: SparkSession, lake_root: str) -> dict[str, int]:
    """Rows of every layer, as read back."""
    paths = jobs.LakePaths(lake_root)
    layers = {"bronze": lake.read_bronze(spark, paths.bronze, paths.versions), "silver": lake.read_silver(spark, paths.silver)}
    return {name: layer.count() for name, layer in (layers | lake.read_gold(spark, paths.gold)).items()}


# --- what a new batch changes ----------------------------------------------------


def changed_instants(before: DataFrame, after: DataFrame) -> DataFrame:
    """City instants whose fact rows differ, with the rows before and after.

    Rows are compared in all columns, nulls being equal, and counted; one
    aggregation over both facts, so no side has to be held or joined.
    """
    sides = before.select(*FACT_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*FACT_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = sides.groupBy(*FACT_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    instants = rows.groupBy("city_key", "forecast_datetime").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.bool_or(F.col("old") != F.col("new")).alias("differs")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return instants.where("differs").select("city_key", "forecast_datetime", change.alias("change"), "rows_before", "rows_after")


def publish_batch(landed: DataFrame, paths: jobs.LakePaths, batch_id: str) -> DataFrame:
    """Take a batch through all layers; returns (and stores) the city instants that it changed in the fact.

    The report is stored before gold is written, so that it is at hand whenever
    the new fact is.
    """
    spark = landed.sparkSession
    jobs.raw_to_bronze(landed, paths, batch_id)
    silver = jobs.bronze_to_silver(spark, paths)
    tables = gold.star_schema(silver)
    fact_ddl = ", ".join(f"{name} {kind}" for name, kind in tables["weather_prediction"].dtypes)
    published = keyed.read_or_empty(spark, f"{paths.gold}/weather_prediction", fact_ddl)
    report = f"{paths.root}/changes/batch={batch_id}/{fresh_dir(spark, 'report').rsplit('/', 1)[1]}"
    changed_instants(published, tables["weather_prediction"]).write.parquet(report)
    lake.write_gold(tables, paths.gold)
    return spark.read.parquet(report)


def publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """City instants of the published fact that the later batch of responses adds, changes or removes."""
    pin_utc(spark)
    paths = jobs.LakePaths(fresh_dir(spark, "lake"))
    publish_batch(landed_responses(spark, root), paths, "1")
    return publish_batch(later_responses(spark, root), paths, "2")


def bronze_after_later_batch(spark: SparkSession, root: str) -> DataFrame:
    """What bronze holds per postal code before and after the later batch of responses.

    A code whose newest forecast is empty loses its rows and its partition.
    """
    pin_utc(spark)
    own = lake.OwnBronze(spark)
    paths = jobs.LakePaths(own.root)
    landed, later = landed_responses(spark, root), later_responses(spark, root)
    counts = []
    for batch_id, batch in enumerate((landed, later), 1):
        jobs.raw_to_bronze(batch, paths, str(batch_id))
        own.remove_empty_partitions(paths.bronze, paths.versions)
        rows = lake.read_bronze(spark, paths.bronze, paths.versions).groupBy("zip_code")
        counts.append(rows.agg(F.count("*").alias(f"rows_{batch_id}")).checkpoint())
    kept = lake.read_versions(spark, paths.versions).select("zip_code", "object_key")
    slots = responses.chosen_documents(landed.unionByName(later), kept).select("object_key", F.size("doc.list").cast("bigint").alias("n_slots"))
    before, after = (F.coalesce(f"rows_{i}", F.lit(0)) for i in (1, 2))
    return (
        kept.join(slots, "object_key")
        .join(counts[0], "zip_code", "left")
        .join(counts[1], "zip_code", "left")
        .select("zip_code", "object_key", "n_slots", before.alias("rows_before"), after.alias("rows_after"), ((before > 0) & (after == 0)).alias("partition_removed"))
    )


def merge_city_history(landed: DataFrame, folder: str) -> DataFrame:
    """Add a batch's city attributes to the history at ``folder``, and return all versions.

    Responses that the history already knows add nothing, and then nothing is written.
    """
    spark = landed.sparkSession
    seen, versions = f"{folder}/observations", f"{folder}/versions"
    observed = city_history.city_observations(landed)
    if keyed.append_new_keys(observed, seen, city_history.OBSERVED_SCHEMA, "object_key"):
        known = spark.read.schema(city_history.OBSERVED_SCHEMA).parquet(seen)
        city_history.city_versions(known).write.mode("overwrite").parquet(versions)
    empty = city_history.city_versions(spark.createDataFrame([], city_history.OBSERVED_SCHEMA))
    return keyed.read_or_empty(spark, versions, ", ".join(f"{name} {kind}" for name, kind in empty.dtypes))


def dim_city_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a city's attributes with its period of validity, over both batches of responses."""
    pin_utc(spark)
    folder = fresh_dir(spark, "city-history")
    merge_city_history(landed_responses(spark, root), folder)
    return merge_city_history(later_responses(spark, root), folder)


def forecast_with_city_version(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast slot of both batches with its city as it was at the forecast instant, and the local date and hour."""
    versions = dim_city_history(spark, root)
    landed = landed_responses(spark, root).unionByName(later_responses(spark, root))
    slots = history.forecast_history(history.compact_good_objects(landed), "city_id").select(
        "object_key", "issued_at", "forecast_datetime", "temperature_celsius", "city_id"
    )
    matched = city_history.match_versions(slots.checkpoint(), versions, "forecast_datetime")
    return city_history.with_local_time(matched, "forecast_datetime").select(
        *slots.columns, "version", "city_name", "timezone_from_utc", "local_date", "local_hour"
    )


def archive_landing(spark: SparkSession, root: str) -> DataFrame:
    """Both batches landed as files and moved into one archive; what the archive then holds."""
    pin_utc(spark)
    landing, path = LandingFolder(spark), fresh_dir(spark, "archive")
    for batch, name in enumerate(("landed_responses", "later_responses"), 1):
        landed = read_table(spark, root, name)
        landing.land(landed)
        landing.archive(landed, path, batch)
    return read_archive(spark, path).select("object_key", "fetch_date", "batch", "size_bytes", F.sha2("body", 256).alias("body_sha256"))


def landing_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of a landing folder, checked against the log of landed objects."""
    landed, folder = landed_responses(spark, root), fresh_dir(spark, "landing")
    land_all(landed, folder)
    return manifest_from_files(list_landing(spark, folder), landed)
